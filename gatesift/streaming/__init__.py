"""Incremental jobs built on Structured Streaming.

Log files can arrive days late and duplicate earlier data. A watermark would drop the late rows, and without one the
executors would hold unbounded state. These jobs therefore persist their state in tables, partitioned so that a
micro-batch reads and rewrites only the affected days.
"""
