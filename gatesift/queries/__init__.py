"""Named queries. Each takes ``(spark, input_dir)``, reads the Parquet input tables there and returns a DataFrame.

Queries run directly on the raw inputs and apply only the curation stages they need. Queries that write data
accept an optional output location, which defaults to a session-scoped temporary directory.
The ``sql`` directory holds independent DuckDB reference implementations that the tests compare against.
"""
