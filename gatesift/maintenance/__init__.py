"""Maintenance jobs that inspect or repair stored data. Each is safe to interrupt and rerun."""
