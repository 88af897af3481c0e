"""Skew-resistant DataFrame transformations. None of them sends all rows for a key to a single task."""
