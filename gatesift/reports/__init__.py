"""Report functions that compute results from curated tables, or from any earlier stage with the required columns."""
