"""Operators: joins, merges, aggregations and windows over the accounting tables."""
