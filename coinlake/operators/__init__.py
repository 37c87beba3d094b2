"""Reusable DataFrame operators: quality gates, deduplication, windows, joins, sketches."""
