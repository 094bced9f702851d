"""Reusable relational operators: keyed deduplication, joins, insert-only merges, statistics."""
