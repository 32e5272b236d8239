"""Relational operators over DataFrames: aggregates, deduplication, top-k, joins, changelogs."""
