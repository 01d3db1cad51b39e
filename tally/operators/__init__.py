"""Reusable DataFrame operators: cleaning, joins, aggregates, ranking, graphs."""
