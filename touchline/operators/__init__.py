"""Reusable DataFrame operators: contract cleaning, role joins, ranking, graphs."""
