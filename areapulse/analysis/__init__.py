"""Analytical queries over source data and dashboard tables, computed across all series."""
