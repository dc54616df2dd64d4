"""Short queries that each apply one transformation to entire source tables.

They expose the intermediate results behind the dashboard tables, for tracing a value's lineage or building a new table.
When a single Spark call is sufficient, the recipe uses it directly; the library does not wrap it.
"""
