"""Read-only data quality checks: delivery profiling, key and referential integrity, and store consistency."""
