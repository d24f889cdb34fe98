"""Read-only data quality checks and audits for the warehouse."""
