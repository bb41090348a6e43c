"""Read-only data quality checks and audits of the raw feeds and the stored star schema."""
