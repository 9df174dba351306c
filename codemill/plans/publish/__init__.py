"""The three upserts from raw to published tables, with their variants and data quality checks."""
