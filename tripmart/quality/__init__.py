"""Read-only data quality reports for source files and the fact table."""
