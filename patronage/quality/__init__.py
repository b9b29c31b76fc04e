"""Data quality checks and audits. They report issues without modifying the data."""
