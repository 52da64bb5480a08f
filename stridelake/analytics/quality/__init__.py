"""Data quality checks for stored tables and landed input."""
