"""Data quality checks that gate the export, and diagnostic reports on their results."""
