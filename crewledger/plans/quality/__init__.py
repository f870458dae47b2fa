"""Data quality checks for source table issues that cause missing or duplicate report rows."""
