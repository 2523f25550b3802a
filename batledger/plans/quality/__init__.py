"""Data quality checks for the source datasets."""
