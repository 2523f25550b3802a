"""I/O for source datasets, CSV files, keyed tables, journals and scratch storage."""
