"""Year-over-year career analyses."""
