"""Skew-tolerant DataFrame transformations that Spark does not provide."""
