"""Season-level analyses and rate metrics."""
