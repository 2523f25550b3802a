"""Leaderboards, records and percentiles."""
