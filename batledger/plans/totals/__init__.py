"""Totals and pooled rates by player, team and league."""
