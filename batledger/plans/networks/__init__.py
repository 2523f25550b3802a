"""Graph analyses of players linked by shared rosters and teams linked by player moves."""
