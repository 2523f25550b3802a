SELECT * FROM player_batting_by_year WHERE yearid < 1954
