SELECT playerid, yearid, {{ printed_average_text }} AS avg_text FROM player_batting_by_year
