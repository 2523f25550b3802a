SELECT playerid, yearid, {{ printed_average }} AS batting_avg FROM player_batting_by_year
