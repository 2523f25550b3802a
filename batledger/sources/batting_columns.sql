playerid, yearid, stint, teamid, lgid, {{ count_columns }}
