-- Each record once, with names and average.
SELECT DISTINCT record_id, playerid, yearid, stint, revised_at, namelast, team_name, franchid,
    hits / nullif(ab, 0) AS batting_avg
FROM batting_stints
LEFT JOIN player_info USING (playerid)
LEFT JOIN team_seasons USING (teamid, yearid)
