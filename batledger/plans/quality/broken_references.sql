-- Ids that one dataset uses and another lacks.
SELECT 'no_biography' AS kind, playerid AS ref_id, NULL::INT AS yearid,
    count(DISTINCT record_id) AS referrers
FROM batting_stints ANTI JOIN player_info USING (playerid)
WHERE playerid IS NOT NULL
GROUP BY playerid
UNION ALL
SELECT 'no_team_season', teamid, yearid, count(DISTINCT record_id)
FROM batting_stints ANTI JOIN team_seasons USING (teamid, yearid)
WHERE teamid IS NOT NULL AND yearid IS NOT NULL
GROUP BY teamid, yearid
UNION ALL
SELECT 'no_franchise', franchid, NULL, count(*)
FROM team_seasons ANTI JOIN franchises USING (franchid)
WHERE franchid IS NOT NULL
GROUP BY franchid
UNION ALL
SELECT 'no_batting', playerid, NULL, 1
FROM player_info ANTI JOIN batting_stints USING (playerid)
WHERE debut IS NOT NULL
