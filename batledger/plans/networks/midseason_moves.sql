-- Changes of team within a season, per pair of franchises.
SELECT f.franchid AS from_franchid, t.franchid AS to_franchid, count(*) AS moves,
    count(DISTINCT playerid) AS players, min(m.yearid) AS first_year, max(m.yearid) AS last_year
FROM (
    SELECT *, lag(teamid) OVER (PARTITION BY playerid, yearid ORDER BY stint) AS left_team
    FROM ({{ current_stints }})
) m
LEFT JOIN team_seasons f ON f.yearid = m.yearid AND f.teamid = m.left_team
LEFT JOIN team_seasons t ON t.yearid = m.yearid AND t.teamid = m.teamid
WHERE m.left_team <> m.teamid
GROUP BY from_franchid, to_franchid
