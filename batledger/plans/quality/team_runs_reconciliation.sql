-- Team seasons whose players' runs do not add up to a published total.
SELECT teamid, yearid,
    CASE WHEN t.teamid IS NULL THEN 'no_team_season' WHEN p.teamid IS NULL THEN 'no_stints'
        WHEN t.runs IS NULL THEN 'no_total' WHEN p.runs <> t.runs THEN 'mismatch' END AS problem,
    coalesce(p.stints, 0) AS stints, coalesce(p.runs, 0) AS player_runs, t.runs AS team_runs,
    coalesce(p.runs, 0) - t.runs AS difference
FROM (
    SELECT teamid, yearid, count(*) AS stints, sum(coalesce(runs, 0))::BIGINT AS runs
    FROM ({{ current_stints }})
    WHERE teamid IS NOT NULL
    GROUP BY teamid, yearid
) p
FULL JOIN team_seasons t USING (teamid, yearid)
WHERE problem IS NOT NULL
