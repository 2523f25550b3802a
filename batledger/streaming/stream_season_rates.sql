-- Totals and rates over each season's current stints.
SELECT playerid, yearid, stints, coalesce(ab, 0) AS ab, coalesce(hits, 0) AS hits, batting_avg, slg, obp
FROM ({{ true_season_totals }})
