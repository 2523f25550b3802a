-- The stored seasons merged with the delivered records.
WITH delivered AS ({{ last_delivered_seasons }})
SELECT d.*, CASE WHEN s.playerid IS NULL THEN 'inserted'
    WHEN d IS DISTINCT FROM s THEN 'updated' ELSE 'unchanged' END AS outcome
FROM delivered d
LEFT JOIN player_batting_by_year s ON s.playerid = d.playerid AND s.yearid = d.yearid
UNION ALL
SELECT *, 'kept' FROM player_batting_by_year ANTI JOIN delivered USING (playerid, yearid)
