SELECT * REPLACE (coalesce(hits, 0) AS hits, coalesce(ab, 0) AS ab) FROM player_batting_by_year
