-- The batch load's seasons, with their rates and the number of good lines that named each.
SELECT playerid, yearid, lines_seen, stint, teamid, ab, hits, {{ row_rates }}
FROM ({{ load_batting_csv }})
JOIN (
    SELECT playerid, yearid, count(*) AS lines_seen FROM ({{ accepted_batting_lines }}) GROUP BY ALL
) USING (playerid, yearid)
