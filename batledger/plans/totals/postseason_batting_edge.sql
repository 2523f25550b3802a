-- How often the better-slugging team won its series.
WITH teams AS (
    SELECT teamid, yearid, {{ pooled_rates }} FROM ({{ current_stints }}) GROUP BY teamid, yearid
)
SELECT (floor(s.yearid / 10) * 10)::INT AS decade, round_code, count(*) AS series,
    count(w.slg + l.slg) AS rated, count(*) FILTER (w.slg > l.slg) AS better_won,
    better_won / nullif(rated, 0) AS better_share
FROM (SELECT DISTINCT * FROM postseason_series) s
LEFT JOIN teams w ON w.yearid = s.yearid AND w.teamid = s.teamidwinner
LEFT JOIN teams l ON l.yearid = s.yearid AND l.teamid = s.teamidloser
GROUP BY decade, round_code
