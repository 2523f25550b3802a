-- Each published team season with its players' batting.
SELECT teamid, yearid, franchname, count(DISTINCT playerid) AS players,
    {{ headline_sums }},
    {{ pooled_rates }},
    wins / nullif(wins::BIGINT + losses, 0) AS win_pct
FROM team_seasons
LEFT JOIN franchises USING (franchid)
LEFT JOIN ({{ current_stints }}) USING (teamid, yearid)
GROUP BY teamid, yearid, franchname, wins, losses
