-- Each year's first ten home-run hitters.
SELECT yearid, row_number() OVER (PARTITION BY yearid ORDER BY hr DESC, playerid)::INT AS place,
    playerid, hr
FROM ({{ true_season_totals }})
WHERE hr > 0
QUALIFY place <= 10
