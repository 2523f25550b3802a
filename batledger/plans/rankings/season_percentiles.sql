-- Each regular's slugging within the league season and within all of history.
SELECT playerid, yearid, lgid, slg, count(*) OVER (PARTITION BY yearid, lgid) AS peers,
    percent_rank() OVER (PARTITION BY yearid, lgid ORDER BY slg) AS percentile,
    rank() OVER (ORDER BY slg DESC) AS all_time_place
FROM ({{ yearly_rates }})
WHERE lgid IS NOT NULL AND ab >= 100 AND slg IS NOT NULL
