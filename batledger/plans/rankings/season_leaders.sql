-- The top ten qualified batters of each league season in each rate.
WITH qualified AS (
    SELECT *
    FROM (
        SELECT yearid, lgid, playerid, coalesce(sum(list_sum([ab, bb, hbp, sh, sf])), 0)::BIGINT AS pa,
            {{ pooled_rates }}
        FROM ({{ current_stints }})
        GROUP BY yearid, lgid, playerid
    )
    JOIN (SELECT yearid, lgid, max(games) AS games FROM team_seasons GROUP BY yearid, lgid)
        USING (yearid, lgid)
    WHERE 10 * pa >= 31::BIGINT * games
)
SELECT yearid, lgid, metric, playerid, pa, rate,
    rank() OVER (PARTITION BY yearid, lgid, metric ORDER BY rate DESC)::INT AS place
FROM qualified UNPIVOT (rate FOR metric IN (batting_avg, slg, obp))
QUALIFY place <= 10
