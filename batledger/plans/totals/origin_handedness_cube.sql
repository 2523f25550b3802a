-- Batting by country, hand and decade with every subtotal.
SELECT country, hand, decade, count(DISTINCT playerid) AS players, count(*) AS seasons,
    coalesce(sum(hr), 0)::BIGINT AS hr,
    sum(hits) FILTER (ab IS NOT NULL) / nullif(sum(ab) FILTER (hits IS NOT NULL), 0) AS batting_avg
FROM (
    SELECT *, coalesce(birthcountry, 'unknown') AS country, (floor(yearid / 10) * 10)::INT AS decade,
        CASE WHEN upper(trim(bats, ' ')) IN ('L', 'R', 'B') THEN upper(trim(bats, ' '))
            ELSE 'unknown' END AS hand
    FROM player_batting_by_year LEFT JOIN player_info USING (playerid)
)
GROUP BY CUBE (country, hand, decade)
HAVING count(*) > 0
