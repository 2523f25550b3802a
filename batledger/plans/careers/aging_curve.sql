-- The change in slugging from each age to the next.
WITH used AS (
    SELECT * FROM ({{ yearly_rates }}) WHERE ab >= 100 AND slg IS NOT NULL
), ages AS (
    SELECT a.yearid - birthyear AS age, count(*) AS pairs,
        sum(least(a.ab, b.ab) * a.slg) / sum(least(a.ab, b.ab)) AS slg_before,
        sum(least(a.ab, b.ab) * b.slg) / sum(least(a.ab, b.ab)) AS slg_after,
        slg_after - slg_before AS slg_change
    FROM used a JOIN used b USING (playerid) JOIN player_info USING (playerid)
    WHERE b.yearid = a.yearid + 1 AND birthyear IS NOT NULL
    GROUP BY age
)
SELECT *, sum(slg_change) OVER (ORDER BY age) AS cumulative_change FROM ages
