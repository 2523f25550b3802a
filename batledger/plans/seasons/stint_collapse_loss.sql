-- The last stint of each season against the others.
WITH stints AS (
    SELECT *, stint = max(stint) OVER (PARTITION BY playerid, yearid) AS kept
    FROM ({{ current_stints }})
)
SELECT playerid, yearid, count(*) AS stints, max(stint) AS kept_stint,
    max(ab) FILTER (kept) AS kept_ab, max(hits) FILTER (kept) AS kept_hits,
    coalesce(sum(ab) FILTER (NOT kept), 0)::BIGINT AS lost_ab,
    coalesce(sum(hits) FILTER (NOT kept), 0)::BIGINT AS lost_hits,
    kept_hits / nullif(kept_ab, 0) AS kept_avg,
    sum(hits) FILTER (ab IS NOT NULL) / nullif(sum(ab) FILTER (hits IS NOT NULL), 0) AS full_avg
FROM stints
GROUP BY playerid, yearid
HAVING count(*) > 1
