-- Running career totals after each stint.
SELECT playerid, yearid, stint, row_number() OVER career AS stint_no,
    sum(coalesce(ab, 0)) OVER career::BIGINT AS career_ab,
    sum(coalesce(hits, 0)) OVER career::BIGINT AS career_hits,
    sum(coalesce(hr, 0)) OVER career::BIGINT AS career_hr,
    career_hits / nullif(career_ab, 0) AS career_avg
FROM ({{ current_stints }})
WINDOW career AS (PARTITION BY playerid ORDER BY yearid, stint)
