-- Kaplan-Meier survival of careers by debut decade.
WITH careers AS (
    SELECT (floor(min(yearid) / 10) * 10)::INT AS cohort, max(yearid) - min(yearid) + 1 AS career_years,
        max(yearid) = (SELECT max(yearid) FROM player_batting_by_year) AS is_open
    FROM player_batting_by_year
    GROUP BY playerid
), lengths AS (
    SELECT cohort, career_years, (
            SELECT count(*) FROM careers other
            WHERE other.cohort = careers.cohort AND other.career_years >= careers.career_years
        ) AS at_risk,
        count(*) FILTER (NOT is_open) AS ended, count(*) FILTER (is_open) AS still_open
    FROM careers
    GROUP BY cohort, career_years
)
SELECT *, product(1 - ended / at_risk) OVER (PARTITION BY cohort ORDER BY career_years) AS survival
FROM lengths
