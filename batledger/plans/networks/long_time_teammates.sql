-- Pairs of players who shared a roster in five years or more.
WITH spots AS (SELECT DISTINCT playerid, yearid, teamid FROM ({{ current_stints }}))
SELECT a.playerid AS player_a, b.playerid AS player_b, count(DISTINCT yearid)::INT AS seasons,
    min(yearid) AS first_year, max(yearid) AS last_year, count(DISTINCT teamid)::INT AS teams
FROM spots a JOIN spots b USING (yearid, teamid)
WHERE a.playerid < b.playerid
GROUP BY player_a, player_b
HAVING seasons >= 5
