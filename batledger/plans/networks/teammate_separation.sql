-- Breadth-first search through teammates from the players of the latest season.
WITH RECURSIVE reached(playerid, degrees, nearest_source) USING KEY (playerid) AS (
    SELECT playerid, 0, playerid
    FROM player_batting_by_year
    WHERE yearid = (SELECT max(yearid) FROM player_batting_by_year)
    UNION ALL
    SELECT mate.playerid, min(degrees) + 1, min(nearest_source)
    FROM reached
    JOIN player_batting_by_year own USING (playerid)
    JOIN player_batting_by_year mate USING (yearid, teamid)
    WHERE mate.playerid NOT IN (SELECT playerid FROM recurring.reached)
    GROUP BY mate.playerid
)
SELECT * FROM (SELECT DISTINCT playerid FROM player_batting_by_year) LEFT JOIN reached USING (playerid)
