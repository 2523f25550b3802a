-- Each player's component, found by passing the least playerid on until nothing changes.
WITH RECURSIVE spots AS MATERIALIZED (
    SELECT DISTINCT playerid, yearid, teamid FROM ({{ current_stints }})
), labelled(playerid, component) USING KEY (playerid) AS (
    SELECT DISTINCT playerid, playerid FROM spots
    UNION ALL
    SELECT mate.playerid, min(offer.component)
    FROM (
        SELECT yearid, teamid, min(component) AS component
        FROM labelled JOIN spots USING (playerid)
        GROUP BY yearid, teamid
    ) offer
    JOIN spots mate USING (yearid, teamid)
    JOIN recurring.labelled held ON held.playerid = mate.playerid
    WHERE offer.component < held.component
    GROUP BY mate.playerid
)
SELECT playerid, component, count(*) OVER (PARTITION BY component) AS players FROM labelled
