-- Each playerid's person, found by passing the least playerid along shared register ids.
WITH RECURSIVE entries AS MATERIALIZED (
    SELECT playerid, register, register_id
    FROM player_info UNPIVOT (register_id FOR register IN (retroid, bbrefid))
    WHERE trim(register_id, ' ') <> ''
), persons(playerid, person_id) USING KEY (playerid) AS (
    SELECT playerid, playerid FROM player_info
    UNION ALL
    SELECT other.playerid, min(offer.person_id)
    FROM (
        SELECT register, register_id, min(person_id) AS person_id
        FROM persons JOIN entries USING (playerid)
        GROUP BY register, register_id
    ) offer
    JOIN entries other USING (register, register_id)
    JOIN recurring.persons held ON held.playerid = other.playerid
    WHERE offer.person_id < held.person_id
    GROUP BY other.playerid
)
SELECT playerid, person_id, count(*) OVER (PARTITION BY person_id) AS ids,
    coalesce(sum(hits) OVER (PARTITION BY person_id), 0)::BIGINT AS person_hits
FROM persons
LEFT JOIN (SELECT playerid, sum(hits) AS hits FROM player_batting_by_year GROUP BY playerid)
    USING (playerid)
