-- The stored seasons after applying a relation named patches.
SELECT playerid, yearid, stint, teamid, lgid,
    CASE WHEN map_contains(cells, 'games') THEN cells['games'] ELSE games END AS games,
    CASE WHEN map_contains(cells, 'ab') THEN cells['ab'] ELSE ab END AS ab,
    CASE WHEN map_contains(cells, 'runs') THEN cells['runs'] ELSE runs END AS runs,
    CASE WHEN map_contains(cells, 'hits') THEN cells['hits'] ELSE hits END AS hits,
    CASE WHEN map_contains(cells, 'doubles') THEN cells['doubles'] ELSE doubles END AS doubles,
    CASE WHEN map_contains(cells, 'triples') THEN cells['triples'] ELSE triples END AS triples,
    CASE WHEN map_contains(cells, 'hr') THEN cells['hr'] ELSE hr END AS hr,
    CASE WHEN map_contains(cells, 'rbi') THEN cells['rbi'] ELSE rbi END AS rbi,
    CASE WHEN map_contains(cells, 'sb') THEN cells['sb'] ELSE sb END AS sb,
    CASE WHEN map_contains(cells, 'cs') THEN cells['cs'] ELSE cs END AS cs,
    CASE WHEN map_contains(cells, 'bb') THEN cells['bb'] ELSE bb END AS bb,
    CASE WHEN map_contains(cells, 'so') THEN cells['so'] ELSE so END AS so,
    CASE WHEN map_contains(cells, 'ibb') THEN cells['ibb'] ELSE ibb END AS ibb,
    CASE WHEN map_contains(cells, 'hbp') THEN cells['hbp'] ELSE hbp END AS hbp,
    CASE WHEN map_contains(cells, 'sh') THEN cells['sh'] ELSE sh END AS sh,
    CASE WHEN map_contains(cells, 'sf') THEN cells['sf'] ELSE sf END AS sf,
    CASE WHEN map_contains(cells, 'gidp') THEN cells['gidp'] ELSE gidp END AS gidp
FROM player_batting_by_year
FULL JOIN (
    SELECT playerid, yearid, map_from_entries(list((stat, new_value))) AS cells
    FROM (
        SELECT * FROM patches
        QUALIFY row_number() OVER (
            PARTITION BY playerid, yearid, stat ORDER BY written_at DESC, patch_id DESC) = 1
    )
    GROUP BY playerid, yearid
) USING (playerid, yearid)
