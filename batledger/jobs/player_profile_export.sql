-- Everyone in either table, with their seasons in order.
SELECT playerid, namefirst, namelast, birthcity, debut, coalesce(seasons, []) AS seasons
FROM player_info
FULL JOIN (
    SELECT playerid, list(struct_pack(yearid, teamid, ab, hits, hr) ORDER BY yearid) AS seasons
    FROM player_batting_by_year
    GROUP BY playerid
) USING (playerid)
