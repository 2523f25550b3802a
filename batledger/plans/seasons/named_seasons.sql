-- Every stored season with the player's name, age on June 30 and batting hand.
SELECT playerid, yearid, teamid,
    nullif(concat_ws(' ', nullif(trim(namefirst, ' '), ''), nullif(trim(namelast, ' '), '')), '') AS name,
    yearid - birthyear - CASE WHEN birthmonth > 6 THEN 1 ELSE 0 END AS age,
    bats, hits / nullif(ab, 0) AS batting_avg
FROM player_batting_by_year LEFT JOIN player_info USING (playerid)
