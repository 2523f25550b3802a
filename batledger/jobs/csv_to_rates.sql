-- The rated seasons of the CSV release.
SELECT playerid, yearid, stint, teamid, ab, hits,
    playerid IN (SELECT playerid FROM ({{ load_player_info_csv }})) AS has_biography,
    {{ row_rates }}
FROM ({{ load_batting_csv }})
