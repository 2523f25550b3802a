-- What the CSV release alone holds about each player.
SELECT coalesce(s.playerid, p.playerid) AS playerid, count(s.yearid) AS seasons,
    min(s.yearid) AS first_year, max(s.yearid) AS last_year,
    bool_or(p.playerid IS NOT NULL) AS has_biography
FROM ({{ load_batting_csv }}) s
FULL JOIN ({{ load_player_info_csv }}) p ON s.playerid = p.playerid
GROUP BY 1
