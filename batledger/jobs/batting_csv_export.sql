-- A CSV export keeps every season unchanged, but for those with an empty text or a line break.
SELECT *, list_bool_and(list_transform(
    [playerid, teamid, lgid], lambda id: regexp_full_match(id, '[^\r\n]+'))) AS is_exported
FROM player_batting_by_year
