-- The report line of every stored season.
SELECT playerid, yearid,
    concat_ws(chr(9), '', playerid, yearid, coalesce(hits, 0), coalesce(ab, 0),
        ' Hits = ' || coalesce(hits, 0), ' At Bats = ' || coalesce(ab, 0),
        coalesce({{ printed_average_text }}, '')) AS report_line
FROM player_batting_by_year
