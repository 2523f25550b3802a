-- The last good batting line of every season.
SELECT {{ batting_columns }}
FROM ({{ accepted_batting_lines }})
QUALIFY row_number() OVER (
    PARTITION BY playerid, yearid
    ORDER BY delivered_at DESC, stint DESC NULLS LAST, line_id DESC) = 1
