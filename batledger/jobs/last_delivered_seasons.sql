-- The record that a merge of all deliveries stores for each season.
SELECT {{ batting_columns }}
FROM batting_stints
WHERE playerid IS NOT NULL AND yearid IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY playerid, yearid
    ORDER BY delivered_at DESC, stint DESC NULLS LAST, record_id DESC) = 1
