-- The newest version of every stint.
SELECT *
FROM batting_stints
WHERE playerid IS NOT NULL AND yearid IS NOT NULL AND stint IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY playerid, yearid, stint ORDER BY revised_at DESC, record_id DESC) = 1
