-- Each patch once, if it has a whole key and names a count column.
SELECT DISTINCT * EXCLUDE note
FROM season_patches
WHERE playerid IS NOT NULL AND yearid IS NOT NULL
    AND list_contains(string_split('{{ count_columns }}', ', '), stat)
