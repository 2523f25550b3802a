-- The last good biography line of every player.
SELECT f[1] AS playerid,
    f[2]::INT AS birthyear, f[3]::INT AS birthmonth, f[4]::INT AS birthday,
    f[5] AS birthcountry, f[6] AS birthstate, f[7] AS birthcity,
    f[8]::INT AS deathyear, f[9]::INT AS deathmonth, f[10]::INT AS deathday,
    f[11] AS deathcountry, f[12] AS deathstate, f[13] AS deathcity,
    f[14] AS namefirst, f[15] AS namelast, f[16] AS namegiven,
    f[17]::DOUBLE AS weight, f[18] AS height, f[19] AS bats, f[20] AS throws,
    f[21]::DATE AS debut, f[22]::DATE AS finalgame, f[23] AS retroid, f[24] AS bbrefid
FROM ({{ checked_people_lines }})
WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY f[1] ORDER BY delivered_at DESC, line_id DESC) = 1
