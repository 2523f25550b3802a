-- Pairs with one birth date and initial whose last names are within two edits. DuckDB counts
-- edits in bytes, so the code points of each pair are first renamed to single-byte ones.
WITH cleaned AS (
    SELECT playerid, birthyear, birthmonth, birthday,
        unicode(lower(trim(nfc_normalize(namefirst), ' '))) AS initial,
        regexp_extract_all(lower(trim(nfc_normalize(namelast), ' ')), '(?s).') AS letters
    FROM player_info
    WHERE trim(namefirst, ' ') <> '' AND trim(namelast, ' ') <> ''
), pairs AS (
    SELECT a.playerid AS player_a, b.playerid AS player_b, a.letters AS x, b.letters AS y,
        list_distinct(a.letters || b.letters) AS alphabet
    FROM cleaned a JOIN cleaned b USING (birthyear, birthmonth, birthday, initial)
    WHERE a.playerid < b.playerid
)
SELECT *
FROM (
    SELECT player_a, player_b, levenshtein(
        array_to_string(list_transform(x, lambda c: chr(list_position(alphabet, c))), ''),
        array_to_string(list_transform(y, lambda c: chr(list_position(alphabet, c))), '')
    )::INT AS distance
    FROM pairs
)
WHERE distance <= 2
