-- Each run of equal figures among a stint's records.
WITH records AS (
    SELECT DISTINCT playerid, yearid, stint, record_id, revised_at, ab, hits,
        row(teamid, lgid, {{ count_columns }}) AS figures
    FROM batting_stints
    WHERE playerid IS NOT NULL AND yearid IS NOT NULL AND stint IS NOT NULL
), marked AS (
    SELECT *, figures IS DISTINCT FROM lag(figures) OVER (
        PARTITION BY playerid, yearid, stint ORDER BY revised_at, record_id) AS starts
    FROM records
), numbered AS (
    SELECT *, sum(starts::INT) OVER (
        PARTITION BY playerid, yearid, stint ORDER BY revised_at, record_id)::INT AS version_no
    FROM marked
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY playerid, yearid, stint, version_no) AS records
    FROM numbered
)
SELECT playerid, yearid, stint, version_no, record_id, ab, hits, revised_at AS valid_from,
    lead(revised_at) OVER (PARTITION BY playerid, yearid, stint ORDER BY version_no) AS valid_to,
    records
FROM counted
WHERE starts
