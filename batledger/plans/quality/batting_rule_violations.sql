-- Each record and rule that it breaks.
SELECT DISTINCT record_id, rule, playerid, yearid, stint
FROM (
    UNPIVOT (
        SELECT record_id, playerid, yearid, stint,
            playerid IS NULL OR yearid IS NULL OR stint IS NULL AS missing_key,
            list_min([{{ count_columns }}]) < 0 AS negative_count,
            hits > ab AS hits_over_ab,
            doubles::BIGINT + triples + hr > hits AS extra_bases_over_hits,
            so::BIGINT + hits > ab AS strikeouts_over_outs,
            hr > runs AS hr_over_runs,
            ibb > bb AS ibb_over_bb,
            sf IS NULL AND yearid >= 1954 AS sf_missing
        FROM batting_stints
    ) ON COLUMNS(* EXCLUDE (record_id, playerid, yearid, stint)) INTO NAME rule VALUE broken
)
WHERE broken
