-- Each biography and rule that it breaks.
SELECT playerid, rule
FROM (
    UNPIVOT (
        SELECT playerid,
            birthyear::BIGINT + birthmonth + birthday IS NOT NULL AND (birthyear NOT BETWEEN 1 AND 9999
                OR try(make_date(birthyear, birthmonth, birthday)) IS NULL) AS bad_birth_date,
            deathyear::BIGINT + deathmonth + deathday IS NOT NULL AND (deathyear NOT BETWEEN 1 AND 9999
                OR try(make_date(deathyear, deathmonth, deathday)) IS NULL) AS bad_death_date,
            deathyear < birthyear AS death_before_birth,
            debut > finalgame AS debut_after_final,
            NOT regexp_full_match(height, '[0-9][0-9]') AS bad_height,
            weight NOT BETWEEN 50 AND 500 AS bad_weight,
            bats NOT IN ('L', 'R', 'B') AS bad_bats,
            throws NOT IN ('L', 'R') AS bad_throws,
            trim(coalesce(namelast, ''), ' ' || chr(9)) = '' AS no_last_name
        FROM player_info
    ) ON COLUMNS(* EXCLUDE playerid) INTO NAME rule VALUE broken
)
WHERE broken
