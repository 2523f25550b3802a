-- The stored biographies merged with the CSV release.
WITH released AS ({{ load_player_info_csv }}), compared AS (
    SELECT r.*, s.playerid IS NULL AS is_new, concat_ws(',',
        CASE WHEN r.birthyear IS DISTINCT FROM s.birthyear THEN 'birthyear' END,
        CASE WHEN r.birthmonth IS DISTINCT FROM s.birthmonth THEN 'birthmonth' END,
        CASE WHEN r.birthday IS DISTINCT FROM s.birthday THEN 'birthday' END,
        CASE WHEN r.birthcountry IS DISTINCT FROM s.birthcountry THEN 'birthcountry' END,
        CASE WHEN r.birthstate IS DISTINCT FROM s.birthstate THEN 'birthstate' END,
        CASE WHEN r.birthcity IS DISTINCT FROM s.birthcity THEN 'birthcity' END,
        CASE WHEN r.deathyear IS DISTINCT FROM s.deathyear THEN 'deathyear' END,
        CASE WHEN r.deathmonth IS DISTINCT FROM s.deathmonth THEN 'deathmonth' END,
        CASE WHEN r.deathday IS DISTINCT FROM s.deathday THEN 'deathday' END,
        CASE WHEN r.deathcountry IS DISTINCT FROM s.deathcountry THEN 'deathcountry' END,
        CASE WHEN r.deathstate IS DISTINCT FROM s.deathstate THEN 'deathstate' END,
        CASE WHEN r.deathcity IS DISTINCT FROM s.deathcity THEN 'deathcity' END,
        CASE WHEN r.namefirst IS DISTINCT FROM s.namefirst THEN 'namefirst' END,
        CASE WHEN r.namelast IS DISTINCT FROM s.namelast THEN 'namelast' END,
        CASE WHEN r.namegiven IS DISTINCT FROM s.namegiven THEN 'namegiven' END,
        CASE WHEN r.weight IS DISTINCT FROM s.weight THEN 'weight' END,
        CASE WHEN r.height IS DISTINCT FROM s.height THEN 'height' END,
        CASE WHEN r.bats IS DISTINCT FROM s.bats THEN 'bats' END,
        CASE WHEN r.throws IS DISTINCT FROM s.throws THEN 'throws' END,
        CASE WHEN r.debut IS DISTINCT FROM s.debut THEN 'debut' END,
        CASE WHEN r.finalgame IS DISTINCT FROM s.finalgame THEN 'finalgame' END,
        CASE WHEN r.retroid IS DISTINCT FROM s.retroid THEN 'retroid' END,
        CASE WHEN r.bbrefid IS DISTINCT FROM s.bbrefid THEN 'bbrefid' END) AS changed
    FROM released r LEFT JOIN player_info s ON s.playerid = r.playerid
)
SELECT {{ biography_columns }},
    CASE WHEN is_new THEN 'inserted' WHEN changed = '' THEN 'unchanged' ELSE 'updated' END AS outcome,
    CASE WHEN NOT is_new THEN nullif(changed, '') END AS changed_columns
FROM compared
UNION ALL
SELECT *, 'kept', NULL FROM player_info ANTI JOIN released USING (playerid)
