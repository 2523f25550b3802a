-- The seasons whose rates differ between two full recomputations, at the cut-off and at the end.
WITH at_cut_off AS (
    WITH patches AS (
        SELECT * FROM ({{ valid_patches }}) WHERE received_at < TIMESTAMPTZ '2018-10-01 00:00:00+00'
    )
    SELECT playerid, yearid, {{ row_rates }} FROM ({{ patched_seasons }})
), at_end AS (
    SELECT playerid, yearid, {{ row_rates }} FROM ({{ upsert_columns }})
)
SELECT playerid, yearid, a.batting_avg AS old_batting_avg, a.slg AS old_slg, a.obp AS old_obp,
    b.batting_avg, b.slg, b.obp
FROM at_end b LEFT JOIN at_cut_off a USING (playerid, yearid)
WHERE a.batting_avg IS DISTINCT FROM b.batting_avg
    OR a.slg IS DISTINCT FROM b.slg OR a.obp IS DISTINCT FROM b.obp
