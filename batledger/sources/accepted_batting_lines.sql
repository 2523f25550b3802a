-- The good batting lines as typed records.
SELECT line_id, file_name, delivered_at,
    f[1] AS playerid, n[2] AS yearid, n[3] AS stint, f[4] AS teamid, f[5] AS lgid,
    n[6] AS games, n[7] AS ab, n[8] AS runs, n[9] AS hits, n[10] AS doubles, n[11] AS triples,
    n[12] AS hr, n[13] AS rbi, n[14] AS sb, n[15] AS cs, n[16] AS bb, n[17] AS so,
    n[18] AS ibb, n[19] AS hbp, n[20] AS sh, n[21] AS sf, n[22] AS gidp
FROM (
    SELECT *, list_transform(f, lambda v: try_cast(v AS INT)) AS n
    FROM ({{ checked_batting_lines }})
    WHERE reason IS NULL
)
