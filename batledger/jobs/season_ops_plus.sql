-- Every stored season's OPS, and its OPS+ against its league.
WITH leagues AS (
    SELECT yearid, lgid, {{ pooled_rates }} FROM player_batting_by_year GROUP BY yearid, lgid
)
SELECT playerid, yearid, lgid, s.obp, s.slg, s.obp + s.slg AS ops, l.obp AS lg_obp, l.slg AS lg_slg,
    100 * (s.obp / nullif(l.obp, 0) + s.slg / nullif(l.slg, 0) - 1) AS ops_plus
FROM ({{ yearly_rates }}) s
LEFT JOIN leagues l USING (yearid, lgid)
