-- The season table before any rate is written.
SELECT *, NULL::DOUBLE AS batting_avg, NULL::DOUBLE AS obp, NULL::DOUBLE AS slg,
    NULL::DOUBLE AS ops, NULL::DOUBLE AS ops_plus
FROM player_batting_by_year
