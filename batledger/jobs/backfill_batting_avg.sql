-- Every stored season with its three-decimal average.
SELECT *, {{ printed_average }} AS batting_avg
FROM player_batting_by_year
