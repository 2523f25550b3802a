-- Every stored season with its three rates.
SELECT *, {{ row_rates }}
FROM player_batting_by_year
