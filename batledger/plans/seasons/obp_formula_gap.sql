-- Both on-base formulas applied to the regulars of each modern season.
SELECT yearid, count(*) AS seasons,
    sum(reached) / sum(chances) AS obp_early, sum(reached) / sum(chances + sf) AS obp_modern,
    avg(reached / chances - reached / (chances + sf)) AS mean_gap,
    max(reached / chances - reached / (chances + sf)) AS max_gap
FROM (
    SELECT yearid, sf, {{ times_on_base }} AS reached, ab::BIGINT + bb + hbp AS chances
    FROM player_batting_by_year
    WHERE yearid >= 1954 AND ab >= 100 AND hits >= 0 AND bb >= 0 AND hbp >= 0 AND sf >= 0
)
GROUP BY yearid
