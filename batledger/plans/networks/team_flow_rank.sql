-- PageRank of the teams after 200 steps of power iteration, by which it has converged.
WITH RECURSIVE stints AS MATERIALIZED (
    SELECT teamid, lag(teamid) OVER (PARTITION BY playerid ORDER BY yearid, stint) AS left_team
    FROM ({{ current_stints }})
    WHERE teamid IS NOT NULL
), flows AS MATERIALIZED (
    SELECT left_team, teamid, count(*) AS moves FROM stints WHERE left_team <> teamid GROUP BY ALL
), teams AS MATERIALIZED (
    SELECT teamid, count(*) OVER () AS n,
        (SELECT coalesce(sum(moves), 0) FROM flows WHERE flows.teamid = t.teamid)::BIGINT AS moves_in,
        (SELECT coalesce(sum(moves), 0) FROM flows WHERE left_team = t.teamid)::BIGINT AS moves_out
    FROM (SELECT DISTINCT teamid FROM stints) t
), shares AS MATERIALIZED (
    SELECT giver.teamid AS giver, taker.teamid AS taker, 0.15 / giver.n + 0.85 * CASE
        WHEN giver.moves_out = 0 THEN 1 / giver.n ELSE coalesce(moves, 0) / giver.moves_out END AS share
    FROM teams giver JOIN teams taker ON giver.n = taker.n
    LEFT JOIN flows ON left_team = giver.teamid AND flows.teamid = taker.teamid
), steps AS (
    SELECT 0 AS step, teamid, 1 / n AS score FROM teams
    UNION ALL
    SELECT step + 1, taker, sum(score * share)
    FROM steps JOIN shares ON giver = teamid
    WHERE step < 200
    GROUP BY step, taker
)
SELECT teamid, moves_in, moves_out, score FROM steps JOIN teams USING (teamid) WHERE step = 200
