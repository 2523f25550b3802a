"""Tests for audit, totals, ranking and career queries on small tables with hand-computed results.

Each case covers a boundary condition of its query. All players and teams are fictional.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pyarrow.parquet as pq
import pytest

from batledger import schemas
from batledger.catalog import QUERIES
from tests.support import make_arrow_table, timestamp_at_day, to_sorted_tuples

TABLES = {
    "stints": ("batting_stints", schemas.STINT_RECORD_SCHEMA),
    "seasons": ("player_batting_by_year", schemas.BATTING_SCHEMA),
    "people": ("player_info", schemas.BIOGRAPHY_SCHEMA),
    "teams": ("team_seasons", schemas.TEAM_SEASON_SCHEMA),
    "series": ("postseason_series", schemas.POSTSEASON_SERIES_SCHEMA),
    "franchises": ("franchises", schemas.FRANCHISE_SCHEMA),
}

CASES = {}


def register_case(name, columns, expected, **input_tables):
    CASES[name] = columns.split(), expected, input_tables


def make_stint(playerid, yearid=2000, **overrides):
    """Build a stint record, defaulting to stint 1, team T, league L and zero for all counting stats."""
    defaults = {
        "stint": 1,
        "teamid": "T",
        "lgid": "L",
        "revised_at": timestamp_at_day(0),
        "delivered_at": timestamp_at_day(0),
    }
    counts = dict.fromkeys(schemas.COUNTS, 0)
    return {"playerid": playerid, "yearid": yearid} | defaults | counts | overrides


def make_person(playerid, **overrides):
    return {"playerid": playerid, "namelast": "Last"} | overrides


def make_team(teamid, **overrides):
    return {"teamid": teamid, "yearid": 2000, "lgid": "L"} | overrides


def birth_date_fields(year, month, day_of_month):
    return {"birthyear": year, "birthmonth": month, "birthday": day_of_month}


def series(winner, loser):
    return {
        "yearid": 2000,
        "round_code": "R1",
        "teamidwinner": winner,
        "teamidloser": loser,
    }


register_case(
    "batting_rule_violations",
    "playerid rule",
    [
        ("late", "sf_missing"),
        ("over", "hits_over_ab"),
        ("over", "strikeouts_over_outs"),
    ],
    stints=[
        make_stint("full", ab=3, hits=3, doubles=3),
        make_stint("over", ab=3, hits=4),
        make_stint("unknown", ab=None, hits=4),
        make_stint("early", 1953, sf=None),
        make_stint("late", 1954, sf=None),
    ],
)
register_case(
    "biography_violations",
    "playerid rule",
    [
        ("b", "bad_bats"),
        ("b", "bad_birth_date"),
        ("b", "bad_weight"),
        ("b", "no_last_name"),
    ],
    people=[
        make_person(
            "a",
            **birth_date_fields(2000, 2, 29),
            weight=500.0,
            height="72",
            deathyear=2000,
        ),
        make_person(
            "b", **birth_date_fields(1900, 2, 29), weight=49.5, bats="l", namelast=" \t"
        ),
    ],
)
register_case(
    "broken_references",
    "kind ref_id yearid referrers",
    [
        ("no_batting", "a", None, 1),
        ("no_biography", "A", None, 2),
        ("no_franchise", "gone", None, 1),
        ("no_team_season", "T", 2001, 1),
    ],
    stints=[
        *2 * [make_stint("A", record_id=7)],
        make_stint("A", 2001),
        make_stint(None, teamid=None),
    ],
    people=[make_person("a", debut=date(2000, 4, 1)), make_person("never played")],
    teams=[make_team("T", franchid="gone"), make_team("U")],
)
register_case(
    "team_runs_reconciliation",
    "teamid problem player_runs difference",
    [
        ("U", "mismatch", 0, -1),
        ("V", "no_stints", 0, None),
        ("W", "no_team_season", 3, None),
    ],
    stints=[
        make_stint("a", runs=5, revised_at=timestamp_at_day(1)),
        make_stint("a", runs=9),
        make_stint("b", teamid="U", runs=None),
        make_stint("c", teamid="W", runs=3),
    ],
    teams=[make_team("T", runs=5), make_team("U", runs=1), make_team("V")],
)
register_case(
    "release_diff",
    "playerid column_name old_value new_value",
    [("cleared", "hr", "0", None), ("new", "*", None, None)],
    stints=[
        make_stint("cleared", delivered_at=timestamp_at_day(180.99)),
        make_stint("cleared", hr=None, delivered_at=timestamp_at_day(181)),
        make_stint("stale", revised_at=timestamp_at_day(5)),
        make_stint("stale", hr=9, delivered_at=timestamp_at_day(200)),
        make_stint("new", delivered_at=timestamp_at_day(181)),
    ],
)
register_case(
    "stat_coverage",
    "lgid stat null_rows zero_rows min_value known_share",
    [(None, stat, 0, 1, 0, 1.0) for stat in sorted(schemas.COUNTS)]
    + [
        ("NA", "sf", 1, 0, -1, 0.5) if stat == "sf" else ("NA", stat, 0, 2, 0, 1.0)
        for stat in sorted(schemas.COUNTS)
    ],
    seasons=[
        make_stint("a", lgid=None),
        make_stint("b", lgid="NA", sf=None),
        make_stint("c", lgid="NA", sf=-1),
    ],
)
register_case(
    "duplicate_player_candidates",
    "player_a player_b distance",
    [("a", "b", 0), ("a", "c", 2), ("b", "c", 2)],
    people=[
        make_person(
            playerid,
            **birth_date_fields(1950, 1, 2),
            namefirst=first_name,
            namelast=last_name,
        )
        for playerid, first_name, last_name in [
            ("a", "Jo", "Pe\u00f1a"),
            ("b", " j", "PEN\u0303A "),
            ("c", "Jim", "Penas"),
            ("d", "Jan", "Bird"),
            ("e", "Al", "Pe\u00f1a"),
        ]
    ],
)
register_case(
    "player_identity_groups",
    "playerid person_id ids person_hits",
    [
        ("a", "a", 3, 7),
        ("b", "a", 3, 7),
        ("c", "a", 3, 7),
        ("d", "d", 1, 0),
        ("e", "e", 1, 0),
    ],
    people=[
        make_person("a", retroid="x"),
        make_person("b", retroid="x", bbrefid="y"),
        make_person("c", bbrefid="y"),
        make_person("d", retroid=" ", bbrefid="x"),
        make_person("e", retroid=" "),
    ],
    seasons=[
        make_stint("a", hits=3),
        make_stint("c", hits=4),
        make_stint("d", hits=None),
    ],
)
register_case(
    "true_season_totals",
    "stints teams ab hits cs batting_avg",
    [(2, 1, 30, 4, None, 0.4)],
    stints=[
        make_stint("a", ab=10, hits=4, cs=None),
        make_stint("a", stint=2, teamid=None, ab=20, hits=None, cs=None),
        make_stint("a", stint=None, ab=99),
    ],
)
register_case(
    "career_totals",
    "namelast first_year last_year seasons sf obp",
    [(None, 1953, 1956, 2, 10, 6 / 25)],
    stints=[
        make_stint("a", 1953, ab=10, hits=3, sf=5),
        make_stint("a", 1956, ab=10, hits=3, sf=5),
    ],
)
register_case(
    "career_to_date",
    "stint_no stint career_ab career_avg",
    [(1, 2, 0, None), (2, 10, 4, 0.25), (3, 1, 2, 0.5)],
    stints=[
        make_stint("a", 2001, ab=-2),
        make_stint("a", stint=10, ab=4, hits=1),
        make_stint("a", stint=2, ab=None),
    ],
)
register_case(
    "park_adjusted_ops_plus",
    "playerid stints trips ops_plus",
    [("a", 2, 40, (80 * 10 + 100 * 30) / 40)],
    stints=[
        make_stint("a", ab=10, hits=3),
        make_stint("a", stint=2, teamid="U", ab=30, hits=9),
        make_stint("b", ab=10, hits=10, sf=None),
    ],
    teams=[make_team("T", bpf=125), make_team("U", bpf=0)],
)
register_case(
    "league_rates_rollup",
    "level yearid lgid players ab",
    [
        ("all", None, None, 1, 3),
        ("league", None, None, 1, 2),
        ("league", None, "L", 1, 1),
        ("league_season", 2000, None, 1, 2),
        ("league_season", 2000, "L", 1, 1),
        ("season", 2000, None, 1, 3),
    ],
    stints=[make_stint("a", ab=1), make_stint("a", stint=2, lgid=None, ab=2)],
)
register_case(
    "origin_handedness_cube",
    "country hand decade players seasons batting_avg",
    [
        (country, hand, decade, 1, 2, 0.25)
        for country in (None, "unknown")
        for hand in (None, "L")
        for decade in (None, 1990)
    ],
    seasons=[
        make_stint("a", 1990, ab=4, hits=1),
        make_stint("a", 1999, ab=6, hits=None),
    ],
    people=[make_person("a", bats=" l ")],
)
register_case(
    "team_season_batting",
    "teamid franchname players ab batting_avg win_pct",
    [("T", "First", 1, 8, 0.125, 0.75), ("U", None, 0, 0, None, None)],
    stints=[
        make_stint("a", ab=4, hits=1),
        make_stint("a", stint=3, ab=4),
        make_stint("b", teamid="u", ab=9),
    ],
    teams=[
        make_team("T", franchid="F", wins=3, losses=1),
        make_team("U", wins=0, losses=0),
    ],
    franchises=[{"franchid": "F", "franchname": "First"}],
)
register_case(
    "postseason_batting_edge",
    "series rated better_won better_share",
    [(3, 2, 1, 0.5)],
    stints=[
        make_stint("a", ab=4, hits=2),
        make_stint("b", teamid="U", ab=2, hits=1),
        make_stint("c", teamid="V", ab=4, hits=1),
    ],
    series=[series("T", "U"), series("T", "V"), series("T", None), series("T", None)],
)

# Nine players with distinct ranks, two tied for tenth and one outside the top ten.
PLAYER_TOTALS = dict(
    zip("abcdefghijkl", [20, 19, 18, 17, 16, 15, 14, 13, 12, 11, 11, 10])
)
TOP_TEN_RANKS = list(zip("abcdefghijk", [*range(1, 11), 10]))

register_case(
    "season_leaders",
    "metric playerid place",
    [
        (metric, *player_rank)
        for metric in ("batting_avg", "obp", "slg")
        for player_rank in TOP_TEN_RANKS
    ],
    stints=[
        *(make_stint(p, ab=31, hits=n) for p, n in PLAYER_TOTALS.items()),
        make_stint("short", ab=30, hits=30),
    ],
    teams=[make_team("T", games=9), make_team("U", games=10)],
)
register_case(
    "franchise_leaders",
    "stat playerid place",
    [("sb", *player_rank) for player_rank in TOP_TEN_RANKS],
    stints=[
        *(make_stint(p, sb=n) for p, n in PLAYER_TOTALS.items()),
        make_stint("stray", teamid="U", sb=99),
    ],
    teams=[make_team("T", franchid="F"), make_team("U", franchid="unlisted")],
    franchises=[{"franchid": "F"}],
)
register_case(
    "record_progression",
    "playerid record_value previous_record broken_in",
    [("a", 5, None, 2002), ("b", 5, None, 2002), ("e", 7, 5, None)],
    seasons=[
        *(make_stint(player, sb=5) for player in "ab"),
        make_stint("c", 2001, sb=5),
        make_stint("d", 2002, sb=6),
        make_stint("e", 2002, sb=7),
        make_stint("f", lgid=None, sb=9),
    ],
)
register_case(
    "season_percentiles",
    "playerid peers percentile all_time_place",
    [("a", 3, 0.5, 2), ("b", 3, 0.5, 2), ("c", 3, 0.0, 4), ("d", 1, 0.0, 1)],
    seasons=[
        make_stint("a", ab=100, hits=30),
        make_stint("b", ab=300, hits=90),
        make_stint("c", ab=100, hits=10),
        make_stint("d", 2001, ab=100, hits=40),
        make_stint("e", ab=99, hits=99),
    ],
)
register_case(
    "peak_five_seasons",
    "start_year seasons total_bases slg",
    [(2000, 2, 14, None)],
    stints=[
        make_stint("a", hits=10),
        make_stint("a", 2004, hits=1, hr=1, doubles=None),
        make_stint("a", 2005, hits=10),
    ],
)
register_case(
    "season_streaks",
    "first_year last_year hits",
    [(2000, 2001, 180), (2003, 2004, 180)],
    seasons=[
        *(
            make_stint("a", year, ab=300, hits=90)
            for year in (2000, 2001, 2003, 2004, 2006)
        ),
        make_stint("a", 2005, ab=1001, hits=300),
    ],
)
register_case(
    "aging_curve",
    "age pairs slg_before slg_change cumulative_change",
    [(25, 2, 0.35, 0.025, 0.025), (26, 1, 0.3, -0.2, -0.175)],
    seasons=[
        *(
            make_stint("a", 2000 + n, ab=100, hits=hits)
            for n, hits in enumerate([20, 30, 10])
        ),
        make_stint("a", 2004, ab=100, hits=9),
        make_stint("b", ab=300, hits=120),
        make_stint("b", 2001, ab=500, hits=200),
    ],
    people=[
        make_person("a", birthyear=1975),
        make_person("b", **birth_date_fields(1975, 12, 31)),
    ],
)
register_case(
    "career_survival",
    "career_years at_risk ended still_open survival",
    [(1, 3, 1, 1, 2 / 3), (3, 1, 1, 0, 0.0)],
    seasons=[
        make_stint("a"),
        make_stint("b"),
        make_stint("b", 2002),
        make_stint("c", 2005),
    ],
)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    def run_case(name, data_dir):
        columns, _, input_tables = CASES[name]
        for alias, (table_name, schema) in TABLES.items():
            rows = [
                {"record_id": n} | row
                for n, row in enumerate(input_tables.get(alias, []))
            ]
            pq.write_table(
                make_arrow_table(schema, rows), data_dir / f"{table_name}.parquet"
            )
        return to_sorted_tuples(QUERIES[name](spark, str(data_dir)), *columns)

    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(run_case, name, tmp_path_factory.mktemp(name))
            for name in CASES
        }


@pytest.mark.parametrize("name", CASES)
def test_query_returns_expected_rows(results, name):
    assert results[name].result() == [pytest.approx(row) for row in CASES[name][1]]
