"""Test rate formulas and batting average formatting against hand-computed and exact values."""

from decimal import ROUND_HALF_EVEN, Decimal

import numpy as np
import pytest
from pyspark.sql.functions import col, explode, lit, sequence

from batledger.functions import printing, rates
from batledger.operators.shaping import filter_early_era, filter_modern_era
from batledger.schemas import BATTING_SCHEMA
from tests.support import make_df, to_sorted_tuples

INT_MAX = 2**31 - 1
INPUT_COLUMNS = ["yearid", "ab", "hits", "doubles", "triples", "hr", "bb", "hbp", "sf"]

# Each case is (inputs, (batting average, slugging, on-base percentage, formatted average)).
CASES = {
    "modern": ((1954, 500, 150, 30, 5, 20, 50, 5, 5), (0.3, 0.5, 205 / 560, "0.3")),
    "early": ((1953, 500, 150, 30, 5, 20, 50, 5, 5), (0.3, 0.5, 205 / 555, "0.3")),
    "early_null_sf": (
        (1953, 500, 150, 30, 5, 20, 50, 5, None),
        (0.3, 0.5, 205 / 555, "0.3"),
    ),
    "modern_null_sf": (
        (1954, 500, 150, 30, 5, 20, 50, 5, None),
        (0.3, 0.5, None, "0.3"),
    ),
    "null_hbp": ((1880, 100, 25, 0, 0, 0, 4, None, None), (0.25, 0.25, None, "0.25")),
    "null_hits": ((2000, 10, None, 0, 0, 0, 0, 0, 0), (None, None, None, "0")),
    "null_doubles": ((2000, 10, 3, None, 0, 0, 0, 0, 0), (0.3, None, 0.3, "0.3")),
    "never_batted": ((2000, 0, 0, 0, 0, 0, 0, 0, 0), (None, None, None, "0")),
    "walks_only": ((2000, 0, 0, 0, 0, 0, 2, 0, 0), (None, None, 1.0, "0")),
    "hitless": ((2000, 10, 0, 0, 0, 0, 0, 0, 0), (0.0, 0.0, 0.0, "0")),
    "one_homer": ((2000, 1, 1, 0, 0, 1, 0, 0, 0), (1.0, 4.0, 1.0, "1")),
    "exact_tie": ((2000, 16, 5, 0, 0, 0, 0, 0, 0), (5 / 16, 5 / 16, 5 / 16, "0.312")),
    "float_up": (
        (2000, 80, 17, 0, 0, 0, 0, 0, 0),
        (17 / 80, 17 / 80, 17 / 80, "0.213"),
    ),
    "float_down": (
        (2000, 80, 23, 0, 0, 0, 0, 0, 0),
        (23 / 80, 23 / 80, 23 / 80, "0.287"),
    ),
    "hit_without_ab": ((2000, 0, 1, 0, 0, 0, 0, 0, 0), (None, None, None, None)),
    "negative": ((2000, 500, -1, 0, 0, 0, 0, 0, 0), (-0.002, -0.002, -0.002, "-0.002")),
    "unsigned_zero": (
        (2000, 5000, -1, 0, 0, 0, 0, 0, 0),
        (-0.0002, -0.0002, -0.0002, "0"),
    ),
    "ungrouped": ((2000, 1, 1200, 0, 0, 0, 0, 0, 0), (1200.0, 1200.0, 1200.0, "1200")),
    "largest": (
        (2000, INT_MAX, INT_MAX, INT_MAX, INT_MAX, INT_MAX, INT_MAX, INT_MAX, INT_MAX),
        (1.0, 7.0, 0.75, "1"),
    ),
}


@pytest.fixture(scope="module")
def seasons(spark):
    rows = [
        {"playerid": name, **dict(zip(INPUT_COLUMNS, case[0]))}
        for name, case in CASES.items()
    ]
    return make_df(spark, BATTING_SCHEMA, rows)


@pytest.fixture(scope="module")
def computed(seasons):
    formatted_avg = printing.format_avg(printing.batting_avg_rounded())
    rows = seasons.select(
        "playerid", *rates.row_rates().values(), formatted_avg
    ).collect()
    return {row[0]: tuple(row[1:]) for row in rows}


@pytest.mark.parametrize("name", CASES)
def test_rates_match_hand_computed_values(computed, name):
    assert computed[name] == CASES[name][1]


def test_obp_all_eras_matches_union_of_early_and_modern(seasons):
    modern = filter_modern_era(seasons).select(
        "playerid", rates.obp_modern().alias("obp")
    )
    early = filter_early_era(seasons).select("playerid", rates.obp_early())
    assert to_sorted_tuples(modern.union(early)) == to_sorted_tuples(
        seasons.select("playerid", rates.obp_all_eras())
    )


def test_formatted_average_rounds_float32_half_even_for_all_realistic_inputs(spark):
    pairs = spark.range(1, 751).select(
        col("id").alias("ab"), explode(sequence(lit(1), "id")).alias("hits")
    )
    rounded = printing.batting_avg_rounded()
    table = pairs.select("hits", "ab", rounded, printing.format_avg(rounded)).toArrow()
    assert table.num_rows == 281_625
    for hits, ab, average, text in zip(
        *(column.to_pylist() for column in table.columns)
    ):
        exact = Decimal(float(np.float32(hits) / np.float32(ab)))
        expected = exact.quantize(Decimal("0.001"), ROUND_HALF_EVEN)
        assert (average, text) == (float(expected), str(expected.normalize()))


def test_report_lines(seasons):
    lines = dict(to_sorted_tuples(seasons.select("playerid", printing.report_line())))
    assert (
        lines["modern"] == "\tmodern\t1954\t150\t500\t Hits = 150\t At Bats = 500\t0.3"
    )
    assert lines["null_hits"] == "\tnull_hits\t2000\t0\t10\t Hits = 0\t At Bats = 10\t0"
    assert (
        lines["hit_without_ab"]
        == "\thit_without_ab\t2000\t1\t0\t Hits = 1\t At Bats = 0\t"
    )
