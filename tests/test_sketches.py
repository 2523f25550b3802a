"""Test sketch-based estimates against exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from batledger.functions.rates import RATE_NAMES
from batledger.plans.totals import sketches
from batledger.sources.datasets import Datasets
from batledger.sql_definitions import load_sql_definition
from tests.support import run_sql, to_sorted_tuples


@pytest.fixture(params=["large", "awkward"])
def data(request, spark, data_root, awkward_data):
    return (
        Datasets(spark, str(data_root / "sf0.1"))
        if request.param == "large"
        else awkward_data
    )


def test_distinct_players(data):
    players = defaultdict(set)
    appearances = data.records.select("playerid", "lgid", "yearid").dropna()
    for playerid, lgid, yearid in to_sorted_tuples(appearances):
        for league in (lgid, None):
            for decade in (yearid // 10 * 10, None):
                players[league, decade].add(playerid)
    estimates = to_sorted_tuples(
        sketches.approx_distinct_players(data.spark, data.folder)
    )
    assert len(estimates) == len(players)
    for league, decade, estimate in estimates:
        assert estimate == pytest.approx(len(players[league, decade]), rel=0.03)


def test_stored_sketches_merge_across_overlapping_loads(awkward_data, tmp_path):
    records = awkward_data.records
    sketches.append_player_sketches(
        records.filter(col("record_id") < 900), str(tmp_path)
    )
    incremental = sketches.append_player_sketches(
        records.filter(col("record_id") > 500), str(tmp_path)
    )
    full_load = sketches.build_player_sketches(records)
    assert to_sorted_tuples(
        sketches.estimate_distinct_players(incremental)
    ) == to_sorted_tuples(sketches.estimate_distinct_players(full_load))


def test_rate_quantiles(data):
    groups = defaultdict(list)
    for season in run_sql(load_sql_definition("yearly_rates"), data.folder).to_pylist():
        for name in RATE_NAMES:
            if (season["ab"] or 0) >= 100 and season[name] is not None:
                groups[season["yearid"], name].append(season[name])
    estimates = to_sorted_tuples(
        sketches.approx_rate_quantiles(data.spark, data.folder)
    )
    assert len(estimates) == len(groups)
    for yearid, metric, count, *quantiles in estimates:
        values = sorted(groups[yearid, metric])
        tolerance = 0.001 * count + 1
        assert count == len(values) and quantiles == sorted(quantiles)
        for probability, value in zip(sketches.QUANTILES.values(), quantiles):
            min_rank = bisect_left(values, value) + 1
            max_rank = bisect_right(values, value)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


def test_frequent_keys(data):
    rows = to_sorted_tuples(data.records, *sketches.KEY_COLUMNS)
    counts = Counter(
        (name, str(value))
        for row in rows
        for name, value in zip(sketches.KEY_COLUMNS, row)
        if value is not None
    )
    estimates = to_sorted_tuples(sketches.approx_frequent_keys(data.spark, data.folder))
    assert {row[:2] for row in estimates} >= {
        key for key, n in counts.items() if n >= 0.01 * len(rows)
    }
    for name, value, estimate in estimates:
        assert counts[name, value] >= 0.005 * len(rows)
        assert abs(estimate - counts[name, value]) <= 0.001 * len(rows)
