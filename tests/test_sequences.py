"""Test window measures, with and without block partitioning, against a plain Python reference."""

from itertools import accumulate
from random import Random

import pytest

from batledger.operators import sequences
from batledger.schemas import INT, TEXT, layout
from tests.support import make_df, session_settings

SEQUENCE_SCHEMA = layout((TEXT, "key"), (INT, "position value"))


@pytest.fixture(autouse=True)
def many_blocks(spark):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


def all_measures():
    return {
        "running": sequences.running_sum("value"),
        "remaining": sequences.remaining_sum("value"),
        "before": sequences.lag_struct("value"),
        "after": sequences.lead_struct("value"),
    }


def assert_measures_correct(rows):
    values = [row.value for row in rows]
    filled_values = [value or 0 for value in values]
    assert [row.running for row in rows] == list(accumulate(filled_values))
    assert [row.remaining for row in rows] == list(accumulate(filled_values[::-1]))[
        ::-1
    ]
    assert [row.before for row in rows] == [None, *zip(values[:-1])]
    assert [row.after for row in rows] == [*zip(values[1:]), None]


@pytest.fixture(scope="module")
def steps(spark):
    rng = Random(2)
    keys = (
        ["hot"] * 400
        + ["warm"] * 90
        + [f"cold{rng.randrange(150)}" for _ in range(300)]
    )
    rng.shuffle(keys)
    rows = [
        {"key": key, "position": position, "value": rng.choice([None, -3, 0, 8])}
        for position, key in enumerate(keys)
    ]
    return make_df(spark, SEQUENCE_SCHEMA, rows)


@pytest.mark.parametrize("are_long", [False, True])
def test_window_measures_with_skewed_keys(steps, are_long):
    result = sequences.add_window_measures(
        steps, ["key"], ["position"], are_long, **all_measures()
    )
    rows = sorted(result.collect(), key=lambda row: row.position)
    assert len(rows) == steps.count()
    for key in {row.key for row in rows}:
        assert_measures_correct([row for row in rows if row.key == key])


def test_window_measures_without_partition_keys(steps):
    rows = sequences.add_window_measures(
        steps, [], ["position"], True, **all_measures()
    ).collect()
    assert len(rows) == steps.count()
    assert_measures_correct(sorted(rows, key=lambda row: row.position))
