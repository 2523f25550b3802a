"""Test data skew handling: no single task should do most of the work for a hot key."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from batledger import schemas
from batledger.operators import conflicts, overlaps
from batledger.sources.scratch import materialize
from tests.support import timestamp_at_day, make_df, session_settings


@pytest.fixture
def rows_by_task(spark, monkeypatch):
    """Record per-task output row counts for each intermediate table, keyed by its column names."""
    row_counts = {}

    def materialize_spy(df):
        materialized_df = materialize(df)
        files = (
            Path(path.removeprefix("file://")) for path in materialized_df.inputFiles()
        )
        row_counts[tuple(materialized_df.columns)] = [
            pq.read_metadata(path).num_rows for path in files
        ]
        return materialized_df

    for module in (conflicts, overlaps):
        monkeypatch.setattr(module, "materialize", materialize_spy)
    # AQE would otherwise coalesce these small inputs into one partition, regardless of their keys.
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield row_counts


def test_hot_key_conflict_pairing_is_distributed_across_tasks(spark, rows_by_task):
    base_patch = {
        "playerid": "a",
        "yearid": 2000,
        "stat": "hr",
        "written_at": timestamp_at_day(0),
    }
    rows = [{**base_patch, "patch_id": n, "new_value": n} for n in range(2100)]
    conflicts_df = conflicts.find_new_conflicts(
        make_df(spark, schemas.PATCH_SCHEMA, rows), lit(True)
    )
    pair_counts = rows_by_task["one", "other", "size"]
    assert conflicts_df.count() == sum(pair_counts) == 2100 * 2099 // 2
    assert max(pair_counts) < sum(pair_counts) / 2


def test_ranking_equal_size_rosters_is_distributed_across_tasks(spark, rows_by_task):
    # 400 pairs of players each share five two-player rosters.
    rosters = spark.range(4000).selectExpr("id % 800 AS player", "id DIV 2 AS roster")
    assert overlaps.find_shared_groups(rosters, "player", ["roster"], 5).count() == 2000
    roster_counts = rows_by_task["roster", "size", "rank"]
    assert sum(roster_counts) == 2000
    assert max(roster_counts) < sum(roster_counts) / 4
