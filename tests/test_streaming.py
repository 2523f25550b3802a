"""Test streaming jobs with out-of-order input, mid-batch failures and checkpoint recovery."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, raise_error

from batledger import schemas
from batledger.functions.rates import RATE_NAMES
from batledger.operators import tiling
from batledger.operators.conflicts import find_new_conflicts
from batledger.sources import tables
from batledger.sources.warehouse import Warehouse
from batledger.streaming import feed, ingest, patches, totals
from batledger.streaming.runtime import (
    await_all,
    replay_as_stream,
    start,
    read_parquet_stream,
)
from tests.support import (
    assert_matches_sql,
    timestamp_at_day,
    make_df,
    local_path,
    inject_failure,
    to_sorted_tuples,
)

LINES_SOURCE = "batting_csv_lines", schemas.CSV_LINE_SCHEMA
RECORDS_SOURCE = "batting_stints", schemas.STINT_RECORD_SCHEMA
PATCHES_SOURCE = "season_patches", schemas.PATCH_SCHEMA

# Job name -> (source dataset, start function, result reader).
JOBS = {
    "stream_batting_load": (
        LINES_SOURCE,
        ingest.start_batting_ingest_stream,
        ingest.read_streamed_seasons,
    ),
    "stream_season_rates": (
        RECORDS_SOURCE,
        totals.start_season_rates_stream,
        totals.read_season_rates,
    ),
    "stream_home_run_leaders": (
        RECORDS_SOURCE,
        totals.start_home_run_leaders_stream,
        totals.read_home_run_board,
    ),
    "stream_enriched_stints": (
        RECORDS_SOURCE,
        feed.start_enrichment_stream,
        feed.read_enriched_records,
    ),
    "stream_revision_activity": (
        RECORDS_SOURCE,
        feed.start_revision_activity_stream,
        feed.read_revision_activity,
    ),
    "stream_cell_patches": (
        PATCHES_SOURCE,
        patches.start_patch_stream,
        patches.read_patched_seasons,
    ),
    "stream_patch_conflicts": (
        PATCHES_SOURCE,
        patches.start_patch_conflict_stream,
        patches.read_patch_conflicts,
    ),
}


def delete_last_commit(warehouse):
    """Delete each checkpoint's latest commit to simulate a crash just after the batch's writes."""
    for commits_dir in (local_path(warehouse.state) / "streams").glob("*/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for path in (
            commits_dir / str(last_batch_id),
            commits_dir / f".{last_batch_id}.crc",
        ):
            path.unlink(missing_ok=True)


@pytest.fixture(scope="module")
def warehouses(spark, awkward_data, awkward_dir, tmp_path_factory):
    def run_job(name, input_dir):
        (dataset, schema), start_job, _ = JOBS[name]
        initial_seasons = (
            awkward_data.seasons if name == "stream_cell_patches" else None
        )
        static_dfs = (awkward_data.people, awkward_data.teams) * (
            name == "stream_enriched_stints"
        )
        warehouse = Warehouse.temporary(spark, initial_seasons)
        source_table = pq.read_table(Path(awkward_dir) / f"{dataset}.parquet")
        for parts in ((0, 1), (2,)):
            for part in parts:
                part_table = source_table.take(list(range(part, len(source_table), 3)))
                pq.write_table(part_table, input_dir / f"{part}.parquet")
            delete_last_commit(warehouse)
            await_all(
                start_job(
                    warehouse,
                    read_parquet_stream(spark, str(input_dir), schema, 1),
                    *static_dfs,
                )
            )
        return warehouse

    with ThreadPoolExecutor(len(JOBS)) as pool:
        return {
            name: pool.submit(run_job, name, tmp_path_factory.mktemp(name))
            for name in JOBS
        }


@pytest.mark.parametrize("name", JOBS)
def test_stream_result_matches_batch_sql(warehouses, awkward_dir, name):
    assert_matches_sql(JOBS[name][2](warehouses[name].result()), name, awkward_dir)


def test_patch_stream_leaves_unpatched_seasons_unchanged(warehouses, awkward_dir):
    warehouse = warehouses["stream_cell_patches"].result()
    seasons = warehouse.seasons.scan()
    assert_matches_sql(
        seasons.select(*schemas.BATTING_SCHEMA.names), "upsert_columns", awkward_dir
    )
    unpatched_df = seasons.join(
        patches.read_patched_seasons(warehouse), schemas.SEASON_KEY, "left_anti"
    )
    assert set(to_sorted_tuples(unpatched_df, *RATE_NAMES)) == {(None, None, None)}


def test_replay_delivers_all_rows_in_micro_batches_with_aqe_enabled(
    warehouse, awkward_data
):
    batches = []

    def collect_batch(batch_id, batch_df):
        assert batch_df.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true"
        batches.append(to_sorted_tuples(batch_df))

    records = replay_as_stream(awkward_data.records, "delivered_at").dropDuplicates(
        ["record_id"]
    )
    await_all([start(warehouse, "test", records, collect_batch, None)])
    assert len(batches) == 3
    delivered_ids = sorted(row[0] for batch in batches for row in batch)
    assert delivered_ids == sorted(
        {row[0] for row in to_sorted_tuples(awkward_data.records)}
    )


def test_query_failure_stops_other_queries(warehouse, awkward_data):
    records = replay_as_stream(awkward_data.records, "delivered_at")
    failing_df = records.select(raise_error("bad batch").cast("int").alias("x"))
    queries = [
        start(
            warehouse,
            name,
            stream_df,
            lambda batch_id, batch_df: batch_df.collect(),
            "1 second",
        )
        for name, stream_df in (("sound", records), ("failing", failing_df))
    ]
    with pytest.raises(Exception, match="bad batch"):
        await_all(queries)
    assert not any(query.isActive for query in queries)


def home_run_versions(spark, season_totals, revision):
    base_record = {
        "playerid": "a",
        "yearid": 2000,
        "hr": revision,
        "revised_at": timestamp_at_day(revision),
    }
    rows = [
        {**base_record, "stint": n, "record_id": 10 * revision + n} for n in range(5)
    ]
    return season_totals.versions_of(make_df(spark, schemas.STINT_RECORD_SCHEMA, rows))


def test_rows_read_per_batch_stay_bounded_under_repeated_revisions(
    warehouse, monkeypatch
):
    monkeypatch.setattr(tables, "FOLD_AFTER", 4)
    original_lookup = tables.KeyedTable.lookup
    rows_read = []

    def lookup_spy(table, keys):
        files = (path.removeprefix("file://") for path in table.scan().inputFiles())
        rows_read[-1] += sum(pq.read_metadata(path).num_rows for path in files)
        return original_lookup(table, keys)

    monkeypatch.setattr(tables.KeyedTable, "lookup", lookup_spy)
    season_totals = totals.SeasonTotals(warehouse, "sums", {"hr": col("hr")}, {})
    for batch_id in range(20):
        rows_read.append(0)
        season_totals.add_batch(
            batch_id, home_run_versions(warehouse.spark, season_totals, batch_id)
        )
    assert rows_read[4:] == 4 * rows_read[4:8]
    assert to_sorted_tuples(season_totals.table.scan(), "hr") == [(5 * 19,)]


def test_failure_between_totals_and_stints_writes_does_not_double_count(
    spark, warehouse
):
    season_totals = totals.SeasonTotals(warehouse, "sums", {"hr": col("hr")}, {})
    with inject_failure(tables.KeyedTable, "amend", after=True):
        season_totals.add_batch(0, home_run_versions(spark, season_totals, 1))
    for batch_id in (0, 1):
        season_totals.add_batch(
            batch_id, home_run_versions(spark, season_totals, batch_id + 1)
        )
    assert to_sorted_tuples(season_totals.table.scan(), "hr") == [(10,)]


def test_stale_and_duplicate_versions_write_no_rows(spark, warehouse):
    season_totals = totals.SeasonTotals(warehouse, "sums", {"hr": col("hr")}, {})
    for batch_id, revision in enumerate([3, 2, 3]):
        season_totals.add_batch(
            batch_id, home_run_versions(spark, season_totals, revision)
        )
    assert to_sorted_tuples(season_totals.table.scan(), "hr") == [(15,)]
    files = local_path(warehouse.state).rglob("*.parquet")
    assert sum(pq.read_metadata(path).num_rows for path in files) == 5 + 1


def test_hot_key_conflicts_within_one_day_are_paired_across_tiles(spark, monkeypatch):
    monkeypatch.setattr(tiling, "TILE_ROWS", 25)
    cell_key = {"playerid": "a", "yearid": 2000, "stat": "hr"}
    rows = [
        {
            **cell_key,
            "patch_id": n,
            "new_value": n,
            "written_at": timestamp_at_day(n / 99),
        }
        for n in range(150)
    ]
    conflicts_df = find_new_conflicts(
        make_df(spark, schemas.PATCH_SCHEMA, rows), lit(True)
    )
    expected = [(a, b) for a in range(150) for b in range(a + 1, min(a + 100, 150))]
    assert (
        to_sorted_tuples(conflicts_df, "first_patch_id", "second_patch_id") == expected
    )
