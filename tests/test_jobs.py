"""Test batch job outputs, idempotency and failure recovery."""

import json

import pytest
from pyspark.sql.functions import col, lit

from batledger.functions.rates import RATE_NAMES
from batledger.jobs import (
    column_writes,
    export,
    history,
    merging,
    rates,
    refresh,
    report,
)
from batledger.schemas import (
    BATTING_SCHEMA,
    BIOGRAPHY_SCHEMA,
    LONG,
    PATCH_SCHEMA,
    STINT_RECORD_SCHEMA,
    TEXT,
    layout,
)
from batledger.sources.journal import Journal
from batledger.sources.tables import KeyedTable
from batledger.sources.warehouse import Warehouse
from batledger.sql_definitions import load_sql_definition
from batledger.streaming import totals
from batledger.streaming.runtime import await_all, replay_as_stream
from tests.support import (
    assert_matches_sql,
    timestamp_at_day,
    make_df,
    local_path,
    count_scanned_rows,
    run_sql,
    inject_failure,
    to_sorted_tuples,
)

REJECT_SCHEMA = layout((LONG, "line_id"), (TEXT, "file_name raw_line reason"))


def read_text_lines(output_dir):
    parts = (path.read_text(encoding="utf-8") for path in output_dir.glob("part-*"))
    return sorted(line for part in parts for line in part.split("\n")[:-1])


def test_each_rate_job_writes_only_its_own_columns(
    spark, awkward_data, awkward_dir, tmp_path
):
    sentinel_columns = {name: lit(9.0) for name in (*RATE_NAMES, "ops", "ops_plus")}
    warehouse = Warehouse.temporary(
        spark, awkward_data.seasons.withColumns(sentinel_columns)
    )
    table = warehouse.seasons

    report.backfill_average(warehouse, str(tmp_path))
    backfilled_df = table.scan().select(*BATTING_SCHEMA.names, "batting_avg")
    assert_matches_sql(backfilled_df, "backfill_batting_avg", awkward_dir)
    assert set(to_sorted_tuples(table.scan(), "slg", "obp", "ops", "ops_plus")) == {
        (9.0,) * 4
    }

    rates.write_rates(table)
    assert set(to_sorted_tuples(table.scan(), "ops", "ops_plus")) == {(9.0, 9.0)}
    rates.write_ops(table)
    rates_df = table.scan().select(*BATTING_SCHEMA.names, *RATE_NAMES)
    assert_matches_sql(rates_df, "yearly_rates", awkward_dir)


def test_report_and_export_overwrite_previous_output(
    awkward_data, awkward_dir, tmp_path
):
    for seasons_df in (
        awkward_data.seasons.withColumn("hits", lit(1)),
        awkward_data.seasons,
    ):
        report.write_report(seasons_df, str(tmp_path / "report"))
        export.export_profiles(
            awkward_data.people, seasons_df, str(tmp_path / "export")
        )
    expected_lines = run_sql(load_sql_definition("batting_report"), awkward_dir)[
        "report_line"
    ]
    assert read_text_lines(tmp_path / "report") == sorted(expected_lines.to_pylist())
    expected_ids = run_sql(load_sql_definition("player_profile_export"), awkward_dir)[
        "playerid"
    ]
    documents = [json.loads(line) for line in read_text_lines(tmp_path / "export")]
    assert sorted(document["playerid"] for document in documents) == sorted(
        expected_ids.to_pylist()
    )
    assert all(list(document) == export.PROFILE_SCHEMA.names for document in documents)


def test_report_rejects_output_directory_with_unrelated_files(awkward_data, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(ValueError, match="notes.txt"):
        report.write_report(awkward_data.seasons, str(tmp_path))
    assert (tmp_path / "notes.txt").exists()


def test_incremental_merge_matches_single_batch_merge(spark, awkward_data):
    records_df = awkward_data.records
    single_batch, incremental = (
        Warehouse.temporary(spark, awkward_data.seasons) for _ in range(2)
    )
    merging.merge_records(single_batch, records_df)
    is_early = col("delivered_at") < timestamp_at_day(150)
    merging.merge_records(incremental, records_df.filter(is_early), "early")
    with inject_failure(KeyedTable, "_overwrite"):
        merging.merge_records(incremental, records_df.filter(~is_early), "late")
    merging.merge_records(incremental, records_df.filter(~is_early), "late")

    assert to_sorted_tuples(incremental.seasons.scan()) == to_sorted_tuples(
        single_batch.seasons.scan()
    )
    null_key_rows = to_sorted_tuples(
        records_df.filter("playerid IS NULL OR yearid IS NULL")
    )
    assert (
        null_key_rows
        and to_sorted_tuples(
            incremental.quarantine("batting_records").read(STINT_RECORD_SCHEMA)
        )
        == null_key_rows
    )


@pytest.mark.parametrize("method", ["_overwrite", "merge"])
def test_retried_merge_reports_same_outcomes_as_clean_run(spark, awkward_data, method):
    baseline, interrupted = (
        Warehouse.temporary(spark, awkward_data.seasons) for _ in range(2)
    )
    expected = to_sorted_tuples(merging.merge_records(baseline, awkward_data.records))
    with inject_failure(KeyedTable, method, after=method == "merge"):
        merging.merge_records(interrupted, awkward_data.records)
    assert (
        to_sorted_tuples(merging.merge_records(interrupted, awkward_data.records))
        == expected
    )
    rerun_df = merging.merge_records(interrupted, awkward_data.records)
    assert set(to_sorted_tuples(rerun_df, "outcome")) == {("unchanged",)}


def test_single_year_merge_prunes_other_partitions(spark, awkward_data):
    warehouse = Warehouse.temporary(spark, awkward_data.seasons)
    year = awkward_data.records.join(awkward_data.seasons, "yearid").first().yearid
    for path in local_path(warehouse.seasons.location).rglob("*.parquet"):
        if path.parent.name != f"yearid={year}":
            # Corrupt the other partitions so the merge fails if it reads any of them.
            path.write_bytes(bytes(path.stat().st_size))
    batch_df = awkward_data.records.filter(col("yearid") == year)
    assert merging.merge_records(warehouse, batch_df).count() > 0


def test_patch_cells_is_idempotent(spark, awkward_data, awkward_dir):
    warehouse = Warehouse.temporary(spark, awkward_data.seasons)
    for _ in range(2):
        merging.patch_cells(warehouse, awkward_data.patches)
    patched_df = warehouse.seasons.scan().select(*BATTING_SCHEMA.names)
    assert_matches_sql(patched_df, "upsert_columns", awkward_dir)
    rejected_stats = {
        stat
        for (stat,) in to_sorted_tuples(
            warehouse.quarantine("patches").read(PATCH_SCHEMA), "stat"
        )
    }
    assert rejected_stats >= {None, "HR", "hr ", "stint"}


@pytest.mark.parametrize("owner, method", [(Journal, "write"), (KeyedTable, "amend")])
def test_refresh_recovers_from_failure_and_is_idempotent(
    spark, awkward_data, awkward_dir, owner, method
):
    warehouse = Warehouse.temporary(spark, awkward_data.seasons)
    patches_df = awkward_data.patches
    refresh.refresh_rates(warehouse, patches_df, until=timestamp_at_day(273))
    with inject_failure(owner, method, after=True):
        refresh.refresh_rates(warehouse, patches_df)
    for until in (None, None, timestamp_at_day(273)):
        refresh.refresh_rates(warehouse, patches_df, until)

    seasons_df = warehouse.seasons.scan()
    assert_matches_sql(
        refresh.read_rate_changes(warehouse), "incremental_rates_refresh", awkward_dir
    )
    assert_matches_sql(
        seasons_df.select(*BATTING_SCHEMA.names), "upsert_columns", awkward_dir
    )
    assert merging.find_stale_rates(seasons_df).isEmpty()


def test_interrupted_refresh_completes_before_applying_new_patches(
    spark, awkward_data, awkward_dir
):
    warehouse = Warehouse.temporary(spark, awkward_data.seasons)
    patches_df = awkward_data.patches
    refresh.refresh_rates(warehouse, patches_df, until=timestamp_at_day(100))
    with inject_failure(KeyedTable, "amend"):
        refresh.refresh_rates(
            warehouse, patches_df.filter(col("received_at") < timestamp_at_day(273))
        )
    refresh.refresh_rates(warehouse, patches_df)
    assert_matches_sql(
        refresh.read_rate_changes(warehouse), "incremental_rates_refresh", awkward_dir
    )


def test_reset_clears_refresh_and_streaming_state(spark, awkward_data, awkward_dir):
    warehouse = Warehouse.temporary(spark)
    records_df = awkward_data.records
    for release_df in (
        records_df.withColumn("playerid", lit("old release")),
        records_df,
    ):
        warehouse.reset().seasons.fill(awkward_data.seasons)
        refresh.refresh_rates(warehouse, awkward_data.patches)
        await_all(
            totals.start_season_rates_stream(
                warehouse, replay_as_stream(release_df, "delivered_at", 1)
            )
        )
    assert merging.find_stale_rates(warehouse.seasons.scan()).isEmpty()
    assert_matches_sql(
        totals.read_season_rates(warehouse), "stream_season_rates", awkward_dir
    )


def test_column_writes_resume_with_same_log_and_preserve_other_columns(
    spark, awkward_data, awkward_dir
):
    warehouse = Warehouse.temporary(
        spark, awkward_data.seasons.withColumn("ops", lit(9.0))
    )
    for method, after in (("upsert_columns", True), ("_overwrite", False)):
        with inject_failure(KeyedTable, method, call=2, after=after):
            column_writes.write_rates_by_column(warehouse)
    log_df = column_writes.write_rates_by_column(warehouse)

    seasons_df = warehouse.seasons.scan()
    assert_matches_sql(log_df, "rate_column_writes", awkward_dir)
    assert_matches_sql(
        seasons_df.select(*BATTING_SCHEMA.names, *RATE_NAMES),
        "yearly_rates",
        awkward_dir,
    )
    assert set(to_sorted_tuples(seasons_df, "ops")) == {(9.0,)}
    with pytest.raises(ValueError, match="hits"):
        column_writes.write_rate_column(warehouse, seasons_df, "hits")


def make_hundred_seasons_df(spark, schema, **column_values):
    keys = ({"playerid": f"p{i}", "yearid": 2000 + i % 2} for i in range(100))
    return make_df(spark, schema, [key | column_values for key in keys])


def test_column_write_scans_rows_at_most_five_times(spark):
    seasons_df = make_hundred_seasons_df(spark, BATTING_SCHEMA)
    warehouse = Warehouse.temporary(spark, seasons_df)
    patch_df = seasons_df.withColumn("slg", lit(0.5))
    rows_scanned = count_scanned_rows(
        spark, lambda: column_writes.write_rate_column(warehouse, patch_df, "slg")
    )
    assert 0 < rows_scanned <= 5 * 100
    assert to_sorted_tuples(warehouse.seasons.scan(), "slg") == [(0.5,)] * 100


def test_column_writes_preserve_existing_rows_with_null_or_duplicate_keys(spark):
    keys = [(None, 2000), ("a", None), ("a", 2000), ("a", 2000), ("b", 2001)]
    seasons_df = make_df(
        spark,
        BATTING_SCHEMA,
        [{"playerid": player, "yearid": year} for player, year in keys],
    )
    warehouse = Warehouse.temporary(spark, seasons_df)
    patch_df = spark.sql("SELECT 'a' AS playerid, 2000L AS yearid, 0.5 AS slg")
    assert column_writes.write_rate_column(
        warehouse, patch_df.limit(0), "slg"
    ).isEmpty()
    summary_df = column_writes.write_rate_column(warehouse, patch_df, "slg")
    assert to_sorted_tuples(summary_df, "yearid", "cells", "filled") == [(2000, 1, 1)]
    expected = [(*key, 0.5 if key == ("a", 2000) else None) for key in keys]
    assert (
        to_sorted_tuples(warehouse.seasons.scan(), "playerid", "yearid", "slg")
        == expected
    )


def test_reload_scans_rows_at_most_seven_times(spark):
    warehouse = Warehouse.temporary(
        spark, make_hundred_seasons_df(spark, BATTING_SCHEMA, hits=1)
    )
    records_df = make_hundred_seasons_df(spark, STINT_RECORD_SCHEMA, hits=2)
    rows_scanned = count_scanned_rows(
        spark, lambda: merging.merge_records(warehouse, records_df, keep_rates=True)
    )
    assert 0 < rows_scanned <= 7 * 100
    assert to_sorted_tuples(warehouse.seasons.scan(), "hits") == [(2,)] * 100


def test_reload_preserves_rates_with_empty_null_key_or_duplicate_input(spark):
    season = {"playerid": "a", "yearid": 2000, "hits": 1}
    seasons_df = make_df(spark, BATTING_SCHEMA, [season]).withColumn("slg", lit(0.5))
    warehouse = Warehouse.temporary(spark, seasons_df)

    def reload(*records):
        batch_df = make_df(spark, STINT_RECORD_SCHEMA, records)
        return to_sorted_tuples(
            merging.merge_records(warehouse, batch_df, keep_rates=True), "outcome"
        )

    assert (
        reload() == reload(season | {"playerid": None}, season | {"yearid": None}) == []
    )
    assert reload(season, season) == [("unchanged",)]
    changes = [season | {"hits": 2}, season | {"yearid": 2001}] * 2
    assert reload(*changes) == [("inserted",), ("updated",)]
    stored_rows = to_sorted_tuples(warehouse.seasons.scan(), "yearid", "hits", "slg")
    assert stored_rows == [(2000, 2, 0.5), (2001, 1, None)]


def test_history_table_includes_all_batting_columns(awkward_data, tmp_path):
    history_df = history.write_history(awkward_data.records, str(tmp_path))
    columns = ["record_id", *BATTING_SCHEMA.names]
    assert set(to_sorted_tuples(history_df, *columns)) <= set(
        to_sorted_tuples(awkward_data.records, *columns)
    )
