"""Tests for keyed tables: key validation, partitioning, cross-session reads and crash recovery."""

import shutil
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit

from batledger.functions import rates
from batledger.jobs.rates import write_rates
from batledger.operators.shaping import (
    filter_early_era,
    filter_modern_era,
    project_metric,
)
from batledger.operators.upsert import upsert_columns
from batledger.schemas import BATTING_SCHEMA, DOUBLE, INT, TEXT, layout
from batledger.sources import tables
from batledger.sources.locations import Location
from batledger.sources.scratch import create_scratch_folder, scratch_scope
from batledger.sources.tables import KeyedTable
from batledger.sources.warehouse import Warehouse
from tests.support import (
    make_df,
    local_path,
    get_physical_plan,
    session_settings,
    inject_failure,
    to_sorted_tuples,
)

SLUGGING_PATCH_SCHEMA = layout((TEXT, "playerid"), (INT, "yearid"), (DOUBLE, "slg"))
STORED_ROWS = [("a", 1950, 1, None), ("a", 2000, 3, None), ("b", 2000, 5, None)]


def seasons(spark, *rows):
    columns = ["playerid", "yearid", "hits", "stint"]
    return make_df(spark, BATTING_SCHEMA, [dict(zip(columns, row)) for row in rows])


def make_patch_df(spark, *rows):
    return make_df(
        spark,
        SLUGGING_PATCH_SCHEMA,
        [dict(zip(SLUGGING_PATCH_SCHEMA.names, row)) for row in rows],
    )


def content(table):
    return to_sorted_tuples(table.scan(), "playerid", "yearid", "hits", "slg")


def reopen_in_new_session(warehouse):
    session = warehouse.spark.newSession()
    return Warehouse(
        session, f"{warehouse.namespace}_later", warehouse.location.path
    ).ensure()


@pytest.fixture
def table(spark, warehouse):
    warehouse.seasons.fill(seasons(spark, *STORED_ROWS))
    return warehouse.seasons


def test_upsert_rows_keeps_latest_stint_without_summing(spark, table):
    stints_df = seasons(
        spark, ("a", 2000, 20, 2), ("a", 2000, 120, 1), ("a", 2000, 7, None)
    )
    table.upsert_rows(stints_df, ["stint"])
    assert content(table) == [STORED_ROWS[0], ("a", 2000, 20, None), STORED_ROWS[2]]


def test_upsert_columns_updates_inserts_and_sets_nulls(spark, table):
    table.upsert_columns(
        make_patch_df(spark, ("a", 2000, 0.5), ("b", 2000, 0.4), ("c", 2020, 0.1))
    )
    table.upsert_columns(make_patch_df(spark, ("b", 2000, None)))
    assert content(table) == [
        STORED_ROWS[0],
        ("a", 2000, 3, 0.5),
        STORED_ROWS[2],
        ("c", 2020, None, 0.1),
    ]


def test_upsert_columns_without_broadcast_shuffles_once(spark, table, monkeypatch):
    original_publish, plans = table._publish, []

    def publish_spy(df):
        plans.append(get_physical_plan(df))
        original_publish(df)

    monkeypatch.setattr(table, "_publish", publish_spy)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        table.upsert_columns(make_patch_df(spark, ("a", 2000, 0.5), ("c", 2020, 0.1)))
    assert content(table) == [
        STORED_ROWS[0],
        ("a", 2000, 3, 0.5),
        STORED_ROWS[2],
        ("c", 2020, None, 0.1),
    ]
    assert [plan.count("Exchange") for plan in plans] == [1]


def test_unaffected_partitions_are_not_rewritten(spark, table):
    partition_dir = local_path(table.location) / "yearid=1950"
    original_files = sorted(partition_dir.iterdir())
    table.upsert_columns(make_patch_df(spark, ("a", 2000, 0.5)))
    assert sorted(partition_dir.iterdir()) == original_files


@pytest.mark.parametrize(
    "rows, message",
    [
        ([(None, 2000, 0.5)], "null in its key"),
        ([("a", None, 0.5)], "null in its key"),
        ([("a", 2000, 0.5), ("a", 2000, 0.6)], "more than once"),
    ],
)
@pytest.mark.parametrize("write", [KeyedTable.upsert_columns, KeyedTable.upsert_rows])
def test_invalid_keys_raise_and_leave_table_unchanged(
    spark, warehouse, table, write, rows, message
):
    with pytest.raises(Exception, match=message):
        write(table, make_patch_df(spark, ("b", 2000, 0.9), *rows))
    assert content(warehouse.ensure().seasons) == STORED_ROWS


def test_rejects_unknown_column(spark, table):
    with pytest.raises(ValueError, match="no column typo"):
        table.upsert_columns(
            make_patch_df(spark, ("a", 2000, 0.5)).withColumnRenamed("slg", "typo")
        )


def test_rows_persist_across_sessions(warehouse, table):
    assert content(reopen_in_new_session(warehouse).seasons) == STORED_ROWS


def test_rejects_existing_namespace_at_different_location(spark, warehouse, tmp_path):
    with pytest.raises(ValueError, match="already exists"):
        Warehouse(spark, warehouse.namespace, str(tmp_path)).ensure()


def test_location_supports_spaces_and_quotes(spark, tmp_path):
    warehouse = Warehouse(
        spark, "odd_location", str(tmp_path / "it's 100% here")
    ).ensure()
    warehouse.seasons.fill(seasons(spark, *STORED_ROWS))
    assert content(warehouse.ensure().seasons) == STORED_ROWS


def test_new_session_recovers_partition_lost_in_interrupted_write(
    spark, warehouse, table
):
    with inject_failure(KeyedTable, "_overwrite"):
        table.upsert_columns(make_patch_df(spark, ("a", 2000, 0.5)))
    # Simulate the worst-case crash: the old partition is gone and the new one is not yet in place.
    shutil.rmtree(local_path(table.location) / "yearid=2000")
    with pytest.raises(RuntimeError, match="being overwritten"):
        warehouse.open().seasons.scan()

    recovered_table = reopen_in_new_session(warehouse).seasons
    assert content(recovered_table) == [
        STORED_ROWS[0],
        ("a", 2000, 3, 0.5),
        STORED_ROWS[2],
    ]
    recovered_table.update({"slg": lit(None)})
    recovered_table.recover()
    assert content(recovered_table) == STORED_ROWS


def read_data_files(directory):
    return {path.name: path.read_bytes() for path in directory.rglob("*.parquet")}


def test_staged_files_are_published_and_replaced_files_are_retained(warehouse, table):
    warehouse_dir = local_path(warehouse.location)
    table_dir = local_path(table.location)
    original_files = read_data_files(table_dir)
    with inject_failure(KeyedTable, "_overwrite"):
        write_rates(table)
    staged_files = read_data_files(warehouse_dir / tables.STAGING)
    table.recover()
    assert read_data_files(table_dir) == staged_files != original_files
    assert read_data_files(warehouse_dir / tables.REPLACED) == original_files
    warehouse.reset()
    assert (
        read_data_files(warehouse_dir / tables.REPLACED)
        == original_files | staged_files
    )


@pytest.mark.parametrize("years", [(2000, 2020), (1950, 2000)])
@pytest.mark.parametrize("after", [False, True])
def test_recovers_from_failure_at_any_move(spark, warehouse, years, after):
    inserted_rows = [("c", year, None, 0.5) for year in years]
    for failing_call in range(1, 5):
        table = warehouse.reset().seasons
        table.fill(seasons(spark, *STORED_ROWS))
        with inject_failure(Location, "move_to", call=failing_call, after=after):
            table.upsert_columns(
                make_patch_df(spark, *(("c", year, 0.5) for year in years))
            )
        assert not table.is_empty()
        assert content(warehouse.ensure().seasons) == STORED_ROWS + inserted_rows


def test_move_to_completes_partial_directory_move(spark, tmp_path):
    for name in ("new/a/1", "new/a/2", "new/b/3", "table/a/0", "table/a/1"):
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(name[-1])
    root = Location(spark, str(tmp_path))
    (root / "new").move_to(root / "table")
    table_files = {
        path.parent.name + path.read_text() for path in tmp_path.glob("table/*/*")
    }
    assert table_files == {"a0", "a1", "a2", "b3"}


def test_reset_empties_table_after_interrupted_write(spark, warehouse, table):
    with inject_failure(KeyedTable, "_overwrite"):
        table.upsert_columns(make_patch_df(spark, ("a", 2000, 0.5)))
    assert content(warehouse.reset().seasons) == []
    assert content(reopen_in_new_session(warehouse).seasons) == []


def amend(table, *rows):
    patch_df = make_patch_df(table.spark, *rows)
    table.amend(upsert_columns(table.lookup(patch_df), patch_df, table.spec.key))


def test_amendments_write_only_affected_rows_until_compaction_threshold(
    spark, table, monkeypatch
):
    monkeypatch.setattr(tables, "FOLD_AFTER", 3)
    base_files = set(table.scan().inputFiles())
    amend(table, ("a", 2000, 0.4), ("c", 2020, 0.1))
    amend(table, ("a", 2000, 0.5))
    expected = [
        STORED_ROWS[0],
        ("a", 2000, 3, 0.5),
        STORED_ROWS[2],
        ("c", 2020, None, 0.1),
    ]
    assert content(table) == expected
    assert set(spark.table(table.name).inputFiles()) == base_files
    assert spark.read.parquet(*set(table.scan().inputFiles()) - base_files).count() == 3

    amend(table, ("b", 2000, None))
    assert (
        to_sorted_tuples(spark.table(table.name), "playerid", "yearid", "hits", "slg")
        == expected
    )


def test_amendments_survive_failed_compaction_and_do_not_shadow_later_writes(
    warehouse, table
):
    amend(table, ("a", 2000, 0.5))
    with inject_failure(KeyedTable, "_close_amendments"):
        table.fold()
    assert content(table) == [STORED_ROWS[0], ("a", 2000, 3, 0.5), STORED_ROWS[2]]
    table.update({"slg": lit(None)})
    assert content(table) == STORED_ROWS
    amend(table, ("a", 2000, 0.6))
    assert content(warehouse.reset().seasons) == []


def test_successful_write_leaves_no_staged_files(warehouse, table):
    write_rates(table)
    assert list((local_path(warehouse.location) / "staging").rglob("*.parquet")) == []


def test_era_filters_prune_partitions(table):
    assert "PartitionFilters: [isnotnull(yearid" in get_physical_plan(
        filter_modern_era(table.scan())
    )
    assert all(
        "yearid=1950" in path for path in filter_early_era(table.scan()).inputFiles()
    )


def test_rates_use_single_scan_without_shuffle(table):
    plan = get_physical_plan(table.scan().withColumns(rates.row_rates()))
    assert plan.count("FileScan") == 1 and "Exchange" not in plan


def test_single_pass_rates_match_four_column_upserts(spark, awkward_data):
    seasons_df = awkward_data.seasons
    single_pass_table, patched_table = (
        Warehouse.temporary(spark, seasons_df).seasons for _ in range(2)
    )
    write_rates(single_pass_table)
    patched_table.upsert_columns(
        project_metric(seasons_df, "batting_avg", rates.batting_avg())
    )
    patched_table.upsert_columns(project_metric(seasons_df, "slg", rates.slugging()))
    patched_table.upsert_columns(
        project_metric(filter_modern_era(seasons_df), "obp", rates.obp_modern())
    )
    patched_table.upsert_columns(
        project_metric(filter_early_era(seasons_df), "obp", rates.obp_early())
    )
    assert to_sorted_tuples(single_pass_table.scan()) == to_sorted_tuples(
        patched_table.scan()
    )


def test_scratch_folder_uses_configured_checkpoint_dir(spark):
    assert create_scratch_folder(spark, "test").path.startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    stub_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=stub_context), "test"
        )


def test_scratch_scope_cleans_up_only_folders_created_in_scope(spark):
    outer_dir = create_scratch_folder(spark, "outside")
    with scratch_scope():
        scoped_dir = create_scratch_folder(spark, "inside")
    assert outer_dir.exists() and not scoped_dir.exists()
