"""Tests for the upsert operators, using dictionaries as the reference model."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, spark_partition_id

from batledger.operators.keys import get_latest_per_key
from batledger.operators.upsert import (
    RangePartitioning,
    classify_rows,
    upsert_cells,
    upsert_columns,
    upsert_rows,
)
from batledger.schemas import INT, TEXT, layout
from tests.support import make_df, get_physical_plan, to_sorted_tuples

TABLE_SCHEMA = layout((TEXT, "key"), (INT, "x y"))
PATCH_SCHEMA = layout((TEXT, "key"), (INT, "x"))
CELL_UPDATE_SCHEMA = layout((TEXT, "key stat"), (INT, "new_value"))

keys = st.sampled_from(["a", "A", "a ", "", "b"])
values = st.none() | st.integers(0, 2)
tables = st.dictionaries(keys, st.tuples(values, values))
few_examples = settings(max_examples=10, deadline=None, derandomize=True, database=None)


def make_table_df(spark, rows_by_key):
    return make_df(
        spark,
        TABLE_SCHEMA,
        [{"key": key, "x": x, "y": y} for key, (x, y) in rows_by_key.items()],
    )


def table_rows(rows_by_key):
    return sorted((key, *row) for key, row in rows_by_key.items())


@few_examples
@given(target=tables, updates=tables)
def test_upsert_rows_replaces_or_inserts(spark, target, updates):
    merged_df = upsert_rows(
        make_table_df(spark, target), make_table_df(spark, updates), ["key"]
    )
    assert to_sorted_tuples(merged_df) == table_rows(target | updates)


@few_examples
@given(target=tables, patch=st.dictionaries(keys, values))
def test_upsert_columns_changes_only_patched_columns_and_is_idempotent(
    spark, target, patch
):
    patch_df = make_df(
        spark, PATCH_SCHEMA, [{"key": key, "x": x} for key, x in patch.items()]
    )
    merged_df = upsert_columns(make_table_df(spark, target), patch_df, ["key"])
    expected = target | {
        key: (x, target.get(key, (None, None))[1]) for key, x in patch.items()
    }
    assert to_sorted_tuples(merged_df) == table_rows(expected)
    assert to_sorted_tuples(upsert_columns(merged_df, patch_df, ["key"])) == table_rows(
        expected
    )


@few_examples
@given(
    target=tables,
    updates=st.dictionaries(st.tuples(keys, st.sampled_from("xy")), values),
)
def test_upsert_cells_changes_only_specified_cells(spark, target, updates):
    rows = [
        {"key": key, "stat": stat, "new_value": value}
        for (key, stat), value in updates.items()
    ]
    merged_df = upsert_cells(
        make_table_df(spark, target),
        make_df(spark, CELL_UPDATE_SCHEMA, rows),
        ["key"],
        "xy",
    )
    expected = dict(target)
    for (key, stat), value in updates.items():
        x, y = expected.get(key, (None, None))
        expected[key] = (value, y) if stat == "x" else (x, value)
    assert to_sorted_tuples(merged_df) == table_rows(expected)


def test_range_partitioned_upsert_matches_join_for_null_and_duplicate_keys(spark):
    target_df = make_table_df(
        spark, {"a": (1, 1), "b": (2, 2), "c": (None, None), None: (3, 3)}
    )
    target_df = target_df.union(make_table_df(spark, {"a": (4, 4), "c": (5, 5)}))
    patch = {"a": 7, "b": None, "d": 8, None: 9}
    patch_df = make_df(
        spark, PATCH_SCHEMA, [{"key": key, "x": x} for key, x in patch.items()]
    )
    merged_df = upsert_columns(
        target_df, patch_df, ["key"], RangePartitioning(["key"], 3)
    )
    assert to_sorted_tuples(merged_df) == to_sorted_tuples(
        upsert_columns(target_df, patch_df, ["key"])
    )


def test_range_partitioning_balances_skewed_year_and_colocates_other_years(spark):
    target_df = spark.range(8000).selectExpr(
        "id", "if(id < 4000, 2010, 1900 + id % 40) year", "0 x"
    )
    partitioning = RangePartitioning(
        ["year", "id"], 8, dict(to_sorted_tuples(target_df.groupBy("year").count()))
    )
    merged_df = upsert_columns(
        target_df, target_df.withColumn("x", lit(1)), ["id", "year"], partitioning
    )
    with_partition_id_df = merged_df.filter("x = 1").withColumn(
        "task", spark_partition_id()
    )
    partition_sizes = [
        size
        for _, size in to_sorted_tuples(with_partition_id_df.groupBy("task").count())
    ]
    assert sum(partition_sizes) == 8000 and max(partition_sizes) < 1100
    assert with_partition_id_df.select("year", "task").distinct().count() < 41 + 8
    assert "rangepartitioning" not in get_physical_plan(merged_df)


def test_classify_rows_uses_null_safe_comparison(spark):
    target_df = make_table_df(
        spark, {"same": (None, 1), "one": (1, None), "both": (1, 1)}
    )
    updates = {"same": (None, 1), "one": (1, 0), "both": (None, 2), "new": (None, None)}
    classified_df = classify_rows(target_df, make_table_df(spark, updates), ["key"])
    assert to_sorted_tuples(classified_df, "key", "outcome", "changed_columns") == [
        ("both", "updated", "x,y"),
        ("new", "inserted", None),
        ("one", "updated", "y"),
        ("same", "unchanged", None),
    ]


def test_get_latest_per_key_applies_partial_group_limit_before_shuffle(awkward_data):
    plan = get_physical_plan(
        get_latest_per_key(awkward_data.records, ["playerid"], ["record_id"])
    )
    pre_shuffle_plan = plan.partition("Exchange")[2]
    assert "WindowGroupLimit" in pre_shuffle_plan and "Partial" in pre_shuffle_plan
