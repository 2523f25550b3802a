"""Row-, column- and cell-level upserts.

Both sides have one row per key, so the joins have no key skew. Full outer joins are avoided so
that Spark can broadcast a small set of updates without shuffling the target table.

A partitioned write needs a shuffle anyway. With `RangePartitioning`, that shuffle also co-locates
matching rows from both sides and replaces the joins.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    expr,
    first,
    floor,
    lit,
    map_from_arrays,
    nullif,
    pmod,
    struct,
    when,
    xxhash64,
)

from batledger.functions.columns import all_not_null, zero_if_null


@dataclass(frozen=True)
class RangePartitioning:
    """An output layout of `count` partitions, each sorted by the key columns in `order`.

    If `sizes` gives the row count per value of the first column, rows are range-partitioned on it.
    """

    order: list[str]
    count: int
    sizes: Mapping[object, int] | None = None

    def task(self) -> Column:
        """Compute each row's partition ID without the sampling pass of `repartitionByRange`.

        The cumulative row count over the sorted values is split into equal ranges. A row's offset
        within its value comes from its key hash, so a value spans partitions in proportion to size.
        """
        key_hash = xxhash64(*self.order)
        values = sorted(value for value in self.sizes or () if value is not None)
        if not values:
            return pmod(key_hash, self.count).cast("int")

        def lookup_by_value(numbers: list[int]) -> Column:
            return map_from_arrays(lit(values), lit(numbers))[col(self.order[0])]

        row_counts = [self.sizes[value] for value in values]
        *start_offsets, total_rows = accumulate(row_counts, initial=0)
        row_offset = zero_if_null(
            lookup_by_value(start_offsets) + pmod(key_hash, lookup_by_value(row_counts))
        )
        return floor(row_offset * self.count / total_rows).cast("int")


def upsert_rows(target: DataFrame, updates: DataFrame, key: list[str]) -> DataFrame:
    """Replace target rows with the updates that match on `key`, and insert the other updates."""
    return target.join(updates, key, "left_anti").unionByName(
        updates, allowMissingColumns=True
    )


def upsert_columns(
    target: DataFrame,
    patch: DataFrame,
    key: list[str],
    ranges: RangePartitioning | None = None,
) -> DataFrame:
    """Upsert the columns of `patch` by key. Nulls overwrite values; new keys insert sparse rows."""
    value_columns = [name for name in patch.columns if name not in key]
    if unknown := set(value_columns) - set(target.columns):
        raise ValueError(f"The table has no column {', '.join(sorted(unknown))}.")
    packed_patch = patch.select(*key, struct(*value_columns).alias("_patch"))
    update_exprs = {
        name: expr(f"if(_patch IS NULL, {name}, _patch.{name})")
        for name in value_columns
    }
    return (
        _align_by_join(target, packed_patch, key, ranges)
        .withColumns(update_exprs)
        .select(*target.columns)
    )


def upsert_cells(
    target: DataFrame,
    cell_updates: DataFrame,
    key: list[str],
    columns: Sequence[str],
    derived: Mapping[str, Column] | None = None,
    ranges: RangePartitioning | None = None,
) -> DataFrame:
    """Upsert individual cells, each given once as a key, a `stat` from `columns` and a `new_value`.

    The `derived` columns are then recomputed for the affected rows only.
    """
    # Null is a valid new value, so a bitmask tracks which columns were written.
    column_bits = {name: 1 << index for index, name in enumerate(columns)}
    when_clauses = " ".join(
        f"WHEN '{name}' THEN {bit}" for name, bit in column_bits.items()
    )
    pivoted_updates = cell_updates.groupBy(*key).agg(
        expr(f"bit_or(CASE stat {when_clauses} END) AS _written"),
        *(
            expr(f"max(if(stat = '{name}', new_value, NULL)) AS _{name}")
            for name in columns
        ),
    )
    update_exprs = {
        name: expr(f"if(_written & {bit} != 0, _{name}, {name})")
        for name, bit in column_bits.items()
    }
    derived_exprs = {
        name: when(col("_written").isNull(), col(name)).otherwise(value)
        for name, value in (derived or {}).items()
    }
    merged = (
        _align_by_join(target, pivoted_updates, key, ranges)
        .withColumns(update_exprs)
        .withColumns(derived_exprs)
    )
    return merged.select(*target.columns)


def _align_by_join(
    target: DataFrame,
    patch: DataFrame,
    key: list[str],
    ranges: RangePartitioning | None,
) -> DataFrame:
    if ranges:
        return _align_by_sort(target, patch, ranges)
    matched_keys = target.select(*key).join(patch.select(*key), key, "left_semi")
    inserts = patch.join(matched_keys, key, "left_anti")
    return target.join(patch, key, "left").unionByName(
        inserts, allowMissingColumns=True
    )


def _align_by_sort(
    target: DataFrame, patch: DataFrame, ranges: RangePartitioning
) -> DataFrame:
    key = ranges.order

    def pack_values(df: DataFrame, struct_name: str) -> DataFrame:
        return df.select(*key, struct(*df.drop(*key).columns).alias(struct_name))

    combined = pack_values(target, "_old").unionByName(
        pack_values(patch, "_new"), allowMissingColumns=True
    )
    key_window = Window.partitionBy(*key, "_task")
    # Follow join semantics: keys containing a null never match.
    is_matched = all_not_null(key) & (F.count("*").over(key_window) > 1)
    matched_patch = when(is_matched, first("_new", ignorenulls=True).over(key_window))
    return (
        combined.withColumn("_task", ranges.task())
        .repartitionById(ranges.count, "_task")
        .select(
            *key,
            "_old",
            coalesce("_new", matched_patch).alias("_new"),
            is_matched.alias("_matched"),
        )
        .filter(col("_old").isNotNull() | ~col("_matched"))
        .select(*key, "_old.*", "_new.*")
    )


def classify_rows(target: DataFrame, updates: DataFrame, key: list[str]) -> DataFrame:
    """Classify each row of `updates` by the effect that upserting it would have.

    Adds `outcome` (inserted, updated or unchanged) and, for updated rows, the comma-separated
    `changed_columns`. Value comparisons are null-safe.
    """
    value_columns = [name for name in updates.columns if name not in key]
    existing = target.select(*key, struct(*value_columns).alias("_before"))
    changed_columns = concat_ws(
        ",",
        *(
            expr(f"if({name} <=> _before.{name}, NULL, '{name}')")
            for name in value_columns
        ),
    )
    is_new = col("_before").isNull()
    outcome = (
        when(is_new, "inserted")
        .when(col("changed_columns").isNull(), "unchanged")
        .otherwise("updated")
    )
    return (
        updates.join(existing, key, "left")
        .withColumn("changed_columns", when(~is_new, nullif(changed_columns, lit(""))))
        .select(*updates.columns, outcome.alias("outcome"), "changed_columns")
    )
