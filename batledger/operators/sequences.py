"""Skew-safe running sums and lag/lead values over sequences of any length.

A window function processes each sequence in a single task, which fails when a placeholder id holds
a third of the table. Long sequences are instead range-partitioned into blocks. Each block is
windowed independently, then combined with a single carry value computed from the other blocks.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lag,
    lead,
    max_by,
    min_by,
    spark_partition_id,
    struct,
)

from batledger.functions.columns import ColumnOrName, as_column, zero_if_null
from batledger.sources.scratch import materialize

_BLOCK_COLUMN = "_block"


@dataclass(frozen=True)
class _SumMeasure:
    value: Column
    looks_ahead: bool

    def within(self, window: WindowSpec) -> Column:
        return self.value + self.carried(self.value, window)

    def handed_on(self, sort_key: Column) -> Column:
        return F.sum(self.value)

    def carried(self, summary: Column, window: WindowSpec) -> Column:
        start = Window.unboundedPreceding
        end = Window.unboundedFollowing
        running_total = F.sum(summary).over(window.rowsBetween(start, 0))
        if self.looks_ahead:
            # Subtract from the total, as Spark would recompute a shrinking frame for every row.
            return F.sum(summary).over(window.rowsBetween(start, end)) - running_total
        return running_total - summary

    def combined(self, local_value: Column, carry: Column) -> Column:
        return local_value + carry


@dataclass(frozen=True)
class _OffsetMeasure:
    value: Column
    looks_ahead: bool

    def within(self, window: WindowSpec) -> Column:
        return self.carried(self.value, window)

    def handed_on(self, sort_key: Column) -> Column:
        return (min_by if self.looks_ahead else max_by)(self.value, sort_key)

    def carried(self, summary: Column, window: WindowSpec) -> Column:
        return (lead if self.looks_ahead else lag)(summary).over(window)

    def combined(self, local_value: Column, carry: Column) -> Column:
        return coalesce(local_value, carry)


# `within` computes the block-local value and `handed_on` summarizes a block. `carried` derives a
# block's carry from the other blocks' summaries, and `combined` merges the local value and carry.
Measure = _SumMeasure | _OffsetMeasure


def running_sum(column: ColumnOrName) -> Measure:
    """Sum the current and all preceding rows, treating nulls as 0."""
    return _SumMeasure(zero_if_null(as_column(column)), looks_ahead=False)


def remaining_sum(column: ColumnOrName) -> Measure:
    """Sum the current and all following rows, treating nulls as 0."""
    return _SumMeasure(zero_if_null(as_column(column)), looks_ahead=True)


def lag_struct(*columns: str) -> Measure:
    """Get the previous row's `columns` as a struct, or null on the first row."""
    return _OffsetMeasure(struct(*columns), looks_ahead=False)


def lead_struct(*columns: str) -> Measure:
    """Get the next row's `columns` as a struct, or null on the last row."""
    return _OffsetMeasure(struct(*columns), looks_ahead=True)


def add_window_measures(
    rows: DataFrame,
    key: list[str],
    order: list[str],
    are_long: bool,
    **measures: Measure
) -> DataFrame:
    """Add one column per measure, partitioned by a non-null `key` and sorted by a tie-free `order`.

    Use `hot_keys.transform_with_skew_split` to separate out the long sequences. An empty key
    treats all rows as one sequence.
    """
    return (_add_measures_by_block if are_long else _add_measures_by_window)(
        rows, key, order, measures
    )


def _add_measures_by_window(
    rows: DataFrame, key: list[str], order: list[str], measures: Mapping[str, Measure]
) -> DataFrame:
    window = Window.partitionBy(*key).orderBy(*order)
    return rows.withColumns(
        {name: measure.within(window) for name, measure in measures.items()}
    )


def _add_measures_by_block(
    rows: DataFrame, key: list[str], order: list[str], measures: Mapping[str, Measure]
) -> DataFrame:
    # Range boundaries are sampled, so materialize to keep the block assignments stable.
    blocks = materialize(
        rows.repartitionByRange(*key, *order).withColumn(
            _BLOCK_COLUMN, spark_partition_id()
        )
    )
    block_key = [*key, _BLOCK_COLUMN]
    # Each boundary splits at most one sequence, so this has at most (blocks + sequences) rows.
    summaries = blocks.groupBy(*block_key).agg(
        *(
            measure.handed_on(struct(*order)).alias(name)
            for name, measure in measures.items()
        )
    )
    carry_cols = (
        measure.carried(
            col(name), Window.partitionBy(*key).orderBy(_BLOCK_COLUMN)
        ).alias(name)
        for name, measure in measures.items()
    )
    carries = summaries.select(*block_key, struct(*carry_cols).alias("_carried"))
    combined_cols = {
        name: measure.combined(col(name), col("_carried")[name])
        for name, measure in measures.items()
    }
    joined_df = _add_measures_by_window(blocks, block_key, order, measures).join(
        carries, block_key
    )
    return joined_df.withColumns(combined_cols).select(*rows.columns, *measures)
