"""Single-column rate upserts, with change statistics logged for each write."""

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, collect_set, count, count_if, lit, when

from batledger.functions import rates
from batledger.functions.eras import is_early_era, is_modern_era
from batledger.functions.printing import batting_avg_rounded
from batledger.operators.shaping import project_metric
from batledger.schemas import (
    BATTING_SCHEMA,
    DOUBLE,
    INT,
    LONG,
    RATED_BATTING_SCHEMA,
    SEASON_KEY,
    TEXT,
    layout,
)
from batledger.sources.datasets import Datasets
from batledger.sources.journal import DEFAULT_ENTRY
from batledger.sources.scratch import snapshot
from batledger.sources.warehouse import Warehouse

RATE_COLUMNS = [
    name for name in RATED_BATTING_SCHEMA.names if name not in BATTING_SCHEMA.names
]

WRITE_STATS_SCHEMA = layout(
    (INT, "yearid"),
    (TEXT, "column_name"),
    (LONG, "cells filled cleared changed"),
    (DOUBLE, "mean_after"),
)

_JOURNAL_NAME = "column_writes"


def write_rate_column(
    warehouse: Warehouse,
    patch_df: DataFrame,
    column: str,
    write_id: str = DEFAULT_ENTRY,
) -> DataFrame:
    """Upsert one rate `column` from `patch_df` by season key, and return per-year statistics.

    A null overwrites the stored value. Other columns and seasons are unchanged. The statistics
    count the `cells` written and those `filled`, `cleared` and `changed`, and include the mean
    after the write. They are logged under `write_id`, and remain accurate if an interrupted write
    is retried.
    """
    if column not in RATE_COLUMNS:
        raise ValueError(f"Expected one of {', '.join(RATE_COLUMNS)}, not {column!r}.")
    table = warehouse.seasons
    updates_df = patch_df.select(*SEASON_KEY, col(column).cast("double"))
    # The patch may be derived from the target table, so materialize it before the table changes.
    with snapshot(updates_df, years=collect_set(table.partition())) as staged:
        table.fold()
        target_df = table.scan_partitions(staged.rows, staged.measured["years"])
        stats_df = _compute_write_stats(target_df, staged.rows, column)
        with warehouse.journal(_JOURNAL_NAME).logging_ahead(
            write_id, stats_df
        ) as logged_stats_df:
            table.upsert_columns(staged.rows)
    return logged_stats_df


def write_rates_by_column(
    warehouse: Warehouse, run_id: str = DEFAULT_ENTRY
) -> DataFrame:
    """Write the rounded average and then the three rates, one column at a time; return the log.

    Writes already completed under this `run_id` are skipped, so an interrupted run resumes where
    it stopped. `rates.write_rates` produces the same table in one pass, without a log.
    """
    journal = warehouse.journal(_JOURNAL_NAME)
    stats_dfs = []
    warehouse.seasons.recover()
    for write_no, (column, rate_expr, predicate) in enumerate(_rate_write_specs(), 1):
        write_id = f"{run_id}-{write_no}"
        if not journal.is_applied(write_id):
            patch_df = project_metric(
                warehouse.seasons.scan().filter(predicate), column, rate_expr
            )
            write_rate_column(warehouse, patch_df, column, write_id)
        stats_dfs.append(
            journal.read(WRITE_STATS_SCHEMA, write_id).select(
                lit(write_no).alias("write_no"), "*"
            )
        )
    return reduce(DataFrame.union, stats_dfs)


def _rate_write_specs() -> Iterator[tuple[str, Column, Column]]:
    """Yield the column name, rate expression and row filter for each write."""
    all_seasons = lit(True)
    yield "batting_avg", batting_avg_rounded(), all_seasons
    yield "batting_avg", rates.batting_avg(), all_seasons
    yield "slg", rates.slugging(), all_seasons
    yield "obp", rates.obp_modern(), is_modern_era()
    yield "obp", rates.obp_early(), is_early_era()


def _compute_write_stats(
    target_df: DataFrame, patch_df: DataFrame, column: str
) -> DataFrame:
    old = col("old")
    new = col("new")
    is_written = col("written")
    old_df = target_df.select(*SEASON_KEY, col(column).alias("old")).filter(
        old.isNotNull()
    )
    new_df = patch_df.toDF(*SEASON_KEY, "new").withColumn("written", lit(True))
    diff_df = old_df.join(new_df, SEASON_KEY, "full")
    # A null value is equivalent to a missing row, so skip the join if all stored values are null.
    if old_df.isEmpty():
        # Match the join's row order, since summation order affects the mean's last digit.
        diff_df = new_df.withColumn("old", lit(None).cast(DOUBLE)).sortWithinPartitions(
            *SEASON_KEY
        )
    return diff_df.groupBy("yearid").agg(
        lit(column).alias("column_name"),
        count(is_written).alias("cells"),
        count_if(old.isNull() & new.isNotNull()).alias("filled"),
        count_if(is_written & old.isNotNull() & new.isNull()).alias("cleared"),
        count_if(old != new).alias("changed"),
        avg(when(is_written, new).otherwise(old)).alias("mean_after"),
    )


def rate_column_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cells filled, changed and cleared per year by each of five rate column writes."""
    return write_rates_by_column(
        Warehouse.temporary(spark, Datasets(spark, data_dir).seasons)
    )
