"""Revision history of each stint's statistics, as a type 2 slowly changing dimension."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from batledger.functions.columns import all_not_null, zero_if_null
from batledger.operators.hot_keys import transform_with_skew_split
from batledger.operators.keys import REVISION_ORDER, get_latest_per_key
from batledger.operators.sequences import (
    add_window_measures,
    lead_struct,
    lag_struct,
    remaining_sum,
    running_sum,
)
from batledger.schemas import BATTING_SCHEMA, STINT_VALUE_COLUMNS, STINT_KEY
from batledger.sources.datasets import Datasets
from batledger.sources.outputs import overwrite_output
from batledger.sources.scratch import create_scratch_folder


def build_stint_versions(records: DataFrame) -> DataFrame:
    """Return one row for each period in which a stint's values were unchanged.

    Consecutive revisions with identical values form one version; the `records` column counts
    them. `valid_to` is null for the current version. The result is independent of delivery order.
    """
    return transform_with_skew_split(
        records.filter(all_not_null(STINT_KEY)), STINT_KEY, _build_versions
    )


def _build_versions(records: DataFrame, is_skewed: bool) -> DataFrame:
    apply_revision_window = partial(
        add_window_measures, key=STINT_KEY, order=REVISION_ORDER, are_long=is_skewed
    )
    with_previous_df = apply_revision_window(
        get_latest_per_key(records, [*STINT_KEY, *REVISION_ORDER], ["delivered_at"]),
        before=lag_struct(*STINT_VALUE_COLUMNS),
        records_left=remaining_sum(lit(1)),
    )
    changes_df = with_previous_df.filter(
        ~struct(*STINT_VALUE_COLUMNS).eqNullSafe(col("before"))
    ).drop("before")
    versions_df = apply_revision_window(
        changes_df,
        version_no=running_sum(lit(1)),
        after=lead_struct("revised_at", "records_left"),
    )
    return versions_df.select(
        *BATTING_SCHEMA.names,
        col("version_no").cast("int"),
        "record_id",
        col("revised_at").alias("valid_from"),
        col("after.revised_at").alias("valid_to"),
        (col("records_left") - zero_if_null("after.records_left")).alias("records"),
    )


def write_history(records: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite the history table in `output_dir` and read it back."""
    versions_df = build_stint_versions(records)
    overwrite_output(versions_df, output_dir, "parquet")
    return records.sparkSession.read.schema(versions_df.schema).parquet(output_dir)


def stint_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history table, and return each version's validity period, at-bats and hits."""
    output_dir = create_scratch_folder(spark, "history").path
    return write_history(Datasets(spark, data_dir).records, output_dir).select(
        *STINT_KEY,
        "version_no",
        "record_id",
        "ab",
        "hits",
        "valid_from",
        "valid_to",
        "records",
    )
