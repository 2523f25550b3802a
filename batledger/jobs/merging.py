"""Merge delivered records, new releases and corrections into existing tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set

from batledger.functions.columns import all_not_null, any_of
from batledger.functions.rates import RATE_NAMES, row_rates
from batledger.jobs.loading import quarantine_lines
from batledger.operators import upsert
from batledger.operators.keys import get_latest_per_key
from batledger.operators.patches import (
    apply_patches,
    filter_invalid_patches,
    get_latest_patches,
)
from batledger.schemas import BATTING_SCHEMA, SEASON_KEY
from batledger.sources.csv_records import PEOPLE_CSV, accepted, parse_lines
from batledger.sources.datasets import Datasets
from batledger.sources.journal import DEFAULT_ENTRY
from batledger.sources.scratch import snapshot
from batledger.sources.tables import KeyedTable
from batledger.sources.warehouse import Warehouse

# Deduplication order: for each season key, the record that sorts highest by these columns is kept.
DELIVERY_ORDER = ["delivered_at", "stint", "record_id"]

_OUTCOME_COLUMNS = ["outcome", "changed_columns"]


def merge_records(
    warehouse: Warehouse,
    records_df: DataFrame,
    load_id: str = DEFAULT_ENTRY,
    keep_rates: bool = False,
) -> DataFrame:
    """Upsert batting records, and return the merge outcome for each season in the input.

    Records with a null key are quarantined. A changed season's rates are cleared until they are
    recomputed, unless `keep_rates` preserves the old ones (see `find_stale_rates`). Retrying an
    interrupted load with the same `load_id` reports the same outcomes as an uninterrupted run.
    """
    has_key = all_not_null(SEASON_KEY)
    warehouse.quarantine("batting_records").write(load_id, records_df.filter(~has_key))
    latest_df = get_latest_per_key(
        records_df.filter(has_key), SEASON_KEY, DELIVERY_ORDER
    ).select(*BATTING_SCHEMA.names)
    return _merge_and_log(warehouse, warehouse.seasons, latest_df, load_id, keep_rates)


def merge_people(
    warehouse: Warehouse, lines_df: DataFrame, load_id: str = DEFAULT_ENTRY
) -> DataFrame:
    """Upsert biography CSV lines, and return the merge outcome for each player in the input."""
    with snapshot(parse_lines(lines_df, PEOPLE_CSV)) as parsed:
        quarantine_lines(warehouse, parsed.rows, PEOPLE_CSV, load_id)
        latest_df = get_latest_per_key(
            accepted(parsed.rows), PEOPLE_CSV.key, PEOPLE_CSV.precedence
        )
        people_df = latest_df.select(*PEOPLE_CSV.schema.names)
        return _merge_and_log(warehouse, warehouse.people, people_df, load_id)


def _merge_and_log(
    warehouse: Warehouse,
    table: KeyedTable,
    source_df: DataFrame,
    load_id: str,
    keep_other_columns: bool = False,
) -> DataFrame:
    """Upsert and log outcomes, reading only matching partitions and writing only changed ones."""
    key = table.spec.key
    journal = warehouse.journal(f"{table.spec.name}_merges")
    table.recover()
    with snapshot(source_df, partitions=collect_set(table.partition())) as staged:
        existing_df = table.scan_partitions(staged.rows, staged.measured["partitions"])
        classified = snapshot(upsert.classify_rows(existing_df, staged.rows, key))
    with (
        classified,
        journal.logging_ahead(
            load_id, classified.rows.select(*key, *_OUTCOME_COLUMNS)
        ) as outcomes_df,
    ):
        changes_df = classified.rows.filter(col("outcome") != "unchanged").select(
            *source_df.columns
        )
        if keep_other_columns:
            table.merge_in_ranges(
                changes_df,
                lambda target_df, ranges: upsert.upsert_columns(
                    target_df, changes_df, key, ranges
                ),
            )
        else:
            table.merge(
                changes_df,
                lambda target_df: upsert.upsert_rows(target_df, changes_df, key),
            )
    return outcomes_df


def patch_cells(
    warehouse: Warehouse, patches_df: DataFrame, load_id: str = DEFAULT_ENTRY
) -> None:
    """Apply the latest patch in this batch to each cell, and quarantine invalid patches.

    Write timestamps are not tracked across calls; use `refresh.refresh_rates` for an ongoing feed.
    """
    warehouse.quarantine("patches").write(load_id, filter_invalid_patches(patches_df))
    with snapshot(get_latest_patches(patches_df)) as latest:
        warehouse.seasons.merge_in_ranges(
            latest.rows,
            lambda target_df, ranges: apply_patches(target_df, latest.rows, ranges),
        )


def find_stale_rates(seasons_df: DataFrame) -> DataFrame:
    """Return the seasons whose stored (`kept_`) rates differ from recomputed (`fresh_`) rates."""
    stored_rates = {f"kept_{name}": col(name) for name in RATE_NAMES}
    recomputed_rates = row_rates("fresh_")
    is_stale = any_of(
        ~col(old).eqNullSafe(col(new))
        for old, new in zip(stored_rates, recomputed_rates)
    )
    return (
        seasons_df.withColumns(stored_rates | recomputed_rates)
        .filter(is_stale)
        .select(*SEASON_KEY, *stored_rates, *recomputed_rates)
    )


def upsert_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all delivered records, and return the season table with each row's outcome."""
    datasets = Datasets(spark, data_dir)
    warehouse = Warehouse.temporary(spark, datasets.seasons)
    outcomes_df = merge_records(warehouse, datasets.records)
    return _with_outcomes(warehouse.seasons, outcomes_df).select(
        *BATTING_SCHEMA.names, "outcome"
    )


def merge_player_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the CSV release, and return the biographies with their outcomes and changed columns."""
    datasets = Datasets(spark, data_dir)
    warehouse = Warehouse.temporary(spark, people=datasets.people)
    return _with_outcomes(
        warehouse.people, merge_people(warehouse, datasets.people_lines)
    )


def _with_outcomes(table: KeyedTable, outcomes_df: DataFrame) -> DataFrame:
    return (
        table.scan()
        .join(outcomes_df, table.spec.key, "left")
        .fillna("kept", ["outcome"])
    )


def upsert_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all cell patches and return the season table."""
    datasets = Datasets(spark, data_dir)
    warehouse = Warehouse.temporary(spark, datasets.seasons)
    patch_cells(warehouse, datasets.patches)
    return warehouse.seasons.scan().select(*BATTING_SCHEMA.names)


def reload_stale_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seasons left with stale rates after a reload that preserves existing rates."""
    datasets = Datasets(spark, data_dir)
    warehouse = Warehouse.temporary(spark, datasets.seasons.withColumns(row_rates()))
    outcomes_df = merge_records(warehouse, datasets.records, keep_rates=True)
    reloaded_df = outcomes_df.filter(col("outcome") != "unchanged").select(
        *SEASON_KEY, (col("outcome") == "inserted").alias("is_new")
    )
    return reloaded_df.join(find_stale_rates(warehouse.seasons.scan()), SEASON_KEY)
