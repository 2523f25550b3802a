"""Scheduled incremental refresh of counting stats and rates from a patch feed."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros
from pyspark.sql.types import StructType

from batledger import schemas
from batledger.functions.columns import any_of
from batledger.functions.rates import RATE_NAMES, row_rates
from batledger.operators.keys import get_latest_per_key
from batledger.operators.patches import (
    WRITE_ORDER,
    apply_patches,
    apply_patches_and_rates,
    filter_invalid_patches,
    get_latest_patches,
)
from batledger.schemas import CELL_KEY
from batledger.sources.datasets import Datasets
from batledger.sources.locations import Location
from batledger.sources.scratch import materialize, scratch_scope
from batledger.sources.tables import TableSpec
from batledger.sources.warehouse import Warehouse

RATE_CHANGE_SCHEMA = schemas.layout(
    (schemas.TEXT, "playerid"),
    (schemas.INT, "yearid"),
    (schemas.DOUBLE, "old_batting_avg old_slg old_obp batting_avg slg obp"),
)

# Tracks the latest write to each patched cell.
CELL_WRITES = TableSpec(
    "cell_writes",
    StructType([field for field in schemas.PATCH_SCHEMA if field.name != "note"]),
    CELL_KEY,
    partition_by="yearid",
)

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def refresh_rates(
    warehouse: Warehouse, patches_df: DataFrame, until: datetime | None = None
) -> None:
    """Apply the patches received since the last run and before `until` (default: all of them).

    The first run computes rates for the whole table; later runs update only the affected seasons
    and log the rate changes. Each run checkpoints its end position before starting, so an
    interrupted run is retried with the same bounds before the next one begins. A late-arriving
    patch never overwrites a newer write from an earlier run. The feed must be complete up to a
    run's end position: patches received before it are never reprocessed.
    """
    started_dir = _checkpoint_dir(warehouse, "started")
    finished_dir = _checkpoint_dir(warehouse, "finished")
    start = started_dir.last_number()
    if start != finished_dir.last_number():
        _run_refresh(warehouse, patches_df, finished_dir.last_number(), start)
    end = _get_end_position(_filter_received_since(patches_df, start), until)
    if start is None or end > start:
        (started_dir / str(end)).touch()
        _run_refresh(warehouse, patches_df, start, end)


def _run_refresh(
    warehouse: Warehouse, patches_df: DataFrame, start: int | None, end: int
) -> None:
    seasons_table = warehouse.seasons
    writes_table = warehouse.open_table(CELL_WRITES)
    batch_df = _filter_received_since(patches_df, start).filter(_received_before(end))
    warehouse.quarantine("patches").write(
        f"refresh-{end}", filter_invalid_patches(batch_df)
    )
    with scratch_scope():
        latest_df = materialize(get_latest_patches(batch_df))
        candidates_df = writes_table.lookup(latest_df).unionByName(latest_df)
        updates_df = materialize(
            _filter_received_since(
                get_latest_per_key(candidates_df, CELL_KEY, WRITE_ORDER), start
            )
        )
        if start is None:
            seasons_table.rewrite(
                lambda df: seasons_table.clustered(
                    apply_patches(df, updates_df)
                ).withColumns(row_rates())
            )
        else:
            _patch_affected_seasons(warehouse, updates_df, end)
        writes_table.amend(updates_df)
    (_checkpoint_dir(warehouse, "finished") / str(end)).touch()


def _checkpoint_dir(warehouse: Warehouse, stage: str) -> Location:
    """Return the directory holding one marker file per run, named after the run's end position."""
    return warehouse.state / "positions" / "rates_refresh" / stage


def _received_before(position: int) -> Column:
    return col("received_at") < timestamp_micros(lit(position))


def _filter_received_since(patches_df: DataFrame, position: int | None) -> DataFrame:
    return (
        patches_df
        if position is None
        else patches_df.filter(~_received_before(position))
    )


def _get_end_position(pending_df: DataFrame, until: datetime | None) -> int:
    """Return this run's exclusive end position, in microseconds since the epoch."""
    if until:
        return (until.astimezone(UTC) - _EPOCH) // timedelta(microseconds=1)
    return pending_df.agg(unix_micros(F.max("received_at")) + 1).first()[0] or 0


def _patch_affected_seasons(
    warehouse: Warehouse, updates_df: DataFrame, run_id: int
) -> None:
    old_rates = {f"old_{name}": col(name) for name in RATE_NAMES}
    current_df = warehouse.seasons.lookup(updates_df).withColumns(old_rates)
    patched_df = materialize(apply_patches_and_rates(current_df, updates_df))
    has_changed = any_of(
        ~rate.eqNullSafe(col(old_name)) for old_name, rate in old_rates.items()
    )
    changes_df = patched_df.filter(has_changed).select(*RATE_CHANGE_SCHEMA.names)
    with warehouse.journal("rate_changes").logging_ahead(run_id, changes_df):
        warehouse.seasons.amend(patched_df)


def read_rate_changes(warehouse: Warehouse) -> DataFrame:
    """Return old and new rates for seasons whose rates changed in the last completed run.

    The first run logs no changes. Earlier runs are available in the `rate_changes` journal.
    """
    last_run_id = _checkpoint_dir(warehouse, "finished").last_number() or 0
    return warehouse.journal("rate_changes").read(RATE_CHANGE_SCHEMA, last_run_id)


def incremental_rates_refresh(
    spark: SparkSession,
    data_dir: str,
    first_run_until: datetime = datetime(2018, 10, 1, tzinfo=UTC),
) -> DataFrame:
    """Refresh seasons up to a cutoff, refresh again, and return the second run's rate changes."""
    datasets = Datasets(spark, data_dir)
    warehouse = Warehouse.temporary(spark, datasets.seasons)
    refresh_rates(warehouse, datasets.patches, first_run_until)
    refresh_rates(warehouse, datasets.patches)
    return read_rate_changes(warehouse)
