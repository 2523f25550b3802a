"""Streaming jobs that apply cell-level patches and alert on write conflicts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    col,
    collect_set,
    countDistinct,
    floor,
    lit,
)
from pyspark.sql.streaming import StreamingQuery

from batledger.functions.eras import utc_day_number
from batledger.functions.rates import RATE_NAMES
from batledger.operators.conflicts import CONFLICT_SCHEMA, find_new_conflicts
from batledger.operators.patches import (
    WRITE_ORDER,
    apply_patches_and_rates,
    filter_invalid_patches,
    filter_valid_patches,
)
from batledger.schemas import CELL_KEY, PATCH_SCHEMA, SEASON_KEY
from batledger.sources.datasets import Datasets
from batledger.sources.scratch import materialize, snapshot
from batledger.sources.warehouse import Warehouse
from batledger.streaming.runtime import (
    await_all,
    track_latest_per_key,
    replay_as_stream,
    start,
)

_CELL_WRITES_JOURNAL = "streamed_cell_writes"
_CONFLICTS_JOURNAL = "patch_conflicts"


def start_patch_stream(
    warehouse: Warehouse, patches: DataFrame, interval: str | None = None
) -> list[StreamingQuery]:
    """Update the season table's counts and rates from a stream of patches.

    The state store holds the latest write per cell, so an older patch that arrives late has no
    effect. Invalid patches are quarantined.
    """

    def apply_batch(batch_id: int, batch_df: DataFrame) -> None:
        updates_df = warehouse.journal(_CELL_WRITES_JOURNAL).write(batch_id, batch_df)
        warehouse.seasons.amend(
            apply_patches_and_rates(warehouse.seasons.lookup(updates_df), updates_df)
        )

    latest_df = track_latest_per_key(
        filter_valid_patches(patches), CELL_KEY, WRITE_ORDER
    )
    quarantine = warehouse.quarantine("streamed_patches")
    return [
        start(warehouse, "cell_patches", latest_df, apply_batch, interval),
        start(
            warehouse,
            "invalid_patches",
            filter_invalid_patches(patches),
            quarantine.write,
            interval,
        ),
    ]


def read_patched_seasons(warehouse: Warehouse) -> DataFrame:
    """Return the seasons patched by the stream, with patched cell count and last write time."""
    return (
        warehouse.journal(_CELL_WRITES_JOURNAL)
        .read(PATCH_SCHEMA)
        .groupBy(*SEASON_KEY)
        .agg(
            countDistinct("stat").cast("int").alias("cells_patched"),
            F.max("written_at").alias("last_written_at"),
        )
        .join(
            warehouse.seasons.scan().select(*SEASON_KEY, "ab", "hits", *RATE_NAMES),
            SEASON_KEY,
        )
    )


def start_patch_conflict_stream(
    warehouse: Warehouse, patches: DataFrame, interval: str | None = None
) -> list[StreamingQuery]:
    """Log each pair of conflicting writes once, in the batch where the second one arrives.

    Patch history is partitioned by the week of `written_at`. Each batch reads only the weekly
    partitions within one day of any of its patches.
    """
    history_dir = warehouse.state / "patches_seen"
    write_day = utc_day_number("written_at")

    def log_conflicts(batch_id: int, batch_df: DataFrame) -> None:
        partition_cols = {
            "week": floor(write_day / 7),
            "batch": lit(batch_id).cast("long"),
        }
        nearby_weeks = (
            collect_set(floor((write_day + offset) / 7)) for offset in (-1, 1)
        )
        batch_snapshot = snapshot(
            batch_df.withColumns(partition_cols), weeks=array_union(*nearby_weeks)
        )
        writer = batch_snapshot.rows.hint("rebalance", "week").write.partitionBy(
            *partition_cols
        )
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            history_dir.path, "overwrite"
        )

        week_dirs = (
            history_dir / f"week={week}" for week in batch_snapshot.measured["weeks"]
        )
        reader = warehouse.spark.read.schema(batch_snapshot.rows.schema).option(
            "basePath", history_dir.path
        )
        history_df = reader.parquet(
            *(week_dir.path for week_dir in week_dirs if week_dir.exists())
        )
        batch_keys_df = materialize(batch_snapshot.rows.select(*CELL_KEY).distinct())
        candidates_df = history_df.join(batch_keys_df, CELL_KEY, "left_semi")
        conflicts_df = find_new_conflicts(
            candidates_df, is_new=col("batch") == batch_id
        )
        warehouse.journal(_CONFLICTS_JOURNAL).write(batch_id, conflicts_df)

    deduped_df = filter_valid_patches(patches).dropDuplicates(["patch_id"])
    return [start(warehouse, "patch_conflicts", deduped_df, log_conflicts, interval)]


def read_patch_conflicts(warehouse: Warehouse) -> DataFrame:
    """Return all write conflicts logged so far."""
    return warehouse.journal(_CONFLICTS_JOURNAL).read(CONFLICT_SCHEMA)


def stream_cell_patches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all patches against a copy of the season table and return the patched seasons."""
    datasets = Datasets(spark, data_dir)
    warehouse = Warehouse.temporary(spark, datasets.seasons)
    await_all(
        start_patch_stream(warehouse, replay_as_stream(datasets.patches, "received_at"))
    )
    return read_patched_seasons(warehouse)


def stream_patch_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all patches and return the detected write conflicts."""
    warehouse = Warehouse.temporary(spark)
    patches = replay_as_stream(Datasets(spark, data_dir).patches, "received_at")
    await_all(start_patch_conflict_stream(warehouse, patches))
    return read_patch_conflicts(warehouse)
