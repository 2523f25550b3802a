"""Streaming enrichment and health monitoring for the batting feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, unix_micros
from pyspark.sql.streaming import StreamingQuery

from batledger.functions.columns import all_not_null
from batledger.functions.eras import MICROS_PER_DAY, utc_week_start
from batledger.functions.rates import batting_avg
from batledger.operators.keys import get_latest_per_key
from batledger.schemas import (
    COUNTS,
    DATE,
    DOUBLE,
    TIMESTAMP,
    INT,
    LONG,
    STINT_KEY,
    TEAM_SEASON_KEY,
    TEXT,
    layout,
)
from batledger.sources.datasets import Datasets
from batledger.sources.tables import TableSpec
from batledger.sources.warehouse import Warehouse
from batledger.streaming.runtime import await_all, replay_as_stream, start

ENRICHED_RECORD_SCHEMA = layout(
    (LONG, "record_id"),
    (TEXT, "playerid"),
    (INT, "yearid stint"),
    (TIMESTAMP, "revised_at"),
    (TEXT, "namelast team_name franchid"),
    (DOUBLE, "batting_avg"),
)

REVISION_ACTIVITY_TABLE = TableSpec(
    "revision_activity",
    layout(
        (DATE, "week_start"),
        (TEXT, "lgid"),
        (LONG, "records late_records keyless_records"),
        (TIMESTAMP, "last_delivered_at"),
    ),
    ["week_start", "lgid"],
)

# A record is late when it is delivered more than this many days after it was written.
LATE_AFTER_DAYS = 14

_ENRICHED_JOURNAL = "enriched_records"


def start_enrichment_stream(
    warehouse: Warehouse,
    records: DataFrame,
    people: DataFrame,
    teams: DataFrame,
    interval: str | None = None,
) -> list[StreamingQuery]:
    """Deduplicate records, enrich them with player and team names, and append them to a journal."""
    deduped_df = records.select(
        "record_id",
        *STINT_KEY,
        "teamid",
        "revised_at",
        batting_avg().alias("batting_avg")
    ).dropDuplicates(["record_id"])

    def append_batch(batch_id: int, batch_df: DataFrame) -> None:
        enriched_df = batch_df.join(people, "playerid", "left").join(
            teams, TEAM_SEASON_KEY, "left"
        )
        warehouse.journal(_ENRICHED_JOURNAL).write(
            batch_id, enriched_df.select(*ENRICHED_RECORD_SCHEMA.names)
        )

    return [start(warehouse, _ENRICHED_JOURNAL, deduped_df, append_batch, interval)]


def read_enriched_records(warehouse: Warehouse) -> DataFrame:
    """Return all enriched records written so far."""
    return warehouse.journal(_ENRICHED_JOURNAL).read(ENRICHED_RECORD_SCHEMA)


def start_revision_activity_stream(
    warehouse: Warehouse, records: DataFrame, interval: str | None = None
) -> list[StreamingQuery]:
    """Maintain weekly counts of revised, late and null-key records in `revision_activity`."""
    table = warehouse.open_table(REVISION_ACTIVITY_TABLE)
    key_cols = REVISION_ACTIVITY_TABLE.key
    delay_micros = unix_micros("delivered_at") - unix_micros("revised_at")
    weekly_df = (
        records.select("record_id", *STINT_KEY, "lgid", "revised_at", "delivered_at")
        .dropDuplicates(["record_id"])
        .groupBy(utc_week_start("revised_at").alias("week_start"), "lgid")
        .agg(
            count("*").alias("records"),
            count_if(delay_micros > LATE_AFTER_DAYS * MICROS_PER_DAY).alias(
                "late_records"
            ),
            count_if(~all_not_null(STINT_KEY)).alias("keyless_records"),
            F.max("delivered_at").alias("last_delivered_at"),
        )
    )

    def upsert_batch(batch_id: int, batch_df: DataFrame) -> None:
        # Weekly counts only increase, so the row with the highest count is the latest. Unlike an
        # equi-join on the key, this also matches rows with a null league.
        table.rewrite(
            lambda existing_df: get_latest_per_key(
                existing_df.unionByName(batch_df), key_cols, ["records"]
            )
        )

    return [
        start(
            warehouse, REVISION_ACTIVITY_TABLE.name, weekly_df, upsert_batch, interval
        )
    ]


def read_revision_activity(warehouse: Warehouse) -> DataFrame:
    """Return the weekly revision metrics as of the last batch."""
    return warehouse.open_table(REVISION_ACTIVITY_TABLE).scan()


def stream_enriched_stints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all batting records and return them deduplicated, with names and batting average."""
    datasets = Datasets(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    records = replay_as_stream(
        datasets.records.drop(*set(COUNTS) - {"ab", "hits"}), "delivered_at"
    )
    await_all(
        start_enrichment_stream(warehouse, records, datasets.people, datasets.teams)
    )
    return read_enriched_records(warehouse)


def stream_revision_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all batting records and return weekly revision metrics per league."""
    warehouse = Warehouse.temporary(spark)
    records = replay_as_stream(
        Datasets(spark, data_dir).records.drop(*COUNTS), "delivered_at"
    )
    await_all(start_revision_activity_stream(warehouse, records))
    return read_revision_activity(warehouse)
