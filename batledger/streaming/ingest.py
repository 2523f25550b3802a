"""Streaming ingestion of batting CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from batledger.functions.rates import RATE_NAMES, row_rates
from batledger.schemas import BATTING_SCHEMA, INT, LONG, SEASON_KEY, TEXT, layout
from batledger.sources.csv_records import (
    BATTING_CSV,
    accepted,
    parse_lines,
    rejected_lines,
)
from batledger.sources.datasets import Datasets
from batledger.sources.warehouse import Warehouse
from batledger.streaming.runtime import (
    await_all,
    track_latest_per_key,
    replay_as_stream,
    start,
)

_CHANGES_JOURNAL = "streamed_seasons"
_LINE_COUNT_SCHEMA = layout((TEXT, "playerid"), (INT, "yearid"), (LONG, "lines_seen"))


def start_batting_ingest_stream(
    warehouse: Warehouse, lines: DataFrame, interval: str | None = None
) -> list[StreamingQuery]:
    """Upsert seasons and their rates into the season table from a stream of CSV lines.

    The state store holds the latest line per season, so an out-of-order file cannot overwrite
    newer data. Rejected lines are quarantined.
    """
    parsed_df = parse_lines(lines, BATTING_CSV)
    latest_df = track_latest_per_key(
        accepted(parsed_df),
        SEASON_KEY,
        BATTING_CSV.precedence,
        count("*").alias("lines_seen"),
    ).select(*BATTING_SCHEMA.names, "lines_seen")

    def upsert_batch(batch_id: int, batch_df: DataFrame) -> None:
        changes_df = warehouse.journal(_CHANGES_JOURNAL).write(batch_id, batch_df)
        with_rates_df = changes_df.select(*BATTING_SCHEMA.names).withColumns(
            row_rates()
        )
        warehouse.seasons.amend(with_rates_df)

    rejected_df = rejected_lines(lines, BATTING_CSV)
    quarantine = warehouse.quarantine("streamed_batting_lines")
    return [
        start(warehouse, "batting_load", latest_df, upsert_batch, interval),
        start(warehouse, "batting_rejects", rejected_df, quarantine.write, interval),
    ]


def read_streamed_seasons(warehouse: Warehouse) -> DataFrame:
    """Return the seasons written by the stream, each with its count of accepted input lines."""
    line_counts_df = warehouse.journal(_CHANGES_JOURNAL).read(_LINE_COUNT_SCHEMA)
    return (
        line_counts_df.groupBy(*SEASON_KEY)
        .agg(F.max("lines_seen").alias("lines_seen"))
        .join(warehouse.seasons.scan(), SEASON_KEY)
        .select(*SEASON_KEY, "lines_seen", "stint", "teamid", "ab", "hits", *RATE_NAMES)
    )


def stream_batting_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all batting lines into an empty season table and return the seasons with rates."""
    warehouse = Warehouse.temporary(spark)
    lines = replay_as_stream(Datasets(spark, data_dir).batting_lines, "delivered_at")
    await_all(start_batting_ingest_stream(warehouse, lines))
    return read_streamed_seasons(warehouse)
