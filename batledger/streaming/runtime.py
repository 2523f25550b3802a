"""Shared streaming utilities: file sources, query lifecycle and keyed state."""

import math
import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, max_by, struct, unix_micros, width_bucket
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from batledger.operators.shaping import create_empty_df
from batledger.sources.scratch import create_scratch_folder, scratch_scope
from batledger.sources.warehouse import Warehouse

# State is never evicted without a watermark, so store it on disk rather than on the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_QUERY_START_LOCK = threading.Lock()


def read_parquet_stream(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read existing and newly arriving Parquet files in a directory as a stream."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def replay_as_stream(
    df: DataFrame, arrival_col: str, num_batches: int = 3
) -> DataFrame:
    """Replay a static DataFrame as about `num_batches` micro-batches, split by `arrival_col`."""
    spark = df.sparkSession
    arrival_micros = unix_micros(arrival_col)
    lower_bound, upper_bound = df.agg(
        F.min(arrival_micros), F.max(arrival_micros) + 1
    ).first()
    bucket = width_bucket(
        arrival_micros, lit(lower_bound or 0), lit(upper_bound or 1), num_batches
    )
    source_dir = create_scratch_folder(spark, "inbox")
    df.withColumn("period", bucket).write.parquet(
        source_dir.path, "append", partitionBy="period"
    )
    num_files = len(source_dir.read_parquet(df.schema).inputFiles())
    return read_parquet_stream(
        spark, source_dir.path, df.schema, math.ceil(num_files / num_batches)
    )


def start(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    write_batch: Callable[[int, DataFrame], object],
    interval: str | None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch's ID and new or updated rows to `write_batch`.

    After a failure the last batch is retried with the same ID, so `write_batch` must be
    idempotent; it should read its rows exactly once. Without an `interval` such as "1 minute",
    the query processes all available data and stops.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # A stateful query's session disables adaptive query execution, including skew join
        # handling. The union rebinds the batch to the warehouse's session.
        rebound_df = create_empty_df(warehouse.spark, batch_df.schema).union(batch_df)
        with scratch_scope():
            write_batch(batch_id, rebound_df)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", (warehouse.state / "streams" / name).path)
        .trigger(**trigger)
    )
    with _QUERY_START_LOCK, _use_default_settings(
        stream_df.sparkSession, STATE_SETTINGS
    ):
        return writer.start()


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()


def track_latest_per_key(
    df: DataFrame, key: list[str], order_cols: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Streaming version of `operators.keys.get_latest_per_key`, keeping one state row per key."""
    value_struct = struct(*(name for name in df.columns if name not in key))
    latest_values = max_by(value_struct, struct(*order_cols)).alias("_winner")
    return (
        df.groupBy(*key)
        .agg(latest_values, *aggregates)
        .select("*", "_winner.*")
        .drop("_winner")
    )


@contextmanager
def _use_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the Spark settings that the user has not already configured."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
