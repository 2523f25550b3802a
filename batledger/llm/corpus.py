"""Helpers for reading documents and labels, building document keys and materializing results."""

from collections.abc import Callable
from contextvars import copy_context

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    crc32,
    length,
    lit,
    when,
    xxhash64,
)

from batledger.sources.scratch import Snapshot, scratch_scope, snapshot

# Composite key of two non-null longs that identifies a document even with null or duplicate IDs.
DOCUMENT_KEY_COLUMNS = ["key_id", "key_hash"]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table in `data_dir`: `doc_id`, `text`, `lang`, `source`, `n_chars`."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `labels` table in `data_dir`: `doc_id` and the 0/1 labels `quality` and `toxic`."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def document_key() -> list[Column]:
    """Build the `DOCUMENT_KEY_COLUMNS` expressions. Rows with the same ID and text share a key."""
    text = text_or_empty()
    fallback_id = xxhash64(lit("no id"), text)
    return [
        coalesce("doc_id", fallback_id).alias(DOCUMENT_KEY_COLUMNS[0]),
        xxhash64(text).alias(DOCUMENT_KEY_COLUMNS[1]),
    ]


def with_text(docs_df: DataFrame, text: Column) -> DataFrame:
    """Replace the `text` column, preserving nulls and updating `n_chars` if present."""
    updated_df = docs_df.withColumn("text", when(col("text").isNotNull(), text))
    if "n_chars" not in docs_df.columns:
        return updated_df
    return updated_df.withColumn(
        "n_chars", length("text").cast(docs_df.schema["n_chars"].dataType)
    )


def in_fold(fold: int, num_folds: int) -> Column:
    """Check if the CRC-32 of `doc_id` as a string, modulo `num_folds`, is `fold`; false if null."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def sample_labelled_documents(
    docs_df: DataFrame, labels_df: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return `text` and `label` for up to `max_rows` labelled documents, sampled by ID hash.

    Null labels are skipped. Identical texts are deduplicated and conflicting labels are averaged.
    """
    sampled_labels_df = (
        labels_df.filter(col(label_col).isNotNull())
        .join(docs_df.select("doc_id"), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(avg(label_col).alias("label"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    return (
        docs_df.select("doc_id", text_or_empty().alias("text"))
        .join(broadcast(sampled_labels_df), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
        .groupBy("text")
        .agg(avg("label").alias("label"))
    )


def materialize(rows: DataFrame, **aggregates: Column) -> Snapshot:
    """Take a `snapshot` and eagerly delete its shuffle files, which can be as big as the corpus."""
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return snapshot(rows, **aggregates)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def materialize_with_cleanup(build_fn: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of `build_fn` and delete the intermediate tables it wrote."""
    outer_context = copy_context()
    with scratch_scope():
        return outer_context.run(materialize, build_fn()).rows
