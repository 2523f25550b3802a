"""Corpus reports. Each takes a SparkSession and a directory containing `documents` and `labels`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat,
    concat_ws,
    crc32,
    greatest,
    length,
    sha2,
    size,
    sort_array,
    transform,
)

from batledger.llm import (
    licenses,
    near_duplicates,
    packing,
    passages,
    pii,
    quality,
    repetition,
    sentence_pieces,
    toxicity,
)
from batledger.llm.corpus import in_fold, read_documents, read_labels

# Each classifier's holdout fold, as (fold index, number of folds).
QUALITY_FOLD = 2, 4
TOXICITY_FOLD = 0, 5

PIECE_COLUMNS = [
    "doc_id",
    "start",
    "length",
    "ids_crc32",
    "doc_tokens",
    "sequence_id",
    "offset",
]


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII span count per base kind, a hash of those spans, and all spans."""
    docs = read_documents(spark, data_dir)

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return pii.detect_pii(docs, pii.fit_span_model(docs)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pii.BASE_KINDS
        ),
        sha2(_format_spans(filter_spans(*pii.BASE_KINDS), "kind"), 256).alias(
            "base_sha256"
        ),
        _format_spans(col("spans"), "kind").alias("spans"),
    )


def piece_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SentencePiece ids, token count, and whether its text round-trips."""
    docs = read_documents(spark, data_dir)
    model = sentence_pieces.load_piece_model()
    return sentence_pieces.encode_documents(docs, model).select(
        "doc_id", size("ids").cast("long").alias("n_tokens"), "ids", "round_trip"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document chunk's token id checksum and position in a 2,048-token sequence."""
    chunks_df = packing.tokenize_and_chunk(read_documents(spark, data_dir))
    checksummed_df = chunks_df.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return packing.pack_pieces(checksummed_df).select(*PIECE_COLUMNS)


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality score and whether its label was held out of training."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(*QUALITY_FOLD)
    model = quality.fit_quality_model(
        docs, read_labels(spark, data_dir).filter(~held_out)
    )
    return quality.score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def toxicity_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's toxicity score and whether its label was held out of training."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(*TOXICITY_FOLD)
    model = toxicity.fit_toxicity_model(
        docs, read_labels(spark, data_dir).filter(~held_out)
    )
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        "predicted",
        "n_windows",
        "worst_word",
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's exact license phrase matches, all labels, and top similarity score."""

    def format_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    n_base = size("places").cast("long")
    return licenses.scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        n_base.alias("n_base"),
        array_min("places.word").alias("first_word"),
        array_max("places.word").alias("last_word"),
        format_labels(col("places.label")).alias("base_labels"),
        format_labels(concat("places.label", "notices.label")).alias("labels"),
        greatest((n_base > 0).cast("double"), array_max("notices.likeness")).alias(
            "score"
        ),
        _format_spans(col("notices"), "label").alias("spans"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes covered by repeated 200-byte substrings and hash the rest."""
    return passages.find_repeated_spans(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate group and whether deduplication retains it."""
    return near_duplicates.find_near_duplicate_groups(read_documents(spark, data_dir))


def repetition_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's repetition metrics and whether it passes the repetition filters."""
    return repetition.repetition_report(read_documents(spark, data_dir))


def _format_spans(spans: Column, label_field: str) -> Column:
    """Format spans as comma-separated `label:start:end` entries."""
    return array_join(
        transform(
            spans,
            lambda span: concat_ws(":", span[label_field], span["start"], span["end"]),
        ),
        ",",
    )
