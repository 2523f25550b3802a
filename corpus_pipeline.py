"""Pipeline that transforms raw documents into packed training sequences.

Every stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the corpus directory. Its output is
written as Parquet to the shared checkpoint directory and read back as the next stage's `docs`.
All stages but the last preserve their input columns, regardless of name, and an empty input
produces an empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from batledger.llm import near_duplicates, packing, passages, pii, quality
from batledger.llm.corpus import in_fold, read_documents, read_labels, materialize
from batledger.llm.queries import PIECE_COLUMNS, QUALITY_FOLD


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows rejected by a quality classifier trained on the corpus's labelled documents.

    Each row is scored only on its full text, treating null as empty. If the model learns no
    weights, for example because there are no labels, all rows are kept.
    """
    train_labels_df = read_labels(spark, sf_dir).filter(~in_fold(*QUALITY_FOLD))
    model = quality.fit_quality_model(read_documents(spark, sf_dir), train_labels_df)
    return quality.keep_good_documents(docs, model) if model.weights else docs


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ID (nulls last) in each near-duplicate cluster.

    Exact duplicates collapse to one row. Null texts and texts with no words are never matched.
    """
    return near_duplicates.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every duplicated passage of 200 bytes or more, and drop rows left with no text.

    Null, empty and short texts are unchanged. Duplicate rows count as separate occurrences.
    """
    return passages.remove_repeated_passages(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders such as `[EMAIL]`, preserving all rows and null texts."""
    return pii.redact_pii(docs, pii.fit_span_model(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its `ids` and position in a 2,048-token sequence.

    Every input row is a document, including duplicates. Null or empty text yields only EOS.
    """
    packed_df = packing.pack_pieces(packing.tokenize_and_chunk(docs))
    return packed_df.withColumn("ids_crc32", crc32("ids")).select(*PIECE_COLUMNS, "ids")


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `STAGES` on the documents in `sf_dir`, keeping at most two stage outputs at a time."""
    docs = read_documents(spark, sf_dir)
    checkpoint = None
    for _, stage in STAGES:
        previous_checkpoint = checkpoint
        checkpoint = materialize(stage(spark, docs, sf_dir))
        docs = checkpoint.rows
        if previous_checkpoint:
            previous_checkpoint.discard()
    return docs
