"""An exact edit-distance join that compares only strings that share a signature.

Two strings within two edits become equal after deleting at most two characters from each, so a
short string's signatures are its deletion variants. A long string would have too many, so it is
split into three segments: after two edits, at least one is intact and shifted by at most two.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_union,
    col,
    count,
    explode,
    flatten,
    floor,
    greatest,
    least,
    levenshtein,
    lit,
    overlay,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from batledger.operators.tiling import tiled_join
from batledger.sources.scratch import materialize

MAX_EDIT_DISTANCE = 2

# For blocks up to this size, comparing all pairs is cheaper than computing signatures.
SMALL_BLOCK = 64

# Strings longer than this are indexed by their segments.
MAX_SHORT_TEXT_LENGTH = 16


def find_fuzzy_matches(
    rows: DataFrame, id_column: str, text: str, block: list[str]
) -> DataFrame:
    """Find id pairs `first` < `second` in the same block with an edit `distance` of at most two."""
    entries = materialize(
        rows.select(
            col(id_column).alias("id"),
            struct(*block).alias("block"),
            col(text).alias("text"),
        )
    )
    block_sizes = entries.groupBy("block").agg(count("*").alias("block_size"))
    # Deduplicate strings within each block so each distinct pair is compared only once.
    distinct_texts = materialize(
        entries.groupBy("block", "text")
        .agg(count("*").alias("holders"))
        .join(materialize(block_sizes.filter(col("block_size") > 1)), "block")
    )
    left = materialize(_find_similar_text_pairs(distinct_texts)).join(
        entries.toDF("other_id", "block", "other_text"), ["block", "other_text"]
    )
    right = entries.join(distinct_texts, ["block", "text"])
    is_canonical_pair = (col("text") != col("other_text")) | (
        col("id") < col("other_id")
    )
    return (
        tiled_join(left, right, ["block", "text"], "holders")
        .filter(is_canonical_pair)
        .select(
            least("id", "other_id").alias("first"),
            greatest("id", "other_id").alias("second"),
            "distance",
        )
    )


def _find_similar_text_pairs(distinct_texts: DataFrame) -> DataFrame:
    """Find pairs `text` <= `other_text` in the same block that are within `MAX_EDIT_DISTANCE`."""
    text = col("text")
    is_small_block = col("block_size") <= SMALL_BLOCK

    def explode_keys(signatures: Column) -> Column:
        join_keys = when(is_small_block, array(lit(0))).otherwise(signatures)
        return explode(join_keys).alias("signature")

    indexed = distinct_texts.select(
        "block", "text", "holders", explode_keys(_index_signatures(text))
    )
    probes = distinct_texts.select(
        "block", text.alias("other_text"), explode_keys(_probe_signatures(text))
    )
    return (
        indexed.join(probes, ["block", "signature"])
        .filter(text <= col("other_text"))
        .withColumn("distance", levenshtein("text", "other_text", MAX_EDIT_DISTANCE))
        .filter(col("distance") >= 0)
        .drop("signature")
        .distinct()
    )


def _index_signatures(text: Column) -> Column:
    length = F.length(text)
    return when(length <= MAX_SHORT_TEXT_LENGTH, _deletion_signatures(text)).otherwise(
        _segment_signatures(text, length, 0)
    )


def _probe_signatures(text: Column) -> Column:
    """Return every signature under which a string within `MAX_EDIT_DISTANCE` could be indexed."""
    length = F.length(text)
    candidate_lengths = sequence(length - MAX_EDIT_DISTANCE, length + MAX_EDIT_DISTANCE)
    long_lengths = F.filter(candidate_lengths, lambda n: n > MAX_SHORT_TEXT_LENGTH)
    return array_union(
        when(
            length - MAX_EDIT_DISTANCE <= MAX_SHORT_TEXT_LENGTH,
            _deletion_signatures(text),
        ).otherwise(array()),
        flatten(
            transform(
                long_lengths, lambda n: _segment_signatures(text, n, MAX_EDIT_DISTANCE)
            )
        ),
    )


def _deletion_signatures(text: Column) -> Column:
    def generate_deletions(variant: Column) -> Column:
        # Deleting one position past the end is a no-op, which keeps the variant itself.
        positions = sequence(lit(1), F.length(variant) + 1)
        return transform(positions, lambda pos: overlay(variant, lit(""), pos, 1))

    variants = array(text)
    for _ in range(MAX_EDIT_DISTANCE):
        variants = flatten(transform(variants, generate_deletions))
    return array_distinct(transform(variants, lambda variant: xxhash64(variant)))


def _segment_signatures(text: Column, length: Column, max_shift: int) -> Column:
    """Hash the substrings within `max_shift` of each segment offset for a string of `length`."""
    width = floor(length / (MAX_EDIT_DISTANCE + 1)).cast("int")
    shifts = sequence(lit(-max_shift), lit(max_shift))

    def hash_segment(index: Column) -> Column:
        return transform(
            shifts,
            lambda shift: xxhash64(
                length, index, text.substr(index * width + shift + 1, width)
            ),
        )

    return flatten(transform(sequence(lit(0), lit(MAX_EDIT_DISTANCE)), hash_segment))
