"""Document fingerprints from closed syncmers (Edgar, 2021), in built-in functions only.

A k-mer, here `k` bytes of UTF-8, is a closed syncmer if the least of its inner `s`-mers, by hash,
is its first or its last. That depends on the k-mer alone, so an edit changes no anchor that it
does not touch, and any `2k - s - 1` bytes hold an anchor.

A fingerprint deals all anchors of a text to slots and keeps the least of each with its position.
Two fingerprints are alike as far as their slots hold the same anchors at about the same shift.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    explode,
    floor,
    get,
    length,
    lit,
    lower,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from batledger.llm.corpus import DOCUMENT_KEY_COLUMNS, document_key, text_or_empty
from batledger.llm.expressions import let

NUM_SLOTS = 64
BAND_BYTES = 256

# Long texts are hashed in stretches of so many k-mers, which bounds the size of a row's arrays.
_CHUNK_BYTES = 4096
_POSITION_BITS = 32


@dataclass(frozen=True)
class SyncmerConfig:
    """The length of an anchor and of its inner substrings, in bytes."""

    k: int = 16
    s: int = 5

    def __post_init__(self) -> None:
        if not 0 < self.s < self.k:
            raise ValueError("Expected 0 < s < k.")


def extract_syncmer_anchors(
    docs: DataFrame, syncmers: SyncmerConfig = SyncmerConfig()
) -> DataFrame:
    """One row per anchor of each input row: `doc_id`, `position` (bytes before it) and `hash`.

    A text too short to be sure of an anchor, also an empty or null one, is its own single anchor
    at position 0. A tie for the least inner substring counts if one of the tied lies at an edge.
    Other columns are ignored, and an empty table gives an empty result. Takes no shuffle.
    """
    return _extract_anchors(docs, ["doc_id"], syncmers)


def fingerprint_documents(
    docs: DataFrame, syncmers: SyncmerConfig = SyncmerConfig()
) -> DataFrame:
    """`doc_id` and the `fingerprint` of its whole text; equal texts have equal fingerprints.

    A null text counts as empty, and a null id is an id like any other. Rows equal in both id and
    text give one row. Other columns are ignored, and an empty table gives an empty result.
    """
    keyed = docs.select(*document_key(), "doc_id", "text")
    return fingerprint_by_key(keyed, [*DOCUMENT_KEY_COLUMNS, "doc_id"], syncmers).drop(
        *DOCUMENT_KEY_COLUMNS
    )


def fingerprint_by_key(
    texts: DataFrame, key: list[str], syncmers: SyncmerConfig = SyncmerConfig()
) -> DataFrame:
    """The `fingerprint` of the `text` that each value of `key` stands for.

    Anchors are reduced where they are found, so at most one row per text is shuffled.
    """
    entry = shiftleft(shiftrightunsigned("hash", 36), _POSITION_BITS) + col("position")
    entries = _extract_anchors(texts, key, syncmers).select(
        *key, pmod("hash", lit(NUM_SLOTS)).alias("slot"), entry.alias("entry")
    )
    least = (
        F.min(when(col("slot") == slot, col("entry"))) for slot in range(NUM_SLOTS)
    )
    return entries.groupBy(*key).agg(array(*least).alias("fingerprint"))


def format_fingerprint(fingerprint: Column) -> Column:
    """A fingerprint as a string: its slots in hexadecimal, joined by colons."""
    return lower(
        array_join(transform(fingerprint, lambda entry: F.hex(entry)), ":", "")
    )


def align_fingerprints(a: Column, b: Column, band: int = BAND_BYTES) -> Column:
    """Match two fingerprints by position; a struct of `shift` and `likeness`.

    `shift` is how many bytes later the shared anchors lie in `b` (their median; null if there are
    none). `likeness` is the share of the slots in use that agree within `band` bytes of that
    shift. It is 1 for equal texts, and estimates the Jaccard similarity of the aligned anchors.
    """

    def shift(own: Column, other: Column) -> Column:
        agree = shiftright(own, _POSITION_BITS) == shiftright(other, _POSITION_BITS)
        return when(agree, other - own)

    def vote(shifts: Column) -> Column:
        median = get(shifts, floor(F.size(shifts) / 2).cast("int"))
        aligned = F.size(F.filter(shifts, lambda own: F.abs(own - median) <= band))
        used = F.size(
            array_compact(zip_with(a, b, lambda own, other: coalesce(own, other)))
        )
        return struct(median.alias("shift"), (aligned / used).alias("likeness"))

    return let(sort_array(array_compact(zip_with(a, b, shift))), vote)


def _extract_anchors(
    texts: DataFrame, key: list[str], syncmers: SyncmerConfig
) -> DataFrame:
    k, s = syncmers.k, syncmers.s
    size = length("bytes")
    is_short = size < 2 * k - s - 1
    last_start = when(is_short, 0).otherwise(size - k)
    stretches = (
        texts.select(*key, text_or_empty().cast("binary").alias("bytes"))
        .select(
            "*",
            explode(sequence(lit(0), last_start, lit(_CHUNK_BYTES))).alias("offset"),
        )
        .select(
            *key,
            "offset",
            is_short.alias("is_short"),
            F.least(last_start - col("offset"), lit(_CHUNK_BYTES - 1)).alias("last"),
            substring("bytes", col("offset") + 1, _CHUNK_BYTES + k - 1).alias(
                "stretch"
            ),
        )
    )
    # Reading a binary column copies it, so it is read once per stretch and not once per position.
    starts = sequence(lit(1), col("last") + (k - s + 1))
    width = when(col("is_short"), 2 * k).otherwise(s)
    inner = let(
        col("stretch"),
        lambda data: transform(starts, lambda at: xxhash64(substring(data, at, width))),
    )
    kmers = stretches.withColumn("inner", inner).select(
        "*", explode(sequence(lit(0), "last")).alias("start")
    )
    inside = [get("inner", col("start") + step) for step in range(k - s + 1)]
    is_closed = F.least(inside[0], inside[-1]) == F.least(*inside)
    # A few of the inner substrings cover the whole k-mer, so their hashes make up its own.
    covering = [*inside[:-1:s], inside[-1]]
    return kmers.filter(col("is_short") | is_closed).select(
        *key,
        (col("offset") + col("start")).alias("position"),
        xxhash64(*covering).alias("hash"),
    )
