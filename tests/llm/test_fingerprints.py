"""Tests for syncmer anchor extraction, fingerprinting and alignment of edited documents."""

from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import col

from batledger.llm.fingerprints import (
    NUM_SLOTS,
    SyncmerConfig,
    align_fingerprints,
    fingerprint_documents,
    format_fingerprint,
    extract_syncmer_anchors,
)
from tests.llm.texts import (
    count_rows_by,
    make_documents_df,
    assign_ids,
    edge_case_documents,
    generate_text,
)
from tests.support import get_physical_plan


def spark_xxhash64(*values):
    """Reproduce Spark's xxhash64 for bytes and longs, where each value's hash seeds the next."""
    seed = 42
    for value in values:
        data = (
            value
            if isinstance(value, bytes)
            else value.to_bytes(8, "little", signed=True)
        )
        seed = xxhash.xxh64_intdigest(data, seed)
    return int.from_bytes(seed.to_bytes(8), signed=True)


def reference_fingerprints(text, k=16, s=5):
    data = (text or "").encode()
    smer_offsets = [*range(0, k - s, s), k - s]
    if len(data) < 2 * k - s - 1:
        return [
            (
                0,
                spark_xxhash64(
                    *(spark_xxhash64(data[offset:]) for offset in smer_offsets)
                ),
            )
        ]
    smer_hashes = [spark_xxhash64(data[i : i + s]) for i in range(len(data) - s + 1)]
    return [
        (i, spark_xxhash64(*(smer_hashes[i + offset] for offset in smer_offsets)))
        for i in range(len(data) - k + 1)
        if min(smer_hashes[i : i + k - s + 1])
        in (smer_hashes[i], smer_hashes[i + k - s])
    ]


@pytest.mark.parametrize("k, s", [(16, 5), (4, 3)])
def test_anchors_match_reference_closed_syncmers(spark, k, s):
    rows = edge_case_documents() + assign_ids(
        generate_text(size, 9)[:size] for size in range(40)
    )
    expected = [(doc_id, reference_fingerprints(text, k, s)) for doc_id, text in rows]
    anchors_df = extract_syncmer_anchors(
        make_documents_df(spark, rows), SyncmerConfig(k, s)
    )
    assert count_rows_by(anchors_df, "*") == Counter(
        (i, *anchor) for i, anchors in expected for anchor in anchors
    )
    for _, anchors in expected:
        assert np.diff([position for position, _ in anchors], prepend=-1).max() <= k - s


def test_fingerprint_keeps_minimum_anchor_per_slot(spark):
    expected = Counter()
    for doc_id, text in set(edge_case_documents()):
        slots = [[] for _ in range(NUM_SLOTS)]
        for position, anchor_hash in reference_fingerprints(text):
            slots[anchor_hash % NUM_SLOTS].append(
                (anchor_hash % 2**64 >> 36 << 32) + position
            )
        expected[
            doc_id, ":".join(f"{min(slot):x}" if slot else "" for slot in slots)
        ] += 1
    fingerprints_df = fingerprint_documents(
        make_documents_df(spark, edge_case_documents())
    )
    assert (
        count_rows_by(fingerprints_df, "doc_id", format_fingerprint(col("fingerprint")))
        == expected
    )
    assert "Python" not in get_physical_plan(fingerprints_df)


def test_alignment_finds_dominant_shift_and_ignores_other_matches(spark):
    first = generate_text(1, 700)
    second = generate_text(2, 300)
    text = f"{first} {second}"
    texts = [text, text, "x" * 40 + text, f"{second} {first}", generate_text(3, 1000)]
    fingerprints = dict(
        fingerprint_documents(make_documents_df(spark, assign_ids(texts))).collect()
    )
    pairs = [(i, fingerprints[0], other) for i, other in fingerprints.items()]
    pairs_df = spark.createDataFrame(pairs, "i int, a array<long>, b array<long>")
    alignments = dict(
        pairs_df.select("i", align_fingerprints(col("a"), col("b"))).collect()
    )
    assert tuple(alignments[1]) == (0, 1.0)
    assert alignments[2].shift == 40 and alignments[2].likeness > 0.9
    assert (
        alignments[3].shift == len(second.encode()) + 1
        and 0.5 < alignments[3].likeness < 0.85
    )
    assert tuple(alignments[4]) == (None, 0.0)


def test_empty_table(no_documents):
    assert fingerprint_documents(no_documents).collect() == []
