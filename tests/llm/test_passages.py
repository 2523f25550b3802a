"""Tests for repeated passage detection and suffix sorting against brute-force references."""

import hashlib
import random
import re
from bisect import bisect_left
from collections import Counter

import numpy as np
import pytest

from batledger.llm.passages import remove_repeated_passages, find_repeated_spans
from batledger.llm.queries import repeated_passages
from batledger.llm.suffix_sort import rank_suffixes
from tests.llm.texts import (
    assert_passes_columns_through,
    count_rows_by,
    make_documents_df,
    assign_ids,
    edge_case_documents,
    generate_text,
)


def reference_spans(rows, length):
    """Yield each row's ID, byte length, repeated spans and the bytes outside those spans."""
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    window_counts = Counter(
        data[i : i + length]
        for _, data in encoded_docs
        for i in range(len(data) - length + 1)
    )
    for doc_id, data in encoded_docs:
        mask = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if window_counts[data[i : i + length]] > 1:
                mask[i : i + length] = b"x" * length
        spans = tuple(run.span() for run in re.finditer(b"x+", mask))
        yield doc_id, len(data), spans, bytes(
            byte for byte, is_repeated in zip(data, mask) if not is_repeated
        )


def assert_spans_match(spark, rows, length, **options):
    result_rows = find_repeated_spans(
        make_documents_df(spark, rows), length, **options
    ).collect()
    actual = (
        (r.doc_id, r.n_bytes, tuple(map(tuple, r.spans)), bytes(r.kept))
        for r in result_rows
    )
    assert Counter(actual) == Counter(reference_spans(rows, length))


@pytest.mark.parametrize("depth", [1, 8, 13, 17, 40, 200])
def test_deep_shallow_suffix_sort_matches_builtin_sorted(depth):
    rng = random.Random(depth)
    blocks = [
        bytes(rng.choices(b"\x00\x01ab\xff", k=rng.randint(1, 60))) for _ in range(5)
    ]
    data = b"".join(rng.choices(blocks, k=150)) + b"a" * 500 + rng.randbytes(500)
    starts = np.arange(len(data) - depth + 1)
    suffixes = [data[start : start + depth] for start in starts]
    sorted_suffixes = sorted(suffixes)
    ranks = rank_suffixes(np.frombuffer(data, np.uint8), starts, depth)
    assert ranks.tolist() == [
        bisect_left(sorted_suffixes, suffix) for suffix in suffixes
    ]


def test_spans_match_reference_on_boundaries_and_edge_cases(spark):
    exact_text, short_text, split_text = (
        generate_text(n, 90).encode("ascii", "ignore").decode() for n in (1, 2, 3)
    )
    texts = [
        f"<{exact_text[:200]}>",
        f"[{exact_text[:200]}]",
        f"<{short_text[:199]}>",
        f"[{short_text[:199]}]",
        split_text[:150],
        split_text[150:300],
        split_text[:300],
        "z" * 200,
        "y" * 201,
        generate_text(4, 30) + "pq" * 101 + generate_text(5, 30),
        f"{generate_text(7, 50)} and again {generate_text(7, 50)}",
        f"é{generate_text(8, 50)}é",
        f"ĩ{generate_text(8, 50)}è",
    ]
    assert_spans_match(spark, assign_ids(texts) + edge_case_documents(), 200)


@pytest.mark.parametrize("length, bucket_segments", [(30, 2), (9, 1000)])
def test_spans_match_reference_with_skewed_buckets_and_custom_lengths(
    spark, length, bucket_segments
):
    rng = random.Random(length)
    phrases = [generate_text(seed, rng.randint(1, 9)) for seed in range(12)]
    texts = [
        " ".join(rng.choices(phrases, k=3)) + generate_text(100 + i, 5)
        for i in range(150)
    ]
    assert_spans_match(
        spark, assign_ids(texts), length, bucket_segments=bucket_segments
    )


def test_report_matches_reference_on_corpus(spark, corpus, corpus_dir):
    expected = Counter(
        (
            doc_id,
            size,
            size - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, size, spans, remaining in reference_spans(corpus, 200)
    )
    assert count_rows_by(repeated_passages(spark, corpus_dir), "*") == expected


def test_removal_respects_utf8_boundaries_and_drops_emptied_documents(spark):
    passage = generate_text(1, 50)
    rows = [
        (0, f"one é{passage}é!"),
        (1, f"two ĩ{passage}è?"),
        (2, passage),
        (3, None),
        (None, ""),
    ]
    docs_df = make_documents_df(spark, rows)
    cleaned_df = remove_repeated_passages(docs_df)
    assert count_rows_by(cleaned_df, "doc_id", "text", "n_chars") == Counter(
        [(0, "one !", 5), (1, "two ?", 5), (3, None, None), (None, "", 0)]
    )
    assert_passes_columns_through(cleaned_df, docs_df)


def test_empty_table(no_documents):
    assert find_repeated_spans(no_documents).collect() == []
