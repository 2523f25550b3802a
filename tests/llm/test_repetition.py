"""Tests for repetition metrics and filter rules against a pure-Python reference."""

import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from batledger.llm.blocks import TextBlock
from batledger.llm.repetition import LIMITS, measure_repetition, repetition_report
from tests.llm.texts import (
    count_rows_by,
    make_documents_df,
    assign_ids,
    edge_case_documents,
    generate_text,
)

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
TEXT_FRAGMENTS = st.sampled_from(["a ", "é# ", "a\n", "\n", "b"])


def reference_repetition_metrics(text):
    words = WORD_PATTERN.findall(text)
    lines = text.split("\n")
    word_chars = sum(map(len, words))
    dup_lines = [
        line
        for i, line in enumerate(lines)
        if WORD_PATTERN.search(line) and line in lines[:i]
    ]
    metrics = {
        "n_words": len(words),
        "word_chars": word_chars,
        "n_symbols": sum(char in "#*$%&|<>" for char in text),
        "n_dup_lines": len(dup_lines),
        "dup_line_share": len("".join(WORD_PATTERN.findall(" ".join(dup_lines))))
        / max(word_chars, 1),
    }
    for n in range(2, 11):
        starts_by_ngram = {}
        for i in range(len(words) - n + 1):
            starts_by_ngram.setdefault(tuple(words[i : i + n]), []).append(i)
        repeats = [starts for starts in starts_by_ngram.values() if len(starts) > 1]
        if n == 5:
            metrics["n_repeat_words"] = len(
                {i + j for positions in repeats for i in positions for j in range(n)}
            )
        selected_repeats = repeats if n >= 5 else [max(repeats, key=len, default=[])]
        covered_indices = {
            i + j
            for positions in selected_repeats
            for i in positions[1:]
            for j in range(n)
        }
        name = f"{'dup' if n >= 5 else 'top'}_{n}gram_share"
        metrics[name] = sum(len(words[i]) for i in covered_indices) / max(word_chars, 1)
    return metrics


@settings(deadline=None, max_examples=150)
@given(st.lists(st.lists(TEXT_FRAGMENTS, max_size=40), min_size=1))
def test_batched_metrics_match_per_document_reference(fragment_lists):
    texts = ["".join(fragments) for fragments in fragment_lists]
    actual = measure_repetition(TextBlock.of([text.encode() for text in texts]))
    for i, text in enumerate(texts):
        assert {name: values[i] for name, values in actual.items()} == pytest.approx(
            reference_repetition_metrics(text)
        )


def test_polynomial_hash_collisions_are_not_counted_as_duplicates():
    word = "".join("ab"[i.bit_count() % 2] for i in range(2048))
    colliding_word = word.translate(str.maketrans("ab", "ba"))
    assert (
        measure_repetition(TextBlock.of([f"{word}\n{colliding_word}".encode()]))[
            "n_dup_lines"
        ][0]
        == 0
    )


def test_report_matches_reference_on_corpus_and_edge_cases(spark, corpus):
    rows = corpus[:300] + edge_case_documents()
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    expected = Counter()
    for doc_id, text in rows:
        metrics = reference_repetition_metrics(text or "")
        base_failed = (
            metrics["n_words"] < 10
            or 100 * metrics["n_repeat_words"] > 20 * metrics["n_words"]
        )
        min_limit = 100 / max(metrics["word_chars"], 1)
        passed = not base_failed and all(
            metrics[name] <= max(limit, min_limit) for name, limit in LIMITS.items()
        )
        expected[
            doc_id, *(metrics[name] for name in metric_cols), base_failed, passed
        ] += 1
    report_df = repetition_report(make_documents_df(spark, rows))
    assert (
        count_rows_by(report_df, "doc_id", *metric_cols, "base_failed", "kept")
        == expected
    )


def test_coverage_rejects_short_repeats_that_five_word_windows_miss(spark):
    spam_text = "".join(
        f"{generate_text(seed, 6)}\nsubscribe immediately\n" for seed in range(20)
    )
    header_footer_text = (
        f"Neighbourhood newsletter\n{generate_text(2, 8)}\nNeighbourhood newsletter"
    )
    report_df = repetition_report(
        make_documents_df(
            spark, assign_ids([generate_text(1, 200), spam_text, header_footer_text])
        )
    )
    actual = sorted(count_rows_by(report_df, "doc_id", "base_failed", "kept"))
    assert actual == [(0, False, True), (1, False, False), (2, False, True)]


def test_empty_table(no_documents):
    assert repetition_report(no_documents).collect() == []
