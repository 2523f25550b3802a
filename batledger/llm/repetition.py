"""Repetition quality filters based on the fraction of a text in duplicate n-grams and lines."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, lit, try_divide

from batledger.llm.blocks import (
    HASH_BASE,
    Spans,
    TextBlock,
    byte_class,
    mix64,
    counts_to_offsets,
    per_text,
)
from batledger.llm.corpus import text_or_empty

# Maximum fraction of a text's characters allowed for each repetition metric (Rae et al., 2021).
LIMITS = {
    "dup_line_share": 0.20,
    "top_2gram_share": 0.20,
    "top_3gram_share": 0.18,
    "top_4gram_share": 0.16,
    "dup_5gram_share": 0.15,
    "dup_6gram_share": 0.14,
    "dup_7gram_share": 0.13,
    "dup_8gram_share": 0.12,
    "dup_9gram_share": 0.11,
    "dup_10gram_share": 0.10,
}

SYMBOLS = byte_class(b"#*$%&|<>")

_COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_PHRASE, _LONGEST = 5, 10
_NOT_NEWLINE = ~byte_class(b"\n")


def repetition_report(
    docs: DataFrame,
    limits: Mapping[str, float] = LIMITS,
    min_words: int = 10,
    max_repeat_percent: int = 20,
    exempt_chars: int = 100,
) -> DataFrame:
    """Compute repetition metrics and filter flags per document, in one scan without a shuffle.

    Words are split on ASCII whitespace. Returns one row per input row with:

    - `doc_id`, `n_words`, `word_chars` (code points in words) and `n_symbols` (of `#*$%&|<>`);
    - `n_dup_lines`: non-blank lines that duplicate an earlier line;
    - `n_repeat_words`: words in 5-grams that occur at least twice in the text;
    - the shares named in `LIMITS`: the fraction of word characters in a previously seen line or
      n-gram. Short n-grams often repeat in prose, so only the most frequent counts for n <= 4;
    - `base_failed`: fewer than `min_words` words, or `n_repeat_words` over `max_repeat_percent`;
    - `kept`: not `base_failed`, and no share above its limit. A share of up to `exempt_chars`
      characters always passes, so that a heading repeated as a footer does not fail a short text.

    Null or empty text gets all-zero metrics and fails. Null ids and duplicate rows are processed
    normally, extra columns are ignored, and empty input returns an empty result.
    """
    fields = dict.fromkeys(_COUNT_COLUMNS, pa.int64()) | dict.fromkeys(
        LIMITS, pa.float64()
    )
    metrics_df = docs.select(
        "doc_id", per_text(measure_repetition, fields, text_or_empty()).alias("m")
    )
    n_words = col("n_words")
    base_failed = (n_words < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * n_words
    )
    exempt_share = try_divide(lit(exempt_chars), "word_chars")
    limit_checks = (
        col(name) <= greatest(lit(limit), exempt_share)
        for name, limit in limits.items()
    )
    passes_filters = reduce(and_, limit_checks, ~base_failed)
    return metrics_df.select("doc_id", "m.*").select(
        "doc_id",
        *_COUNT_COLUMNS,
        base_failed.alias("base_failed"),
        passes_filters.alias("kept"),
        *LIMITS,
    )


def measure_repetition(block: TextBlock) -> dict[str, np.ndarray]:
    """Compute the `repetition_report` counts and shares for each text in a block."""
    words = block.words()
    word_lengths = block.code_points(words)
    metrics = {
        "n_words": words.per_text,
        "word_chars": words.total(word_lengths),
        "n_symbols": block.count(SYMBOLS),
    }

    def build_coverage_mask(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        deltas = np.zeros(len(word_lengths) + 1, np.int32)
        deltas[starts] += 1
        deltas[ends] -= 1
        return np.cumsum(deltas[:-1]) > 0

    def compute_share(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return words.total(
            word_lengths * build_coverage_mask(starts, ends)
        ) / np.maximum(metrics["word_chars"], 1)

    starts, ends = _find_duplicate_lines(block, words)
    metrics["n_dup_lines"] = np.bincount(words.text[starts], minlength=len(block))
    metrics["dup_line_share"] = compute_share(starts, ends)
    for n, ngrams in _find_repeated_ngrams(words, block.hashes(words)):
        is_duplicate = ngrams.places != ngrams.first
        if n < _PHRASE:
            is_duplicate &= _is_top_ngram(ngrams, words)
        starts = ngrams.places[is_duplicate]
        metrics[f"{'top' if n < _PHRASE else 'dup'}_{n}gram_share"] = compute_share(
            starts, starts + n
        )
        if n == _PHRASE:
            metrics["n_repeat_words"] = words.total(
                build_coverage_mask(ngrams.places, ngrams.places + n)
            )
    return metrics


@dataclass(frozen=True)
class _Repeats:
    """The places whose key occurs more than once, with that key's first place and its count."""

    places: np.ndarray
    keys: np.ndarray
    first: np.ndarray
    count: np.ndarray


def _find_repeats(positions: np.ndarray, keys: np.ndarray) -> _Repeats:
    _, first_idx, key_ids, counts = np.unique(
        keys, return_index=True, return_inverse=True, return_counts=True
    )
    is_repeated = counts[key_ids] > 1
    key_ids = key_ids[is_repeated]
    return _Repeats(
        positions[is_repeated],
        keys[is_repeated],
        positions[first_idx[key_ids]],
        counts[key_ids],
    )


def _salt_hashes_by_text(hashes: np.ndarray, spans: Spans) -> np.ndarray:
    return mix64(hashes + spans.text.astype(np.uint64))


def _find_repeated_ngrams(
    words: Spans, hashes: np.ndarray
) -> Iterator[tuple[int, _Repeats]]:
    """Yield repeated n-grams for each n using a rolling hash, pruning unique prefixes."""
    text_end = counts_to_offsets(words.per_text)[words.text + 1]
    positions = np.arange(len(hashes))
    keys = _salt_hashes_by_text(hashes, words)
    for n in range(2, _LONGEST + 1):
        in_bounds = positions + n <= text_end[positions]
        ngrams = _find_repeats(
            positions[in_bounds],
            keys[in_bounds] * HASH_BASE + hashes[positions[in_bounds] + n - 1],
        )
        yield n, ngrams
        positions, keys = ngrams.places, ngrams.keys


def _is_top_ngram(ngrams: _Repeats, words: Spans) -> np.ndarray:
    """Flag occurrences of each text's most frequent n-gram, breaking ties by earliest position."""
    priority = (ngrams.count << 32) - ngrams.first
    text_idx = words.text[ngrams.places]
    max_priority = np.zeros(len(words.per_text), np.int64)
    np.maximum.at(max_priority, text_idx, priority)
    return priority == max_priority[text_idx]


def _find_duplicate_lines(
    block: TextBlock, words: Spans
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word ranges of non-blank lines that duplicate an earlier line in the same text."""
    lines = block.runs(_NOT_NEWLINE)
    starts, ends = (
        np.searchsorted(words.starts, offsets) for offsets in (lines.starts, lines.ends)
    )
    non_blank_idx = np.flatnonzero(ends > starts)
    repeats = _find_repeats(
        non_blank_idx, _salt_hashes_by_text(block.hashes(lines), lines)[non_blank_idx]
    )
    duplicate_idx = repeats.places[repeats.places != repeats.first]
    return starts[duplicate_idx], ends[duplicate_idx]
