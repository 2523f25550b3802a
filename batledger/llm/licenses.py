"""Fuzzy matching of short license notices in document text.

A notice that allows k edits is split into k + 1 seeds, at least one of which must match exactly.
An Aho-Corasick automaton finds all seeds in a single pass over the text, so the `regex` library's
fuzzy matching only has to verify a few candidate positions.
"""

import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, cached_property, lru_cache
from itertools import accumulate, pairwise

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from batledger.llm.blocks import TextBlock, per_text
from batledger.llm.corpus import text_or_empty

_WORD_PATTERN = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")
_NORMALIZATION_TABLE = bytes(
    byte if _WORD_PATTERN.match(chr(byte)) else ord(" ") for byte in range(256)
).lower()


def _normalize_text(raw_text: bytes) -> str:
    """Lowercase ASCII letters and join the words of the text with single spaces."""
    return b" ".join(raw_text.translate(_NORMALIZATION_TABLE).split()).decode(
        errors="replace"
    )


@dataclass(frozen=True)
class LicenseNotice:
    """A license notice to search for. The distinguishing words in `intact` must match exactly."""

    label: str
    wording: str
    max_edits: int
    intact: str = ""

    def __post_init__(self) -> None:
        if not 0 <= self.max_edits < len(self.plain):
            raise ValueError(f"{self.wording!r} cannot have {self.max_edits} edits.")

    @cached_property
    def plain(self) -> str:
        """The normalized wording used for matching: lowercase words separated by spaces."""
        return _normalize_text(self.wording.encode())


# Phrases matched exactly, as consecutive whole words anywhere in the normalized text.
BASE_PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# Standard short notices for common licenses.
NOTICES = (
    LicenseNotice("mit", "the MIT License", 1, "mit"),
    LicenseNotice("mit", "Permission is hereby granted, free of charge", 3),
    LicenseNotice("mit", "SPDX-License-Identifier: MIT", 2, "mit"),
    LicenseNotice("apache", "the Apache License", 2),
    LicenseNotice("apache", "Apache License, Version 2.0", 3),
    LicenseNotice("apache", "SPDX-License-Identifier: Apache", 2),
    LicenseNotice("gpl", "GNU General Public License", 3),
    LicenseNotice("gpl", "SPDX-License-Identifier: GPL", 2, "gpl"),
    LicenseNotice("lgpl", "GNU Lesser General Public License", 3),
    LicenseNotice("agpl", "GNU Affero General Public License", 3),
    LicenseNotice("mpl", "Mozilla Public License", 2),
    LicenseNotice("epl", "Eclipse Public License", 2),
    LicenseNotice("bsd", "the BSD License", 1, "bsd"),
    LicenseNotice("bsd", "Redistribution and use in source and binary forms", 3),
    LicenseNotice("cc-by", "Licensed under CC BY", 2, "cc by"),
    LicenseNotice("cc-by", "Creative Commons Attribution", 3),
    LicenseNotice("cc-by-nc", "Licensed under CC BY-NC", 2, "nc"),
    LicenseNotice("cc-by-nc", "Creative Commons Attribution-NonCommercial", 3),
    LicenseNotice("cc-by-nd", "Licensed under CC BY-ND", 2, "nd"),
    LicenseNotice("cc-by-sa", "Licensed under CC BY-SA", 2, "sa"),
    LicenseNotice("cc-by-sa", "Creative Commons Attribution-ShareAlike", 3),
    LicenseNotice("public-domain", "released into the public domain", 3),
    LicenseNotice("all-rights-reserved", "All rights reserved", 2),
)

_MATCH_TYPE = pa.struct(
    {
        "label": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "edits": pa.int32(),
        "likeness": pa.float64(),
    }
)
_RESULT_FIELDS = {
    "n_words": pa.int64(),
    "places": pa.list_(pa.struct({"word": pa.int64(), "label": pa.string()})),
    "notices": pa.list_(_MATCH_TYPE),
}


def scan_licenses(
    docs_df: DataFrame, notices: Sequence[LicenseNotice] = NOTICES
) -> DataFrame:
    """Detect license notices in each document's full text, in a single scan without a shuffle.

    Words are runs of ASCII letters, digits and non-ASCII characters; matching ignores ASCII case
    and differences in word separators. Each input row produces `doc_id`, `n_words` and:

    - `places`: the zero-based `word` index and `label` of every exact match of `BASE_PHRASES`;
    - `notices`: the `label`, `start`, `end` (code point offsets, end exclusive), `edits` and
      `likeness` (similarity score) of every matched notice. Overlaps are resolved in favor of
      longer notices with fewer edits.

    Null or empty text produces a word count of zero and two empty lists. Rows with null IDs and
    duplicate rows are preserved, other columns are ignored, and empty input returns no rows.
    """
    scan_col = per_text(NoticeFinder(notices).scan, _RESULT_FIELDS, text_or_empty())
    return docs_df.select("doc_id", scan_col.alias("scan")).select("doc_id", "scan.*")


class NoticeFinder:
    """Fuzzy matcher for license notices, backed by an Aho-Corasick index of their seeds."""

    def __init__(self, notices: Sequence[LicenseNotice]) -> None:
        self._notices = [(notice, notice.plain) for notice in notices]
        postings_by_seed = defaultdict(list)
        for notice_idx, (notice, pattern) in enumerate(self._notices):
            num_seeds = notice.max_edits + 1
            for start, end in pairwise(
                len(pattern) * i // num_seeds for i in range(num_seeds + 1)
            ):
                postings_by_seed[pattern[start:end]].append((notice_idx, end - 1))
        self._seeds = ahocorasick.Automaton()
        for seed, postings in postings_by_seed.items():
            self._seeds.add_word(seed, postings)
        self._seeds.make_automaton()

    def scan(self, block: TextBlock) -> dict[str, list]:
        """Compute the `scan_licenses` result columns for each text in the block."""
        columns = {name: [] for name in _RESULT_FIELDS}
        for raw_text in block.texts():
            normalized_text = _normalize_text(raw_text)
            columns["n_words"].append(
                normalized_text.count(" ") + 1 if normalized_text else 0
            )
            columns["places"].append(sorted(_find_base_phrases(normalized_text)))
            columns["notices"].append(self._spans(raw_text, normalized_text))
        return columns

    def matches(
        self, normalized_text: str
    ) -> Iterator[tuple[LicenseNotice, int, int, int]]:
        """Yield (notice, start, end, edit distance) for each verified candidate position."""
        seed_hits = self._seeds.iter(normalized_text) if self._notices else ()
        candidates = {
            (idx, pos - offset)
            for pos, postings in seed_hits
            for idx, offset in postings
        }
        for idx, candidate_start in sorted(candidates):
            notice, pattern = self._notices[idx]
            window_start = max(0, candidate_start - notice.max_edits)
            window = normalized_text[
                window_start : candidate_start + len(pattern) + notice.max_edits
            ]
            if match := _find_closest_match(pattern, notice.max_edits, window):
                match_start, match_end, edits = match
                yield notice, window_start + match_start, window_start + match_end, edits

    def _spans(self, raw_text: bytes, normalized_text: str) -> list[tuple]:
        """Return the best matches with no overlapping words, as spans of the original text."""
        matches = sorted(
            self.matches(normalized_text), key=lambda m: 2 * m[3] - len(m[0].plain)
        )
        if not matches:
            return []
        words = normalized_text.split(" ")
        word_starts = [0, *accumulate(len(word) + 1 for word in words)]
        original_spans = [
            word.span()
            for word in _WORD_PATTERN.finditer(raw_text.decode(errors="replace"))
        ]
        used_indices, spans = set(), []
        for notice, start, end, edits in matches:
            first_word_idx = (
                bisect_right(word_starts, start + (normalized_text[start] == " ")) - 1
            )
            word_indices = range(first_word_idx, bisect_right(word_starts, end - 1))
            if used_indices.isdisjoint(word_indices) and {
                words[i] for i in word_indices
            } >= set(notice.intact.split()):
                used_indices.update(word_indices)
                span = (
                    original_spans[word_indices[0]][0],
                    original_spans[word_indices[-1]][1],
                )
                spans.append(
                    (notice.label, *span, edits, 1 - edits / len(notice.plain))
                )
        return sorted(spans, key=lambda span: span[1])


@cache
def _within_edits(pattern: str, edits: int) -> regex.Pattern:
    return regex.compile(f"(?:{pattern}){{e<={edits}}}")


# Cache results: notices are boilerplate, so the same few text windows are verified repeatedly.
@lru_cache(1 << 14)
def _find_closest_match(
    pattern: str, max_edits: int, window: str
) -> tuple[int, int, int] | None:
    """Return (start, end, edits) of the first match with the fewest edits, if within `max_edits`."""
    if _within_edits(pattern, max_edits).search(window):
        for edits in range(max_edits + 1):
            if match := _within_edits(pattern, edits).search(window):
                return *match.span(), edits
    return None


def _find_base_phrases(normalized_text: str) -> Iterator[tuple[int, str]]:
    padded = f" {normalized_text} "
    for phrase, label in BASE_PHRASES.items():
        word_idx = prev_pos = 0
        match_pos = padded.find(f" {phrase} ")
        while match_pos >= 0:
            word_idx = word_idx + padded.count(" ", prev_pos, match_pos)
            prev_pos = match_pos
            yield word_idx, label
            match_pos = padded.find(f" {phrase} ", match_pos + 1)
