"""Tests for license scanning against reference phrase search and edit distance implementations."""

import random
import re
from collections import Counter

import pytest

from batledger.llm import licenses
from batledger.llm.blocks import TextBlock
from batledger.llm.licenses import (
    BASE_PHRASES,
    NOTICES,
    LicenseNotice,
    NoticeFinder,
    scan_licenses,
)
from batledger.llm.queries import license_scan
from tests.llm.texts import (
    count_rows_by,
    make_documents_df,
    assign_ids,
    edge_case_documents,
    generate_text,
)


def min_substring_edit_distance(pattern, text):
    """Return the minimum edit distance between the pattern and any substring of the text."""
    row = [0] * (len(text) + 1)
    for i, pattern_char in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (char != pattern_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row)


def test_seeded_search_finds_all_matches_within_max_edits():
    rng = random.Random(0)
    for notice in NOTICES * 12:
        # Deliberately corrupt the notice with random edits.
        chars = list(notice.plain)
        for _ in range(rng.randint(0, notice.max_edits + 1)):
            pos = rng.randrange(len(chars))
            chars[pos : pos + rng.randint(0, 1)] = rng.choice(["", "x", "é"])
        text = rng.choice(["", "so "]) + "".join(chars) + rng.choice(["", " on"])
        edit_counts = [edits for *_, edits in NoticeFinder([notice]).matches(text)]
        distance = min_substring_edit_distance(notice.plain, text)
        assert min(edit_counts, default=None) == (
            distance if distance <= notice.max_edits else None
        )


def test_scan_reports_closest_notice_with_original_text_offsets(spark):
    # The misspellings are intentional test data.
    texts = [
        "😀 é. Under THE  Apachee\nLicense; see there.",
        "It has the GNU Lesser General Public Licence. All rihts reserved!",
        "Licensed under CC BY-NC 4.0.",
        "Under the MPT License.",
        generate_text(3, 20_000) + " (the MIT-License)",
    ]
    actual = {
        row.doc_id: [
            (n.label, texts[row.doc_id][n.start : n.end], n.edits) for n in row.notices
        ]
        for row in scan_licenses(make_documents_df(spark, assign_ids(texts))).collect()
    }
    assert actual == {
        0: [("apache", "THE  Apachee\nLicense", 1)],
        1: [
            ("lgpl", "GNU Lesser General Public Licence", 1),
            ("all-rights-reserved", "All rihts reserved", 1),
        ],
        2: [("cc-by-nc", "Licensed under CC BY-NC", 0)],
        3: [],
        4: [("mit", "the MIT-License", 0)],
    }


def test_exact_phrase_matching_on_corpus_and_edge_cases(spark, corpus, tmp_path):
    edge_cases = [
        "MIT_license mit license",
        "submit license, mit licenses",
        "mit license",
    ]
    rows = (
        corpus
        + edge_case_documents()
        + [(5000 + i, text) for i, text in enumerate(edge_cases)]
    )
    make_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    expected = Counter()
    for doc_id, text in rows:
        lowercased = (text or "").encode().lower().decode()
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)
        label_by_pos = {
            i: label
            for phrase, label in BASE_PHRASES.items()
            for i, word in enumerate(words)
            if phrase.startswith(word)
            and words[i : i + phrase.count(" ") + 1] == phrase.split()
        }
        first_pos = min(label_by_pos, default=None)
        last_pos = max(label_by_pos, default=None)
        labels = ",".join(sorted(set(label_by_pos.values())))
        expected[
            doc_id, len(words), len(label_by_pos), first_pos, last_pos, labels
        ] += 1
    scan_df = license_scan(spark, str(tmp_path))
    assert count_rows_by(scan_df, *scan_df.columns[:6]) == expected
    for base_labels, labels, score in count_rows_by(
        scan_df, "base_labels", "labels", "score"
    ):
        assert set(base_labels.split(",")) <= {"", *labels.split(",")}
        assert 0 < score <= 1 if labels else score == 0


def test_reports_every_repeated_notice_without_reverifying(monkeypatch):
    calls, within_edits = [], licenses._within_edits
    monkeypatch.setattr(
        licenses,
        "_within_edits",
        lambda *args: calls.append(args) or within_edits(*args),
    )
    # The misspelling is intentional test data.
    line = b"Under the Apache Licence, Version 2.0\n"
    (spans,) = NoticeFinder(NOTICES).scan(TextBlock.of([line * 5000]))["notices"]
    assert [span[:2] for span in spans] == [
        ("apache", 10 + i * len(line)) for i in range(5000)
    ]
    assert len(calls) < 100


def test_rejects_notice_too_short_for_max_edits():
    with pytest.raises(ValueError):
        LicenseNotice("x", "ab", 2)


def test_empty_table(no_documents):
    assert scan_licenses(no_documents).collect() == []
