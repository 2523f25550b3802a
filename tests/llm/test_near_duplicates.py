"""Tests for near-duplicate grouping and HyperMinHash against exact pairwise Jaccard similarity."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from batledger.llm import hyperminhash, near_duplicates
from batledger.llm.near_duplicates import (
    NearDuplicateConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.texts import (
    assert_passes_columns_through,
    count_rows_by,
    make_documents_df,
    assign_ids,
    edge_case_documents,
    generate_text,
)


def shingles(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def reference_near_duplicates(rows):
    shingle_sets = [shingles(text) for _, text in rows]
    groups = list(range(len(rows)))
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if (
            a
            and groups[i] != groups[j]
            and 4 * min(len(a), len(b)) >= 3 * max(len(a), len(b))
        ):
            overlap = len(a & b)
            if 100 * overlap >= 75 * (len(a) + len(b) - overlap):
                groups = [
                    groups[i] if group == groups[j] else group for group in groups
                ]
    min_id_by_group = {}
    for doc_id, group in sorted(
        (i, group) for (i, _), group in zip(rows, groups) if i is not None
    ):
        min_id_by_group.setdefault(group, doc_id)
    return Counter(
        (
            doc_id,
            len(shingle_set),
            min_id_by_group.get(group),
            doc_id == min_id_by_group.get(group),
        )
        for (doc_id, _), shingle_set, group in zip(rows, shingle_sets, groups)
    )


def make_word_sequence(prefix, start, count):
    return " ".join(f"{prefix}{i}" for i in range(start, start + count))


def sketches(*hash_sets):
    set_indices = np.repeat(
        np.arange(len(hash_sets)), [len(hashes) for hashes in hash_sets]
    )
    return hyperminhash.build_sketches(
        set_indices, np.concatenate(hash_sets), len(hash_sets)
    )


@pytest.mark.parametrize("size", [40, 400, 40_000])
def test_estimates_are_unbiased_and_similar_sets_share_an_lsh_band(size):
    rng, estimates = np.random.default_rng(size), []
    for _ in range(40):
        union = rng.integers(2**64, size=size, dtype=np.uint64)
        a, b = union[: size * 7 // 8], union[size // 8 :]
        sketch_pair = sketches(a, b)
        sizes = np.array([len(b)])
        estimate, _ = hyperminhash.estimate_similarity(
            sketch_pair[0], len(a), sketch_pair[1:], sizes
        )
        estimates.append(estimate[0])
        assert np.equal(*hyperminhash.lsh_band_keys(sketch_pair)).any()
    assert np.mean(estimates) == pytest.approx(0.75, abs=0.015)


def test_expected_collisions_match_observed_for_disjoint_sets():
    rng = np.random.default_rng(0)
    registers = sketches(*rng.integers(2**64, size=(400, 900), dtype=np.uint64))
    collisions = [
        ((registers[:i] == sketch) & (sketch != 0)).sum()
        for i, sketch in enumerate(registers)
    ]
    expected = hyperminhash.expected_collisions(900, np.array([900]))[0]
    assert sum(collisions) / (400 * 399 / 2) == pytest.approx(expected, rel=0.1)


def test_groups_match_reference_on_corpus_edge_cases_and_threshold_boundary(
    spark, corpus
):
    edge_cases = [
        make_word_sequence("at", 0, 74),
        make_word_sequence("at", 10, 74),
        make_word_sequence("below", 0, 73),
        make_word_sequence("below", 10, 73),
        *(make_word_sequence("chain", 9 * step, 80) for step in range(12)),
        "Just Three words",
        "just\tthree  WORDS\n",
        "just three",
        "É",
        "é",
        "",
    ]
    rows = (
        corpus
        + edge_case_documents()
        + [(5000 + i, text) for i, text in enumerate(edge_cases)]
    )
    assert count_rows_by(
        find_near_duplicate_groups(make_documents_df(spark, rows)), "*"
    ) == reference_near_duplicates(rows)


def test_large_groups_and_shared_passage_with_small_tile_size(spark):
    rng = random.Random(0)
    passage = make_word_sequence("common", 0, 90)
    texts = [
        f"{passage} {generate_text(seed, rng.randint(8, 60))}" for seed in range(150)
    ]
    for copy_index in range(150):
        words = make_word_sequence("base", 0, 70).split()
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(70)] = f"edit{copy_index % 40}"
        texts.append(" ".join(words))
    rows = assign_ids(rng.sample(texts, len(texts)))
    groups_df = find_near_duplicate_groups(
        make_documents_df(spark, rows), NearDuplicateConfig(tile_size=8)
    )
    assert count_rows_by(groups_df, "*") == reference_near_duplicates(rows)


def test_prunes_comparisons_between_templated_texts_just_below_threshold(
    spark, monkeypatch
):
    original_meet = near_duplicates._meet
    probe_counts = []

    def meet_spy(probe_df, *args):
        probe_counts.append(probe_df.select("node").distinct().count())
        return original_meet(probe_df, *args)

    monkeypatch.setattr(near_duplicates, "_meet", meet_spy)
    template = make_word_sequence("form", 0, 154)
    # With 150 shared shingles, two texts match if their unique suffixes total at most 50 words.
    suffix_lengths = [20, 30, 30, *[31] * 200]
    texts = [
        f"{template} {make_word_sequence(f'own{i}x', 0, n)}"
        for i, n in enumerate(suffix_lengths)
    ]
    rows = assign_ids([*(f"{text} again" for text in texts[10::20]), *texts[::-1]])
    groups_df = find_near_duplicate_groups(
        make_documents_df(spark, rows), NearDuplicateConfig(tile_size=8)
    )
    assert count_rows_by(groups_df, "*") == reference_near_duplicates(rows)
    assert probe_counts[-1] < 10


def test_deduplication_keeps_one_row_per_group(spark):
    text = generate_text(1, 200)
    rows = [
        (7, text),
        (3, f"{text} more"),
        (3, f"{text} more"),
        (3, text.upper()[:9] + text[9:]),
    ]
    docs_df = make_documents_df(
        spark, [*rows, (None, text), (None, generate_text(2, 50)), (8, None), (9, None)]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert count_rows_by(deduplicated_df, "doc_id") == Counter(
        [(3,), (None,), (8,), (9,)]
    )
    assert_passes_columns_through(deduplicated_df, docs_df)


def test_empty_table(no_documents):
    assert find_near_duplicate_groups(no_documents).collect() == []
