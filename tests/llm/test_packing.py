"""Tests that sequence packing places each token exactly once and matches greedy bin packing."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from batledger.llm import units
from batledger.llm.blocks import TextBlock
from batledger.llm.byte_pairs import build_bpe_encoder, read_tokenizer
from batledger.llm.packing import (
    assemble_sequences,
    pack_pieces,
    shortest_pack_first,
    tokenize_and_chunk,
)
from batledger.llm.queries import packed_pieces
from tests.llm.texts import make_documents_df, edge_case_documents


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(units.get_tokenizer_path("byte_bpe_50k.json"))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def assert_gapless(pieces, capacity):
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    assert max(sequence_lengths.values()) <= capacity


def test_per_unit_encoding_matches_whole_text_encoding(ids_of, monkeypatch):
    monkeypatch.setattr(units, "_CACHE_BYTES", 20_000)
    encoder = build_bpe_encoder(
        read_tokenizer(units.get_tokenizer_path("byte_bpe_50k.json"))
    )
    fragments = [
        *" \n\t.,'!|a1é😀  　\x85\x1c",
        "  ",
        "'s",
        "'ll",
        "The",
        "<|endoftext|>",
    ]
    rng = random.Random(0)
    for _ in range(5):
        texts = [
            "".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(1000)
        ]
        actual = encoder.encode(TextBlock.of([text.encode() for text in texts]))
        assert actual.to_pylist() == list(map(ids_of, texts))


def test_rejects_tokenizer_with_unsupported_pre_tokenization():
    with pytest.raises(ValueError):
        read_tokenizer(units.get_tokenizer_path("word_bpe_49k.json"))


@settings(deadline=None)
@given(st.lists(st.integers(1, 20), max_size=80))
def test_histogram_plan_matches_per_piece_greedy_packing(lengths):
    pack_sizes = []
    for length in sorted(lengths, reverse=True):
        pack_sizes.sort()
        if pack_sizes and pack_sizes[0] + length <= 20:
            pack_sizes[0] += length
        else:
            pack_sizes.append(length)
    plan = list(shortest_pack_first(Counter(lengths), 20).elements())
    assert sorted(map(sum, plan)) == sorted(pack_sizes)
    assert sorted(length for pattern in plan for length in pattern) == sorted(lengths)


def test_sequences_contain_each_token_once_for_edge_cases(spark, ids_of):
    rows = (
        edge_case_documents()
        + [(i, "word " * 5) for i in range(200)]
        + [(200, " a" * 63)]
    )
    packed_df = pack_pieces(
        tokenize_and_chunk(make_documents_df(spark, rows), max_length=64), 64
    ).cache()
    pieces = packed_df.collect()
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df, 64, 7).collect()
    }
    packed_df.unpersist()
    assert_gapless(pieces, 64)

    actual = Counter()
    for piece in pieces:
        ids = np.frombuffer(sequences[piece.sequence_id].ids, "<u4")[piece.offset :][
            : piece.length
        ]
        actual.update(
            (piece.doc_id, piece.doc_tokens, *entry)
            for entry in enumerate(ids, piece.start)
        )
    tokenized_docs = [(doc_id, [*ids_of(text), 1]) for doc_id, text in rows]
    assert actual == Counter(
        (i, len(ids), *entry) for i, ids in tokenized_docs for entry in enumerate(ids)
    )
    for row in sequences.values():
        padding = 0 if row.n_tokens.bit_count() == 1 else 64 - row.n_tokens
        assert np.frombuffer(row.ids, "<u4")[row.n_tokens :].tolist() == [7] * padding


def test_realistic_corpus_packs_with_little_padding(spark, corpus, corpus_dir, ids_of):
    pieces = packed_pieces(spark, corpus_dir).collect()
    assert_gapless(pieces, 2048)
    ids_by_doc = {
        doc_id: np.array([*ids_of(text), 1], "<u4") for doc_id, text in corpus
    }
    token_counts = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (piece.start, piece.doc_tokens) == (
            token_counts[piece.doc_id],
            len(ids_by_doc[piece.doc_id]),
        )
        assert piece.ids_crc32 == zlib.crc32(
            ids_by_doc[piece.doc_id][piece.start :][: piece.length]
        )
        token_counts[piece.doc_id] += piece.length
    assert token_counts == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}
    assert token_counts.total() > 0.97 * 2048 * len(
        {piece.sequence_id for piece in pieces}
    )


def test_rejects_piece_longer_than_sequence_capacity(spark):
    pieces_df = tokenize_and_chunk(
        make_documents_df(spark, [(1, "word " * 20)]), max_length=16
    )
    with pytest.raises(ValueError):
        pack_pieces(pieces_df, 8)


def test_empty_table(no_documents):
    assert (
        assemble_sequences(pack_pieces(tokenize_and_chunk(no_documents))).collect()
        == []
    )
