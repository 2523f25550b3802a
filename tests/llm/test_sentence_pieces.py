"""Tests for SentencePiece encoding against the reference library and an exhaustive search."""

import random
from collections import Counter

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from batledger.llm.lattice import PieceLattice
from batledger.llm.sentence_pieces import (
    decode_documents,
    encode_documents,
    load_piece_model,
)
from batledger.llm.units import get_tokenizer_path
from tests.llm.texts import count_rows_by, make_documents_df, edge_case_documents


@pytest.fixture(scope="module")
def model():
    return load_piece_model()


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=get_tokenizer_path("piece_bpe_32k.model"))


def test_encoding_matches_library_and_round_trips(spark, corpus, model, library):
    rows = corpus + edge_case_documents()
    encoded_df = encode_documents(make_documents_df(spark, rows), model)
    actual = Counter(
        (row.doc_id, tuple(row.ids), row.round_trip) for row in encoded_df.collect()
    )
    assert actual == Counter(
        (i, tuple(library.encode(text or "")), True) for i, text in rows
    )
    decoded_df = decode_documents(encoded_df, model)
    assert count_rows_by(decoded_df, "doc_id", "text") == Counter(
        (i, text or "") for i, text in rows
    )


def test_encoding_matches_library_on_randomly_concatenated_pieces(model, library):
    rng = random.Random(0)
    pieces = list(model.piece_ids)
    edge_cases = [
        " ",
        "  ",
        " " * 37,
        "-" * 21,
        "=",
        "\n",
        "<s>",
        "<0x0A>",
        "▁",
        "𒀱",
        "\x00",
    ]
    texts = [
        "".join(
            rng.choice(rng.choice([pieces, pieces[:900], edge_cases]))
            for _ in range(30)
        )
        for _ in range(1500)
    ]
    batch = pa.record_batch({"doc_id": pa.array(range(len(texts))), "text": texts})
    encoded = pa.Table.from_batches(model.encode(iter([batch])))
    assert encoded["ids"].to_pylist() == library.encode(texts)
    assert encoded["round_trip"].to_pylist() == ["▁" not in text for text in texts]


@pytest.mark.parametrize("kind", ["UNIGRAM", "BPE"])
@pytest.mark.parametrize("byte_fallback", [True, False])
def test_encoding_matches_library_across_model_types(
    model, corpus, tmp_path, kind, byte_fallback
):
    rng = random.Random(2)
    proto = ModelProto.FromString(model.definition)
    proto.trainer_spec.model_type = getattr(TrainerSpec, kind)
    proto.trainer_spec.byte_fallback = byte_fallback
    # Use synthetic scores in multiples of 1/16, so sums are exact in float32 and often tie.
    for piece in proto.pieces:
        if piece.type == piece.NORMAL and kind == "UNIGRAM":
            piece.score = -rng.randint(16, 200) / 16
        elif piece.type == piece.BYTE and not byte_fallback:
            piece.type = piece.CONTROL
    path = tmp_path / "other.model"
    path.write_bytes(proto.SerializeToString())

    texts = [
        "",
        "𒀱",
        "𒀱𒀱\n",
        "a𒀱𒀱 𒀱b\n\nc",
        "a" * 99,
        "",
        *(text for _, text in corpus[:200]),
    ]
    batch = pa.record_batch({"doc_id": pa.array(range(len(texts))), "text": texts})
    batches = iter([batch[:1], batch[1:]])
    encoded = pa.Table.from_batches(load_piece_model(str(path)).encode(batches))
    assert encoded["ids"].to_pylist() == SentencePieceProcessor(
        model_file=str(path)
    ).encode(texts)


def test_unigram_lattice_finds_optimal_segmentation():
    rng = random.Random(1)
    multichar_pieces = (
        "".join(rng.choices("abé", k=rng.randint(2, 4))) for _ in range(40)
    )
    scores = {piece: -rng.uniform(1, 9) for piece in [*"abé", *multichar_pieces]}
    lattice = PieceLattice(scores, by_merges=False)

    def find_best_score(text):
        prefixes = (text[:size] for size in range(1, len(text) + 1))
        return max(
            (
                scores[p] + find_best_score(text[len(p) :])
                for p in prefixes
                if p in scores
            ),
            default=0,
        )

    for _ in range(100):
        text = "".join(rng.choices("abé", k=rng.randint(0, 10)))
        pieces = lattice.segment(text)
        assert "".join(pieces) == text
        assert sum(map(scores.get, pieces)) == pytest.approx(find_best_score(text))
    assert lattice.segment("a??b") == ["a", "?", "?", "b"]


def test_decoding_handles_null_special_and_invalid_ids(spark, model):
    lead_byte_id = model.byte_ids[0xC3]
    rows = list(enumerate([None, [], [1, 2], [lead_byte_id], [None], [-1], [10**6]]))
    decoded_df = decode_documents(
        spark.createDataFrame(rows, "doc_id long, ids array<int>"), model
    )
    assert [row.text for row in sorted(decoded_df.collect())] == [
        "",
        "",
        "",
        "�",
        *["⁇ "] * 3,
    ]


def test_empty_table(no_documents, model):
    assert (
        decode_documents(encode_documents(no_documents, model), model).collect() == []
    )
