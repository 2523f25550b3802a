"""Encode text as SentencePiece token ids and decode them back to text.

The `sentencepiece` library is only used to read the model and normalize text. Segmentation is done
by `lattice`, over the concatenated distinct units of each batch.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from batledger.llm.blocks import TextBlock, iter_text_blocks, counts_to_offsets
from batledger.llm.corpus import text_or_empty
from batledger.llm.lattice import SEPARATOR, PieceLattice
from batledger.llm.units import (
    UNIT_BLOCK_BYTES,
    UnitEncoder,
    build_id_lists,
    get_tokenizer_path,
)

_SPACE_MARK = "▁"
_LATTICE_BYTES = 1 << 17
_DECODE_BATCH_SIZE = 256


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece model from `load_piece_model`. `surfaces` holds each id's decoded bytes."""

    definition: bytes
    lattice: PieceLattice
    piece_ids: dict[str, int]
    byte_ids: dict[int, int]
    unknown_id: int
    surfaces: pa.Array
    prefix: bytes

    def encode(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Encode a partition's `doc_id` and `text` batches into the `encode_documents` schema."""
        normalize = SentencePieceProcessor(model_proto=self.definition).normalize
        encoder = UnitEncoder(self._safe_cuts(), self._encode_units)
        for batch in batches:
            for rows, block in iter_text_blocks(batch["text"], UNIT_BLOCK_BYTES // 2):
                texts = [raw.decode(errors="replace") for raw in block.texts()]
                normalized = [
                    normalize(text).replace(_SPACE_MARK, " ").encode() for text in texts
                ]
                ids = self._fuse_unknowns(encoder.encode(TextBlock.of(normalized)))
                round_trip = [
                    text == decoded for text, decoded in zip(texts, self.decode(ids))
                ]
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][rows],
                        "ids": ids,
                        "round_trip": round_trip,
                    }
                )

    def decode(self, id_lists: pa.ListArray) -> list[str]:
        """Decode each list of token ids to text."""
        ids = id_lists.flatten().fill_null(self.unknown_id).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self.surfaces)), ids, self.unknown_id)
        _, byte_offsets, data = self.surfaces.take(ids).buffers()
        list_offsets = counts_to_offsets(
            id_lists.value_lengths().fill_null(0).to_numpy()
        )
        block = TextBlock(
            np.frombuffer(data, np.uint8),
            np.frombuffer(byte_offsets, np.int64)[list_offsets],
        )
        return [
            raw.removeprefix(self.prefix).decode(errors="replace")
            for raw in block.texts()
        ]

    def _safe_cuts(self) -> np.ndarray:
        """Return a mask of byte pairs that span a character boundary and occur in no piece."""
        can_split = np.ones((256, 256), bool)
        can_split[:, 0x80:0xC0] = False
        # 0xFF never occurs in UTF-8, so pairs containing this delimiter have no effect.
        piece_bytes = np.frombuffer(
            b"\xff".join(piece.encode() for piece in self.piece_ids), np.uint8
        )
        can_split[piece_bytes[:-1], piece_bytes[1:]] = False
        return can_split

    def _encode_units(self, units: pa.Array) -> pa.ListArray:
        ids, offsets = [], [0]
        for _, block in iter_text_blocks(units, _LATTICE_BYTES):
            text = SEPARATOR.join(map(bytes.decode, block.texts())) + SEPARATOR
            for piece in self.lattice.segment(text):
                if piece in self.piece_ids:
                    ids.append(self.piece_ids[piece])
                elif piece == SEPARATOR:
                    offsets.append(len(ids))
                elif self.byte_ids:
                    ids += [self.byte_ids[byte] for byte in piece.encode()]
                else:
                    ids.append(self.unknown_id)
        return build_id_lists(np.array(offsets), np.array(ids))

    def _fuse_unknowns(self, id_lists: pa.ListArray) -> pa.ListArray:
        """Collapse consecutive unknown ids into one, unless the model uses byte fallback."""
        if self.byte_ids:
            return id_lists
        offsets = id_lists.offsets.to_numpy()
        ids = id_lists.values.to_numpy()
        is_repeated_unknown = np.zeros(len(ids) + 1, bool)
        is_repeated_unknown[1:-1] = (ids[1:] == self.unknown_id) & (
            ids[:-1] == self.unknown_id
        )
        is_repeated_unknown[offsets] = False
        keep_mask = ~is_repeated_unknown[:-1]
        return build_id_lists(counts_to_offsets(keep_mask)[offsets], ids[keep_mask])


def load_piece_model(path: str | None = None) -> PieceModel:
    """Load a unigram or BPE model. The file only needs to exist on the driver.

    Defaults to `piece_bpe_32k.model` in `TOKENIZER_DIR`.
    """
    serialized_model = Path(
        path or get_tokenizer_path("piece_bpe_32k.model")
    ).read_bytes()
    model = ModelProto.FromString(serialized_model)
    trainer_spec = model.trainer_spec
    piece_types = ModelProto.SentencePiece
    pieces_supported = all(
        piece.type not in (piece_types.USER_DEFINED, piece_types.UNUSED)
        for piece in model.pieces
    )
    if (
        trainer_spec.model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE)
        or not pieces_supported
    ):
        raise ValueError("Expected a unigram or BPE model of plain pieces.")

    piece_ids = {}
    byte_ids = {}
    scores = {}
    surfaces = [b""] * len(model.pieces)
    surfaces[trainer_spec.unk_id] = trainer_spec.unk_surface.encode()
    for index, piece in enumerate(model.pieces):
        if piece.type == piece_types.NORMAL:
            text = piece.piece.replace(_SPACE_MARK, " ")
            piece_ids[text], scores[text], surfaces[index] = (
                index,
                piece.score,
                text.encode(),
            )
        elif piece.type == piece_types.BYTE:
            byte = int(piece.piece[1:-1], 16)
            byte_ids[byte], surfaces[index] = index, bytes([byte])
    return PieceModel(
        serialized_model,
        PieceLattice(scores, by_merges=trainer_spec.model_type == TrainerSpec.BPE),
        piece_ids,
        byte_ids,
        trainer_spec.unk_id,
        pa.array(surfaces, pa.large_binary()),
        prefix=b" " if model.normalizer_spec.add_dummy_prefix else b"",
    )


def encode_documents(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Tokenize each row's full text without a shuffle, returning `doc_id`, `ids` and `round_trip`.

    The ids match the output of the `sentencepiece` library. `round_trip` is true if decoding them
    restores the text; it is false if normalization changes the text, the model cannot represent a
    character, or the text contains U+2581 (the space marker). Null or empty text has no tokens.
    Null document ids and duplicate rows are processed normally, extra columns are ignored, and
    empty input returns an empty result.
    """
    texts_df = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    return texts_df.mapInArrow(
        model.encode, "doc_id long, ids array<int>, round_trip boolean"
    )


def decode_documents(encoded_df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode each row of `doc_id` and `ids` into `doc_id` and `text`, without a shuffle.

    Null lists, empty lists and control ids decode to empty text. Null and out-of-vocabulary ids
    decode to the unknown piece, and invalid UTF-8 bytes to U+FFFD.
    """

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _DECODE_BATCH_SIZE):
                chunk = batch.slice(start, _DECODE_BATCH_SIZE)
                yield pa.record_batch(
                    {"doc_id": chunk["doc_id"], "text": model.decode(chunk["ids"])}
                )

    ids_df = encoded_df.select(col("doc_id").cast("long"), "ids")
    return ids_df.mapInArrow(decode_batches, "doc_id long, text string")
