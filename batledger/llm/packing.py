"""Pack tokenized documents into fixed-length training sequences.

Shortest-pack-first histogram packing (Krell et al., 2021) operates on a histogram of chunk lengths,
so the packing plan stays small regardless of corpus size. Each chunk is then assigned to a slot in
the plan by its rank among chunks of the same length.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from heapq import heappop, heappush
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    floor,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)

from batledger.llm.blocks import (
    iter_text_blocks,
    expand_group_indices,
    counts_to_offsets,
)
from batledger.llm.byte_pairs import build_bpe_encoder, read_tokenizer
from batledger.llm.corpus import materialize, text_or_empty
from batledger.llm.units import UNIT_BLOCK_BYTES, get_tokenizer_path
from batledger.operators.sequences import add_window_measures, running_sum

SEQUENCE_LENGTH = 2048

_SLOT_COLUMNS = [
    "length",
    "first_rank",
    "end_rank",
    "repeats",
    "first_sequence",
    "first_offset",
]


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    max_length: int = SEQUENCE_LENGTH,
    eos_id: int = 1,
) -> DataFrame:
    """Tokenize each text, append `eos_id`, and split into chunks of at most `max_length` tokens.

    Each chunk has `doc_id`, `start` (its token offset in the document), `length`, `doc_tokens`
    and `ids` (little-endian unsigned 32-bit integers). The tokenizer defaults to
    `byte_bpe_50k.json` in `TOKENIZER_DIR`; only the driver needs the file.

    Null or empty text yields the single token `eos_id`. Null ids and duplicate rows are processed
    normally, other columns are ignored, and empty input returns an empty result.
    """
    tokenizer_spec = read_tokenizer(
        tokenizer_path or get_tokenizer_path("byte_bpe_50k.json")
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = build_bpe_encoder(tokenizer_spec)
        for batch in batches:
            for row_slice, block in iter_text_blocks(batch["text"], UNIT_BLOCK_BYTES):
                yield _build_piece_batch(
                    batch["doc_id"][row_slice],
                    encoder.encode(block),
                    max_length,
                    eos_id,
                )

    return docs.select(
        col("doc_id").cast("long"), text_or_empty().alias("text")
    ).mapInArrow(
        tokenize_batches,
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )


def pack_pieces(chunks: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Assign a `sequence_id` and `offset` to chunks with `doc_id`, `start` and `length` columns.

    Sequences are numbered from 0, filled contiguously from offset 0, and hold at most `capacity`
    tokens. Chunks of equal length are assigned in order of `doc_id` (nulls first) and `start`;
    duplicate rows get separate slots. Other columns pass through with one shuffle, and existing
    `sequence_id` and `offset` columns are overwritten. Empty input returns an empty result.
    """
    spark = chunks.sparkSession
    chunks = chunks.drop("sequence_id", "offset")
    # Row ids are nondeterministic, so materialize them to keep them stable.
    indexed_chunks = materialize(
        chunks.select(
            monotonically_increasing_id().alias("piece"), struct("*").alias("row")
        )
    ).rows
    chunk_lengths = indexed_chunks.select(
        "piece", "row.doc_id", "row.start", "row.length"
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(chunk_lengths.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(f"Every piece must have 1 to {capacity} ids.")

    # The plan has at most 3 * capacity patterns, each with under sqrt(2 * capacity) distinct lengths.
    plan = np.array(
        list(_assign_slots(shortest_pack_first(histogram, capacity))), np.int64
    )
    slots = spark.createDataFrame(
        pa.table(list(plan.reshape(-1, len(_SLOT_COLUMNS)).T), _SLOT_COLUMNS)
    )
    ranked_chunks = add_window_measures(
        chunk_lengths,
        ["length"],
        ["doc_id", "start", "piece"],
        are_long=True,
        rank=running_sum(lit(1)),
    )
    slot_index = col("rank") - col("first_rank")
    assignments = (
        ranked_chunks.join(broadcast(slots), "length")
        .filter((slot_index >= 0) & (col("rank") < col("end_rank")))
        .select(
            "piece",
            (col("first_sequence") + floor(slot_index / col("repeats"))).alias(
                "sequence_id"
            ),
            (col("first_offset") + slot_index % col("repeats") * col("length")).alias(
                "offset"
            ),
        )
    )
    return indexed_chunks.join(assignments, "piece").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(
    packed_chunks: DataFrame, capacity: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Return one row per `sequence_id` with `n_tokens`, chunk `offsets` and concatenated `ids`.

    Sequences are padded to `capacity` unless their token count is already a power of two.
    """
    sequences = packed_chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct("offset", "ids"))).alias("pieces"),
    )
    pad_length = when(bit_count("n_tokens") == 1, 0).otherwise(
        capacity - col("n_tokens")
    )
    padding = lit(pad_id.to_bytes(4, "little") * capacity).substr(
        lit(1), 4 * pad_length
    )
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.offset").alias("offsets"),
        concat(token_ids, padding).alias("ids"),
    )


def shortest_pack_first(
    histogram: Mapping[int, int], capacity: int
) -> Counter[tuple[int, ...]]:
    """Return the number of packs for each pattern of chunk lengths.

    Chunks are placed in descending length order into the shortest packs with enough room. Any
    remaining chunks go into new packs, each filled with as many as fit.
    """
    pack_heap: list[tuple[int, tuple[int, ...], int]] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining and pack_heap and pack_heap[0][0] + length <= capacity:
            pack_length, pattern, count = heappop(pack_heap)
            n_assigned = min(count, remaining)
            heappush(pack_heap, (pack_length + length, (*pattern, length), n_assigned))
            if n_assigned < count:
                heappush(pack_heap, (pack_length, pattern, count - n_assigned))
            remaining -= n_assigned
        n_full_packs, remainder = divmod(remaining, capacity // length)
        for repeats, count in ((capacity // length, n_full_packs), (remainder, 1)):
            if repeats and count:
                heappush(pack_heap, (repeats * length, (length,) * repeats, count))
    pattern_counts = Counter()
    for _, pattern, count in pack_heap:
        pattern_counts[pattern] += count
    return pattern_counts


def _assign_slots(
    pattern_counts: Mapping[tuple[int, ...], int],
) -> Iterator[tuple[int, ...]]:
    """Yield the one-based rank range and target position for each length in each pattern."""
    last_rank_by_length, sequence_id = Counter(), 0
    for pattern, count in sorted(pattern_counts.items(), reverse=True):
        offset = 0
        for length, run in groupby(pattern):
            repeats = len(list(run))
            first_rank = last_rank_by_length[length] + 1
            yield length, first_rank, first_rank + repeats * count, repeats, sequence_id, offset
            last_rank_by_length[length] += repeats * count
            offset += repeats * length
        sequence_id += count


def _build_piece_batch(
    doc_ids: pa.Array, token_lists: pa.ListArray, max_length: int, eos_id: int
) -> pa.RecordBatch:
    doc_offsets = token_lists.offsets.to_numpy()
    token_ids = np.insert(
        token_lists.values.to_numpy(), doc_offsets[1:], eos_id
    ).astype("<u4")
    doc_lengths = np.diff(doc_offsets).astype(np.int64) + 1
    doc_indices, chunk_indices = expand_group_indices(-(-doc_lengths // max_length))
    starts = chunk_indices * max_length
    lengths = np.minimum(doc_lengths[doc_indices] - starts, max_length)
    buffers = [
        None,
        pa.py_buffer((4 * counts_to_offsets(lengths)).astype(np.int32)),
        pa.py_buffer(token_ids),
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": starts,
            "length": lengths,
            "doc_tokens": doc_lengths[doc_indices],
            "ids": pa.Array.from_buffers(pa.binary(), len(lengths), buffers),
        }
    )
