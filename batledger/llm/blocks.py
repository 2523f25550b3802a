"""Vectorized text processing on flat byte arrays, handling thousands of words per NumPy call.

Arrow batches are split into small blocks of whole texts, so a task's working memory depends on
the block size or its longest text rather than on the partition size.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

BLOCK_BYTES = 1 << 19

HASH_BASE = np.uint64(0x9E3779B97F4A7C15)

_INVERSE_HASH_BASE = np.uint64(pow(int(HASH_BASE), -1, 1 << 64))

# Polynomial hashes modulo 2^64 collide on some long patterned strings, so longer spans use xxHash.
_LONG_SPAN = 128


def byte_class(members: bytes) -> np.ndarray:
    """Return a boolean lookup table indicating which byte values are in `members`."""
    return np.isin(np.arange(256), list(members))


_NOT_SPACE = ~byte_class(b" \t\n\x0b\x0c\r")


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit values using the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert consecutive group sizes to start offsets, followed by the total size."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_group_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand group sizes into each element's group index and position within its group."""
    group_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        group_indices,
        np.arange(len(group_indices)) - counts_to_offsets(counts)[group_indices],
    )


class RollingHash:
    """Polynomial rolling hash that hashes any range of a byte array in constant time."""

    def __init__(self, data: np.ndarray) -> None:
        terms = np.cumprod(np.full(len(data), HASH_BASE))
        terms *= data + np.uint16(1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(terms, out=self._sums[1:])
        self._inverse_powers = np.cumprod(np.full(len(data) + 1, _INVERSE_HASH_BASE))

    def between(
        self, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        """Return the hash of each byte range `[start, end)`."""
        return (self._sums[ends] - self._sums[starts]) * self._inverse_powers[starts]

    def windows(self, length: int) -> np.ndarray:
        """Return the hash of every full sliding window of `length` bytes."""
        return self.between(slice(None, -length), slice(length, None))


@dataclass(frozen=True)
class Spans:
    """Ordered byte ranges in a block, with each span's text index and the span count per text."""

    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray
    per_text: np.ndarray

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum per-span integer values by text."""
        return np.diff(counts_to_offsets(values)[counts_to_offsets(self.per_text)])


@dataclass(frozen=True)
class TextBlock:
    """Whole texts concatenated into a byte array; text `i` is `data[bounds[i]:bounds[i + 1]]`."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes]) -> "TextBlock":
        """Build a block from the given texts."""
        return cls(
            np.frombuffer(b"".join(texts), np.uint8),
            counts_to_offsets(list(map(len, texts))),
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def texts(self) -> list[bytes]:
        """Return the individual texts as byte strings."""
        buffer = self.data.tobytes()
        bounds = self.bounds.tolist()
        return [buffer[start:end] for start, end in zip(bounds, bounds[1:])]

    def lower(self) -> "TextBlock":
        """Return a copy with ASCII letters lowercased."""
        return TextBlock(
            np.frombuffer(self.data.tobytes().lower(), np.uint8), self.bounds
        )

    def runs(self, byte_mask: np.ndarray) -> Spans:
        """Return the maximal runs of bytes in a `byte_class`, split at text boundaries."""
        is_match = byte_mask[self.data]
        continues_run = np.zeros(len(is_match) + 1, bool)
        continues_run[1:-1] = is_match[1:] & is_match[:-1]
        continues_run[self.bounds] = False
        starts = np.flatnonzero(is_match & ~continues_run[:-1])
        ends = np.flatnonzero(is_match & ~continues_run[1:]) + 1
        span_counts = np.diff(np.searchsorted(starts, self.bounds))
        return Spans(
            starts, ends, np.repeat(np.arange(len(self)), span_counts), span_counts
        )

    def words(self) -> Spans:
        """Return the word spans, delimited by ASCII whitespace."""
        return self.runs(_NOT_SPACE)

    def count(self, byte_mask: np.ndarray) -> np.ndarray:
        """Count the bytes in each text that belong to a `byte_class`."""
        return np.diff(
            np.searchsorted(np.flatnonzero(byte_mask[self.data]), self.bounds)
        )

    def code_points(self, spans: Spans) -> np.ndarray:
        """Return the length of each span in Unicode code points."""
        char_offsets = counts_to_offsets((self.data & 0xC0) != 0x80)
        return char_offsets[spans.ends] - char_offsets[spans.starts]

    def hashes(self, spans: Spans) -> np.ndarray:
        """Return a 64-bit hash of each span's bytes."""
        hashes = mix64(RollingHash(self.data).between(spans.starts, spans.ends))
        long_indices = np.flatnonzero(spans.ends - spans.starts > _LONG_SPAN)
        buffer = memoryview(self.data)
        long_spans = zip(
            spans.starts[long_indices].tolist(), spans.ends[long_indices].tolist()
        )
        hashes[long_indices] = [
            xxhash.xxh3_64_intdigest(buffer[start:end]) for start, end in long_spans
        ]
        return hashes


def iter_text_blocks(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[tuple[slice, TextBlock]]:
    """Yield `(row slice, block)` pairs of about `block_bytes` from a string or binary array."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset :][: len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)
    start = 0
    while start < len(texts):
        end = max(
            start + 1,
            int(np.searchsorted(bounds, bounds[start] + block_bytes, "right")) - 1,
        )
        block_bounds = bounds[start : end + 1]
        yield slice(start, end), TextBlock(
            data[block_bounds[0] : block_bounds[-1]], block_bounds - block_bounds[0]
        )
        start = end


def per_text(
    block_fn: Callable[[TextBlock], Mapping[str, Sequence]],
    fields: Mapping[str, pa.DataType],
    text: Column,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply `block_fn` to each block in an Arrow UDF, returning a struct of `fields` per text."""
    struct_type = pa.struct(fields)

    def process_batch(texts: pa.Array) -> pa.Array:
        chunks = [pa.array([], struct_type)]
        for _, block in iter_text_blocks(texts, block_bytes):
            values = block_fn(block)
            columns = [
                pa.array(values[field.name], field.type) for field in struct_type
            ]
            chunks.append(pa.StructArray.from_arrays(columns, fields=list(struct_type)))
        return pa.concat_arrays(chunks)

    # Mark the UDF nondeterministic so the optimizer won't re-evaluate it to filter on its result.
    return arrow_udf(process_batch, from_arrow_type(struct_type)).asNondeterministic()(
        text
    )
