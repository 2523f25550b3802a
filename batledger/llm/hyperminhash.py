"""HyperMinHash sketches (Yu and Weber, 2020) over word shingles.

Shingle hashes are partitioned into buckets. Each bucket's register encodes its minimum hash as a
compact float: the leading-zero count and the next few bits. 0 marks an empty bucket.
"""

import numpy as np

from batledger.llm.blocks import (
    HASH_BASE,
    TextBlock,
    expand_group_indices,
    mix64,
    counts_to_offsets,
)

NUM_BUCKETS = 256
MANTISSA_BITS = 10

# With 48 bands of 5 registers, the false-negative rate at similarity 0.75 is about 2 in a million.
BANDS, BAND_REGISTERS = 48, 5

_VALUE_BITS = 53
_LEVELS = 0.5 ** np.arange(1, 31)

# The source bucket that each empty bucket probes on each densification attempt.
_DENSIFICATION_ORDER = (
    mix64(np.arange(NUM_BUCKETS**2, dtype=np.uint64))
    .reshape(NUM_BUCKETS, NUM_BUCKETS)
    .argsort(axis=0)
)
_DENSIFICATION_ORDER = _DENSIFICATION_ORDER.astype(np.uint8)


def shingle_set(text: bytes, width: int) -> set[bytes]:
    """Return distinct ASCII-lowercased `width`-word shingles; a shorter text forms one shingle."""
    words = text.lower().split()
    return set(map(b" ".join, zip(*(words[i:] for i in range(min(width, len(words)))))))


def hash_shingles(block: TextBlock, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return text indices and 64-bit hashes for each text's `shingle_set`, ordered by text."""
    block = block.lower()
    words = block.words()
    word_hashes = np.pad(block.hashes(words), (0, width))
    text_indices, positions = expand_group_indices(
        np.maximum(words.per_text - width + 1, words.per_text > 0)
    )
    starts = counts_to_offsets(words.per_text)[text_indices] + positions
    word_counts = words.per_text[text_indices]
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(width):
        hashes = hashes * HASH_BASE + word_hashes[starts + offset] * (
            offset < word_counts
        )
    hashes = mix64(hashes)
    unique_indices = np.sort(
        np.unique(hashes + text_indices.astype(np.uint64), return_index=True)[1]
    )
    return text_indices[unique_indices], hashes[unique_indices]


def build_sketches(
    text_indices: np.ndarray, hashes: np.ndarray, num_texts: int
) -> np.ndarray:
    """Build a sketch matrix with one row of registers per text."""
    min_hashes = np.ones(num_texts * NUM_BUCKETS)
    normalized_hashes = (hashes >> 64 - _VALUE_BITS | 1) * 0.5**_VALUE_BITS
    np.minimum.at(
        min_hashes,
        text_indices * NUM_BUCKETS + (hashes % NUM_BUCKETS).astype(np.int64),
        normalized_hashes,
    )
    significand, exponent = np.frexp(min_hashes)
    mantissa = ((2 * significand - 1) * 2**MANTISSA_BITS).astype(np.int32)
    return (
        ((1 - exponent) << MANTISSA_BITS | mantissa)
        .astype("<u2")
        .reshape(num_texts, NUM_BUCKETS)
    )


def lsh_band_keys(registers: np.ndarray) -> np.ndarray:
    """Return one hash per LSH band for each sketch. All sketches must be non-empty.

    Short texts would all match on their empty buckets, so sketches are densified first: empty
    buckets copy a non-empty one, using the same probe order for every text (Shrivastava, 2017).
    """
    dense = registers[:, : BANDS * BAND_REGISTERS].copy()
    text_indices, empty_buckets = np.nonzero(dense == 0)
    for source_buckets in _DENSIFICATION_ORDER:
        fill_values = dense[text_indices, empty_buckets] = registers[
            text_indices, source_buckets[empty_buckets]
        ]
        text_indices = text_indices[fill_values == 0]
        empty_buckets = empty_buckets[fill_values == 0]
    keys = mix64(np.arange(1, BANDS + 1, dtype=np.uint64))
    for offset in range(BAND_REGISTERS):
        keys = mix64(keys + dense[:, offset::BAND_REGISTERS])
    return keys.view(np.int64)


def estimate_similarity(
    sketch: np.ndarray, size: int, other_sketches: np.ndarray, other_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the estimated Jaccard similarity to each other sketch and the bucket counts used.

    Different hashes can truncate to the same register value, so the number of collisions expected
    for disjoint sets of these sizes is subtracted from the match count.
    """
    is_occupied = (other_sketches | sketch) != 0
    bucket_counts = is_occupied.sum(axis=1)
    match_counts = ((other_sketches == sketch) & is_occupied).sum(axis=1)
    return (
        match_counts - expected_collisions(size, other_sizes)
    ) / bucket_counts, bucket_counts


def expected_collisions(size: int, other_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions between disjoint sets.

    A bucket's minimum hash is exponentially distributed. Each leading-zero count covers the
    hashes in `[level, 2 * level)`, in bins of width `level / 2^MANTISSA_BITS`.
    """
    rate = size / NUM_BUCKETS
    other_rates = other_sizes / NUM_BUCKETS
    survival_probs = np.exp(-np.outer(rate + other_rates, _LEVELS))
    mean_bin_widths = (survival_probs - survival_probs**2) @ _LEVELS / 2**MANTISSA_BITS
    return NUM_BUCKETS * rate * other_rates / (rate + other_rates) * mean_bin_widths
