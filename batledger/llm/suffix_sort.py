"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004), vectorized across groups.

Multikey quicksort resolves most suffixes within their first few bytes. It is slow on long common
prefixes, so the remaining groups are sorted with blind tries, which compare each suffix with just
one other. Every numpy call advances all unfinished groups by one step.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from batledger.llm.blocks import expand_group_indices, counts_to_offsets

SHALLOW_BYTES = 16

# Maximum group size for a blind trie. Quicksort keeps partitioning larger groups.
TRIE_SUFFIXES = 128

_WORD_BYTES = 8
_LEADING_ZEROS = np.array([8 - byte.bit_length() for byte in range(256)])


def rank_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    depth: int,
    bucket_sizes: np.ndarray | None = None,
) -> np.ndarray:
    """Return each suffix's rank in the suffix array, comparing only the first `depth` bytes.

    Tied suffixes share the minimum rank, so a stable `argsort` of the result is the suffix array.
    Every suffix must have at least `depth` bytes. With `bucket_sizes`, consecutive buckets of
    `starts` are sorted independently.
    """
    sizes = np.array([len(starts)]) if bucket_sizes is None else bucket_sizes
    ranks = np.repeat(counts_to_offsets(sizes)[:-1], sizes)
    deep_idx = _multikey_quicksort(data, starts, depth, ranks)
    if len(deep_idx):
        deep_idx = deep_idx[np.argsort(ranks[deep_idx], kind="stable")]
        _, group_sizes = np.unique(ranks[deep_idx], return_counts=True)
        ranks[deep_idx] += _BlindTries(
            data, starts[deep_idx], depth, group_sizes
        ).places()
    return ranks


def _multikey_quicksort(
    data: np.ndarray, starts: np.ndarray, depth: int, ranks: np.ndarray
) -> np.ndarray:
    """Refine `ranks` in place, eight bytes at a time. Return the indices left for trie sorting."""
    padded = np.concatenate([data, np.zeros(_WORD_BYTES, np.uint8)])
    words = np.ndarray(len(data), ">u8", padded, strides=(1,)).astype(np.uint64)
    n_suffixes = len(starts)
    pivots = np.empty(n_suffixes, np.uint64)
    # The last key written becomes its group's pivot, so permuting the order randomizes the pivot.
    active = np.random.default_rng(0).permutation(n_suffixes)
    matched_bytes = np.zeros(n_suffixes, np.int64)
    deep_chunks = [active[:0]]
    while len(active):
        group = ranks[active]
        excess_bits = 8 * np.maximum(matched_bytes + _WORD_BYTES - depth, 0)
        keys = words[starts[active] + matched_bytes] >> excess_bits.astype(np.uint64)
        pivots[group] = keys
        pivot = pivots[group]
        is_equal, is_greater = keys == pivot, keys > pivot
        n_less = np.bincount(group[keys < pivot], minlength=n_suffixes)[group]
        n_equal = np.bincount(group[is_equal], minlength=n_suffixes)[group]
        group += n_less * (is_equal | is_greater) + n_equal * is_greater
        ranks[active] = group
        matched_bytes += _WORD_BYTES * is_equal

        group_size = np.bincount(group)[group]
        is_unresolved = (group_size > 1) & (matched_bytes < depth)
        is_deep = (
            is_unresolved
            & (matched_bytes >= SHALLOW_BYTES)
            & (group_size <= TRIE_SUFFIXES)
        )
        deep_chunks.append(active[is_deep])
        is_unresolved &= ~is_deep
        active = active[is_unresolved]
        matched_bytes = matched_bytes[is_unresolved]
    return np.concatenate(deep_chunks)


class _BlindTries:
    """One binary blind trie per group of suffixes. A node stores only the bit position it tests.

    Inserting suffix `i` may create node `i`. A link holds a node, or `~i` for the leaf of suffix
    `i`. Links `2 * i` and `2 * i + 1` are the children of node `i`; root links are stored last.
    """

    def __init__(
        self, data: np.ndarray, starts: np.ndarray, depth: int, sizes: np.ndarray
    ) -> None:
        self._data, self._starts = data, starts
        self._prefixes = sliding_window_view(data, depth)
        group_starts = counts_to_offsets(sizes)[:-1]
        self._root = 2 * len(starts) + expand_group_indices(sizes)[0]
        self._links = np.concatenate(
            [np.zeros(2 * len(starts), np.int64), ~group_starts]
        )
        self._tested_bit = np.zeros(len(starts), np.int64)
        for offset in range(1, sizes.max()):
            group_starts = group_starts[sizes > offset]
            sizes = sizes[sizes > offset]
            self._insert(group_starts + offset)

    def places(self) -> np.ndarray:
        """Return each suffix's rank in its group: the number of smaller suffixes to its left."""
        ranks = np.zeros(len(self._starts), np.int64)
        active = np.arange(len(ranks))
        node = self._links[self._root]
        while (is_internal := node >= 0).any():
            active = active[is_internal]
            node = node[is_internal]
            branch = self._bit(active, self._tested_bit[node])
            ranks[active] += (
                branch * np.bincount(node[branch == 0], minlength=len(ranks))[node]
            )
            node = self._links[2 * node + branch]
        return ranks

    def _insert(self, suffixes: np.ndarray) -> None:
        """Insert one suffix into each of several tries. Duplicates share the existing leaf."""
        leaf = ~self._links[self._descend(suffixes, np.full(len(suffixes), np.inf))]
        prefix_xor = (
            self._prefixes[self._starts[suffixes]] ^ self._prefixes[self._starts[leaf]]
        )
        byte_idx = (prefix_xor != 0).argmax(axis=1)
        diff_bits = prefix_xor[np.arange(len(suffixes)), byte_idx]
        suffixes = suffixes[diff_bits != 0]
        critical_bit = (8 * byte_idx + _LEADING_ZEROS[diff_bits])[diff_bits != 0]

        link = self._descend(suffixes, critical_bit)
        branch = self._bit(suffixes, critical_bit)
        self._tested_bit[suffixes] = critical_bit
        self._links[2 * suffixes + branch] = ~suffixes
        self._links[2 * suffixes + 1 - branch] = self._links[link]
        self._links[link] = suffixes

    def _descend(self, suffixes: np.ndarray, stop_bit: np.ndarray) -> np.ndarray:
        """Return the first link on each suffix's path to a leaf or a node at or past `stop_bit`."""
        link = self._root[suffixes]
        active = np.arange(len(suffixes))
        while len(active):
            node = self._links[link[active]]
            should_descend = (node >= 0) & (self._tested_bit[node] < stop_bit[active])
            active = active[should_descend]
            node = node[should_descend]
            link[active] = 2 * node + self._bit(
                suffixes[active], self._tested_bit[node]
            )
        return link

    def _bit(self, suffixes: np.ndarray, bit_idx: np.ndarray) -> np.ndarray:
        return (
            self._data[self._starts[suffixes] + (bit_idx >> 3)] >> (7 - (bit_idx & 7))
            & 1
        )
