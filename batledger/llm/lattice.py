"""Segmentation of text into vocabulary pieces using a suffix array.

The text is indexed once. Two binary searches per piece find the range of suffixes that start with
it, giving all its occurrences. These form the edges of a lattice, which are sorted by position
and relaxed in that order. The path is then recovered by backtracking from the end.

A unigram model relaxes edges by score (Viterbi). A BPE model has no additive score, but its output
is the only path on which every adjacent pair of pieces is unchanged when encoded in isolation.
For BPE, an edge is therefore accepted if it passes that check against the preceding edge.
"""

import math
from collections.abc import Iterable, Iterator, Mapping
from itertools import pairwise

import numpy as np

from batledger.llm.blocks import expand_group_indices

# Delimits the units in a batch. A lone surrogate never occurs in a text or vocabulary piece.
SEPARATOR = "\ud800"

# The lattice entry for out-of-vocabulary characters.
_UNKNOWN_SYMBOL = 0

Edges = Iterable[tuple[int, int, int]]


class PieceLattice:
    """A model's vocabulary pieces and scores, prepared for suffix array lookup."""

    def __init__(self, scores: Mapping[str, float], by_merges: bool) -> None:
        self._scores = dict(scores)
        self._by_merges = by_merges
        alphabet = sorted(set("".join(scores)))
        multichar_pieces = [piece for piece in scores if len(piece) > 1]
        if by_merges:
            self._histories = {
                piece: self._history(piece) for piece in [*alphabet, *multichar_pieces]
            }
            multichar_pieces = [
                piece for piece in multichar_pieces if self._histories[piece]
            ]
        self._alphabet = _code_points("".join(alphabet))
        self._entries = [SEPARATOR, *alphabet, *multichar_pieces]
        self._lengths = np.array([len(entry) for entry in self._entries], np.int32)
        self._symbol = np.dtype(">u2" if len(alphabet) < 0xFFF0 else ">u4")

        # Pad each piece with the min and max symbols to bound the suffixes that start with it.
        entry_ids, positions = expand_group_indices(self._lengths)
        search_bounds = np.zeros(
            (2, len(self._entries), self._lengths.max()), self._symbol
        )
        search_bounds[1] = np.iinfo(self._symbol).max
        search_bounds[:, entry_ids, positions] = self._symbols("".join(self._entries))
        self._lowest, self._highest = map(_as_byte_strings, search_bounds)
        self._neighbours: dict[int, bool] = {}

    def segment(self, text: str) -> list[str]:
        """Split text into ordered pieces. Each out-of-vocabulary character is its own piece."""
        relax = self._relax_by_merges if self._by_merges else self._relax_by_score
        backpointers = relax(self._edges(text), len(text))
        lengths = self._lengths.tolist()
        pieces = []
        end = len(text)
        while end:
            start = end - lengths[backpointers[end]]
            pieces.append(text[start:end])
            end = start
        return pieces[::-1]

    def _symbols(self, text: str) -> np.ndarray:
        """Map characters to compact symbol IDs, reserving 0 for end of text and 1 for unknown."""
        code_points = _code_points(text)
        is_known = np.isin(code_points, self._alphabet)
        return np.where(is_known, np.searchsorted(self._alphabet, code_points) + 2, 1)

    def _edges(self, text: str) -> Iterator[tuple[int, int, int]]:
        """Return `(start, end, entry_id)` for every match, sorted by end and then longest first."""
        max_length = self._lengths.max()
        symbols = np.pad(self._symbols(text), (0, max_length)).astype(self._symbol)
        suffixes = _as_byte_strings(
            np.lib.stride_tricks.sliding_window_view(symbols, max_length)
        )
        suffix_array = np.argsort(suffixes)
        sorted_suffixes = suffixes[suffix_array]
        range_starts = np.searchsorted(sorted_suffixes, self._lowest, "left")
        entry_ids, offsets = expand_group_indices(
            np.searchsorted(sorted_suffixes, self._highest, "right") - range_starts
        )
        starts = suffix_array[range_starts[entry_ids] + offsets]
        ends = starts + self._lengths[entry_ids]
        order = np.argsort(ends << 32 | starts)
        return zip(*(memoryview(column[order]) for column in (starts, ends, entry_ids)))

    def _relax_by_score(self, edges: Edges, text_length: int) -> list[int]:
        """Return the last entry on the highest-scoring path to each position."""
        unknown_score = min(self._scores.values()) - 10
        entry_scores = [
            self._scores.get(entry, unknown_score) for entry in self._entries
        ]
        best_scores = [0.0] + [-math.inf] * text_length
        backpointers = [_UNKNOWN_SYMBOL] * (text_length + 1)
        for start, end, entry_id in edges:
            if (score := best_scores[start] + entry_scores[entry_id]) > best_scores[
                end
            ]:
                best_scores[end], backpointers[end] = score, entry_id
        return backpointers

    def _relax_by_merges(self, edges: Edges, text_length: int) -> list[int]:
        """Return the last entry in the BPE segmentation of each prefix of the text."""
        if len(self._neighbours) > 1 << 19:
            self._neighbours.clear()
        pair_cache = self._neighbours
        num_entries = len(self._entries)
        backpointers = [_UNKNOWN_SYMBOL] + [None] * text_length
        for start, end, entry_id in edges:
            if backpointers[end] is None:
                pair_key = backpointers[start] * num_entries + entry_id
                is_valid_pair = pair_cache.get(pair_key)
                if is_valid_pair is None:
                    is_valid_pair = pair_cache[pair_key] = self._stay_apart(
                        backpointers[start], entry_id
                    )
                if is_valid_pair:
                    backpointers[end] = entry_id
        return backpointers

    def _history(self, piece: str) -> list[tuple[str, str, float]]:
        """Return `(first part, last part, next merge score)` for each BPE merge step of a piece.

        The result is empty if the piece is unreachable through merges.
        """
        parts, steps = list(piece), []
        while len(parts) > 1:
            scores = [self._scores.get(a + b, -math.inf) for a, b in pairwise(parts)]
            best_score = max(scores)
            if best_score == -math.inf:
                return []
            steps.append((parts[0], parts[-1], best_score))
            merge_index = scores.index(best_score)
            parts[merge_index : merge_index + 2] = [
                parts[merge_index] + parts[merge_index + 1]
            ]
        return [*steps, (piece, piece, -math.inf)]

    def _stay_apart(self, left: int, right: int) -> bool:
        """Check that no BPE merge crosses the boundary between two adjacent entries.

        Replays both merge histories, highest score first and leftmost on ties.
        """
        if _UNKNOWN_SYMBOL in (left, right):
            return True
        left_history = self._histories[self._entries[left]]
        right_history = self._histories[self._entries[right]]
        i = j = 0
        while True:
            (_, left_suffix, left_score), (right_prefix, _, right_score) = (
                left_history[i],
                right_history[j],
            )
            boundary_score = self._scores.get(left_suffix + right_prefix, -math.inf)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == -math.inf:
                return True
            i, j = (i + 1, j) if left_score >= right_score else (i, j + 1)


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")


def _as_byte_strings(rows: np.ndarray) -> np.ndarray:
    """Convert rows of big-endian symbols to byte strings so NumPy sorts and searches whole rows."""
    return np.ascontiguousarray(rows).view(f"S{rows.shape[1] * rows.itemsize}").ravel()
