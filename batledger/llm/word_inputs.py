"""Word and character n-gram input features for the toxicity network."""

import string
from dataclasses import dataclass

import numpy as np

from batledger.llm.blocks import (
    RollingHash,
    Spans,
    TextBlock,
    byte_class,
    expand_group_indices,
    mix64,
    counts_to_offsets,
)

NGRAM_SIZES = (4, 5, 6)
TABLE_ROWS, TABLE_COLUMNS = 4096, 3

# The word and its character n-grams each contribute a cue weight and an embedding vector.
INPUT_SIZE = 2 * (1 + TABLE_COLUMNS)
CUE_INPUTS = slice(2)

_WORD_CHARS = byte_class(
    (string.ascii_letters + string.digits).encode() + bytes(range(0x80, 0x100))
)


@dataclass(frozen=True)
class Words:
    """The lowercased words of a block, dictionary-encoded as word ids in `entry`.

    Word id `i` has the hash `wholes[i]` and the n-gram hashes in `grams` whose `gram_entry` is `i`.
    """

    block: TextBlock
    spans: Spans
    entry: np.ndarray
    wholes: np.ndarray
    grams: np.ndarray
    gram_entry: np.ndarray

    @classmethod
    def of(cls, block: TextBlock) -> "Words":
        """Split on whitespace and punctuation, then hash each distinct word and its n-grams."""
        block = _normalize_block(block)
        spans = block.runs(_WORD_CHARS)
        word_hashes, word_ids = np.unique(block.hashes(spans), return_inverse=True)
        span_idx = np.empty(len(word_hashes), np.int64)
        span_idx[word_ids] = np.arange(len(word_ids))

        # Pad each distinct word with a space on both sides to mark word boundaries.
        word_lengths = (spans.ends - spans.starts)[span_idx]
        starts = counts_to_offsets(word_lengths + 2)
        padded = np.full(starts[-1], ord(" "), np.uint8)
        word_idx, offsets = expand_group_indices(word_lengths)
        padded[starts[word_idx] + 1 + offsets] = block.data[
            spans.starts[span_idx][word_idx] + offsets
        ]
        rolling_hash = RollingHash(padded)
        ngram_hashes = []
        ngram_word_ids = []
        for size in NGRAM_SIZES:
            word_idx, offsets = expand_group_indices(
                np.maximum(word_lengths + 3 - size, 0)
            )
            ngram_starts = starts[word_idx] + offsets
            ngram_hashes.append(
                mix64(~rolling_hash.between(ngram_starts, ngram_starts + size))
            )
            ngram_word_ids.append(word_idx)
        ngram_hashes = np.concatenate(ngram_hashes).view(np.int64)
        return cls(
            block,
            spans,
            word_ids,
            word_hashes.view(np.int64),
            ngram_hashes,
            np.concatenate(ngram_word_ids),
        )

    def features(self) -> tuple[np.ndarray, np.ndarray]:
        """Return all word and n-gram hashes, and the word id of each."""
        return (
            np.r_[self.wholes, self.grams],
            np.r_[np.arange(len(self.wholes)), self.gram_entry],
        )

    def uses(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (word id, text index) pairs, sorted by word id."""
        pairs = np.sort(self.entry * len(self.block) + self.spans.text)
        return np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], len(self.block))


@dataclass(frozen=True)
class Embeddings:
    """Weights for the sorted `cues`, and hashed embedding `tables` for words and n-grams."""

    cues: np.ndarray
    cue_weights: np.ndarray
    tables: dict[str, np.ndarray]

    @classmethod
    def starting_from(cls, cues: np.ndarray, weights: np.ndarray) -> "Embeddings":
        """Create embeddings with the given cue weights and zero-initialized tables."""
        shape = TABLE_COLUMNS, TABLE_ROWS
        return cls(
            cues,
            weights,
            {name: np.zeros(shape, np.float32) for name in ("word", "chars")},
        )

    def cue_inputs(self, words: Words) -> np.ndarray:
        """Return the word's cue weight and summed n-gram cue weights, one column per word id."""
        weights = np.r_[self.cue_weights, 0]
        ngram_weights = weights[find_cue_indices(self.cues, words.grams)]
        return np.stack(
            [
                weights[find_cue_indices(self.cues, words.wholes)],
                _sum_per_entry(words, ngram_weights),
            ]
        )

    def inputs(self, words: Words) -> np.ndarray:
        """Return a column of `INPUT_SIZE` features per word id, then a zero column for padding."""
        buckets = words.grams % TABLE_ROWS
        scale = _ngram_scale(words)
        char_embeddings = [
            _sum_per_entry(words, column[buckets]) * scale
            for column in self.tables["chars"]
        ]
        word_embeddings = self.tables["word"][:, words.wholes % TABLE_ROWS]
        features = np.vstack(
            [self.cue_inputs(words), word_embeddings, *char_embeddings],
            dtype=np.float32,
        )
        return np.pad(features, ((0, 0), (0, 1)))

    def gradients(self, words: Words, d_inputs: np.ndarray) -> dict[str, np.ndarray]:
        """Backpropagate the gradient of `inputs` to the embedding tables."""
        d_word, d_chars = np.split(d_inputs[CUE_INPUTS.stop :, :-1], 2)
        d_ngrams = (d_chars * _ngram_scale(words))[:, words.gram_entry]
        return {
            name: np.stack(
                [np.bincount(hashes % TABLE_ROWS, grad, TABLE_ROWS) for grad in grads]
            )
            for name, hashes, grads in (
                ("word", words.wholes, d_word),
                ("chars", words.grams, d_ngrams),
            )
        }


def find_cue_indices(cues: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the index of each hash in the sorted `cues`, or -1 if absent."""
    # Few hashes are cues, so prefiltering on the low 16 bits avoids most binary searches.
    prefilter = np.zeros(1 << 16, bool)
    prefilter[cues & 0xFFFF] = True
    candidates = np.flatnonzero(prefilter[hashes & 0xFFFF])
    positions = np.minimum(np.searchsorted(cues, hashes[candidates]), len(cues) - 1)
    cue_idx = np.full(len(hashes), -1)
    cue_idx[candidates] = np.where(cues[positions] == hashes[candidates], positions, -1)
    return cue_idx


def _normalize_block(block: TextBlock) -> TextBlock:
    """Lowercase ASCII and replace U+2000 to U+203F (quotes, dashes, spaces) with ASCII spaces."""
    data = block.lower().data.copy()
    punctuation_starts = np.flatnonzero((data[:-2] == 0xE2) & (data[1:-1] == 0x80))
    data[punctuation_starts[:, None] + np.arange(3)] = ord(" ")
    return TextBlock(data, block.bounds)


def _sum_per_entry(words: Words, ngram_values: np.ndarray | None) -> np.ndarray:
    return np.bincount(words.gram_entry, ngram_values, len(words.wholes))


def _ngram_scale(words: Words) -> np.ndarray:
    return 1 / np.maximum(_sum_per_entry(words, None), 1)
