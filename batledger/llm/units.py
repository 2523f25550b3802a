"""Per-task caching that avoids tokenizing the same unit of text repeatedly.

Every tokenizer has boundaries that no token can span. Splitting on them yields word-like units
that repeat frequently, and a text's token ids are the concatenation of its units' ids.
"""

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from batledger.llm.blocks import TextBlock

UNIT_BLOCK_BYTES = 1 << 22

_CACHE_BYTES = 1 << 25


def get_tokenizer_path(name: str) -> str:
    """Return the path of a file in the `TOKENIZER_DIR` directory."""
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def build_id_lists(offsets: np.ndarray, ids: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array of int32 ids from offsets and flat values."""
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), pa.array(ids, pa.int32())
    )


class UnitEncoder:
    """Encodes texts using a size-bounded cache of tokenized units.

    `can_split[a, b]` is true if a text may be split between bytes `a` and `b`. `encode_units`
    returns the token ids of uncached units.
    """

    def __init__(
        self, can_split: np.ndarray, encode_units: Callable[[pa.Array], pa.ListArray]
    ) -> None:
        self._cuts = can_split.ravel()
        self._encode_units = encode_units
        self._forget()

    def encode(self, block: TextBlock) -> pa.ListArray:
        """Return the token ids of each text in a block."""
        if self._units.nbytes + self._ids.nbytes > _CACHE_BYTES:
            self._forget()
        data = block.data
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._cuts[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[block.bounds] = True
        boundaries = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
        units = pa.Array.from_buffers(
            pa.large_string(), len(boundaries) - 1, buffers
        ).dictionary_encode()
        ids = self._ids_of(units.dictionary).take(units.indices)
        return build_id_lists(
            ids.offsets.to_numpy()[np.searchsorted(boundaries, block.bounds)],
            ids.values,
        )

    def _ids_of(self, distinct_units: pa.Array) -> pa.ListArray:
        cache_idx = (
            pc.index_in(distinct_units, self._units).fill_null(-1).to_numpy().copy()
        )
        is_cache_miss = cache_idx < 0
        if is_cache_miss.any():
            new_units = distinct_units.filter(is_cache_miss)
            cache_idx[is_cache_miss] = len(self._units) + np.arange(len(new_units))
            self._units = pa.concat_arrays([self._units, new_units])
            self._ids = pa.concat_arrays([self._ids, self._encode_units(new_units)])
        return self._ids.take(cache_idx)

    def _forget(self) -> None:
        self._units = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.list_(pa.int32()))
