"""Token ids from a byte-level BPE file of the `tokenizers` library."""

import json
import os
import string
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from batledger.llm.blocks import byte_class, counts_to_offsets
from batledger.llm.units import UnitEncoder, build_id_lists

_UNITS_PER_CALL = 256

# The bytes that a white-space character can end with in UTF-8.
_WHITESPACE_FINAL_BYTES = byte_class(
    bytes(c.encode()[-1] for c in map(chr, range(0x3001)) if c.isspace())
)


def read_tokenizer(path: str) -> str:
    """The definition in a tokenizer file, which must split text the byte-level way."""
    definition = Path(path).read_text(encoding="utf-8")
    settings = json.loads(definition)
    splitter = settings["pre_tokenizer"] or {}
    is_plain = (
        splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
        and not splitter["add_prefix_space"]
        and not any(settings[step] for step in ("normalizer", "truncation", "padding"))
        and not any(
            token["lstrip"] or token["rstrip"] for token in settings["added_tokens"]
        )
    )
    if not is_plain:
        raise ValueError(f"{path} is not a plain byte-level tokenizer.")
    return definition


def build_bpe_encoder(definition: str) -> UnitEncoder:
    """An encoder that gives what `Tokenizer.encode(text, add_special_tokens=False)` does."""
    # A task owns one core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    added = {
        i: token.content.encode()
        for i, token in tokenizer.get_added_tokens_decoder().items()
    }
    sizes = np.zeros(tokenizer.get_vocab_size(), np.int64)
    for token, index in tokenizer.get_vocab().items():
        sizes[index] = len(added.get(index, token))

    def encode_units(units: pa.Array) -> pa.ListArray:
        ids = []
        for start in range(0, len(units), _UNITS_PER_CALL):
            some = (
                units.slice(start, _UNITS_PER_CALL)
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            (encoded,) = tokenizer.encode_batch_fast(
                [some], is_pretokenized=True, add_special_tokens=False
            )
            ids += encoded.ids
        ids = np.array(ids, np.int32)
        unit_starts = counts_to_offsets(pc.binary_length(units).to_numpy())
        return build_id_lists(
            np.searchsorted(counts_to_offsets(sizes[ids]), unit_starts), ids
        )

    return UnitEncoder(_safe_cuts(list(added.values())), encode_units)


def _safe_cuts(added_tokens: list[bytes]) -> np.ndarray:
    """Byte pairs that the byte-level split pattern always parts, whatever surrounds them."""
    letters = byte_class(string.ascii_letters.encode())
    cuts = np.outer(letters, byte_class(string.punctuation.encode() + b"\n"))
    # A space goes with what follows it, unless it continues a run of white space.
    cuts[~_WHITESPACE_FINAL_BYTES, ord(" ")] = True
    for token in added_tokens:
        cuts[list(token[:-1]), list(token[1:])] = False
    return cuts
