"""Encode texts with a `tokenizers` definition, caching the token ids of each distinct word.

A byte-level BPE tokenizer pre-tokenizes text with a fixed regex and never merges across the resulting boundaries.
Splitting where that regex always splits therefore leaves the ids unchanged, and the pieces repeat so often that
caching their ids avoids most of the work. Other tokenizer types fall back to encoding whole texts.
"""

from __future__ import annotations

import json
import string
from collections.abc import Sequence
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

_MAX_CACHED_PIECES = 1_000_000
_MAX_CACHED_BYTES = 1 << 24
_PIECES_PER_CALL = 1024

_OTHER, _SPACE, _BREAK, _LETTER, _SIGN, _WIDE = range(6)
# UTF-8 lead bytes, excluding those that can start a whitespace character.
_MULTIBYTE_LEAD_BYTES = bytes(set(range(0xC3, 0xF5)) - {0xE1, 0xE2, 0xE3})
_BYTES_BY_CLASS = {
    _SPACE: b" ",
    _BREAK: b"\n",
    _LETTER: string.ascii_letters.encode(),
    _SIGN: b".,;:!?",
    _WIDE: _MULTIBYTE_LEAD_BYTES,
}
_BYTE_CLASSES = bytes(
    next(
        (
            byte_class
            for byte_class, members in _BYTES_BY_CLASS.items()
            if byte in members
        ),
        _OTHER,
    )
    for byte in range(256)
)


class TokenEncoder:
    """Encodes texts as packed little-endian token ids. `dtype` is uint16 if all ids fit, otherwise uint32."""

    def __init__(self, definition: str, end_id: int) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        n_ids = max(end_id, *vocabulary.values()) + 1
        self.dtype = np.dtype("<u2" if n_ids <= 1 << 16 else "<u4")
        self._end = np.array([end_id], self.dtype).tobytes()
        self._can_cut = _can_cut(json.loads(definition))
        self._token_bytes = np.zeros(n_ids, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._remembered: dict[bytes, bytes] = {}
        self._remembered_bytes = 0

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return each text's token ids, without truncation or special tokens, followed by `end_id`."""
        if not self._can_cut:
            encodings = self._tokenizer.encode_batch_fast(
                texts.to_pylist(), add_special_tokens=False
            )
            return [
                np.array(encoding.ids, self.dtype).tobytes() + self._end
                for encoding in encodings
            ]
        pieces, text_bounds = _pretokenize(texts)
        dict_encoded = pieces.dictionary_encode()
        ids = pa.array(
            self._look_up(dict_encoded.dictionary.to_numpy(False).tolist()),
            pa.large_binary(),
        ).take(dict_encoded.indices)
        _, offsets, data = ids.buffers()
        text_offsets = np.frombuffer(offsets, np.int64)[text_bounds].tolist()
        return [
            data[start:stop].to_pybytes() + self._end
            for start, stop in pairwise(text_offsets)
        ]

    def _look_up(self, pieces: list[bytes]) -> list[bytes]:
        cached_ids = list(map(self._remembered.get, pieces))
        cache_misses = [piece for piece, ids in zip(pieces, cached_ids) if ids is None]
        new_ids = [
            ids
            for batch in batched(cache_misses, _PIECES_PER_CALL)
            for ids in self._ask_library(batch)
        ]
        # Frequent words appear early, so nothing is evicted once the cache is full.
        if self._remembered_bytes < _MAX_CACHED_BYTES:
            free_slots = _MAX_CACHED_PIECES - len(self._remembered)
            self._remembered.update(zip(cache_misses[:free_slots], new_ids))
            self._remembered_bytes += sum(map(len, cache_misses[:free_slots]))
        new_ids_iter = iter(new_ids)
        return [ids or next(new_ids_iter) for ids in cached_ids]

    def _ask_library(self, pieces: Sequence[bytes]) -> list[bytes]:
        """Encode a batch of pieces in one tokenizer call, then split the ids by piece using token byte lengths."""
        words = [list(map(bytes.decode, pieces))]
        (encoding,) = self._tokenizer.encode_batch_fast(
            words, is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoding.ids, self.dtype)
        piece_ends = np.cumsum([0, *map(len, pieces)])
        offsets = (
            np.searchsorted(np.cumsum(self._token_bytes[ids]), piece_ends, "right")
            * self.dtype.itemsize
        )
        packed = ids.tobytes()
        return [packed[start:stop] for start, stop in pairwise(offsets.tolist())]


def _can_cut(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]

    def is_atomic(token: dict) -> bool:
        is_plain = token["content"].isascii() and not (
            token["lstrip"] or token["rstrip"] or token["single_word"]
        )
        return (
            is_plain
            and len(token["content"].split())
            == len(_pretokenize(pa.array([token["content"] + "a"]))[0])
            == 1
        )

    return (
        pre_tokenizer.items()
        >= {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}.items()
        and definition.get("normalizer") is None
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and all(map(is_atomic, definition["added_tokens"]))
    )


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into a flat array of pieces. Also return each text's start index, followed by the total count."""
    text_bytes = texts.cast(pa.large_binary()).to_pylist()
    data = b"".join(text_bytes)
    text_starts = np.cumsum([0, *map(len, text_bytes)])
    byte_classes = np.frombuffer(
        (b"\0" + data + b"\0\0").translate(_BYTE_CLASSES), np.uint8
    )
    prev_class = byte_classes[:-2]
    curr_class = byte_classes[1:-1]
    next_class = byte_classes[2:]
    is_boundary = ((curr_class == _SPACE) | (curr_class == _BREAK)) & (
        next_class >= _LETTER
    )
    # The lookahead from a text's last byte reads the next text, which must not split the trailing whitespace.
    is_boundary[text_starts[text_starts > 0] - 1] = False
    is_boundary |= (prev_class == _BREAK) & (curr_class >= _LETTER)
    is_boundary |= (prev_class == _LETTER) & (curr_class == _SIGN)
    is_boundary[text_starts] = True
    offsets = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, buffers
    ), np.searchsorted(offsets, text_starts)
