"""Tokenize batches of texts into flat arrays, avoiding the overhead of one Python object per word."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_TEXT_SEPARATOR = b" " * 8
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)
_SPACES = string.whitespace.encode()
_LETTERS = string.ascii_letters.encode() + bytes(range(0x80, 0x100))
_ALPHANUMERIC = _LETTERS + string.digits.encode()
_IS_NON_WHITESPACE = bytes(byte not in _SPACES for byte in range(256))
_BYTE_CLASSES = bytes(
    0 if byte in _SPACES else 1 if byte in _ALPHANUMERIC else 2 for byte in range(256)
)


@dataclass(frozen=True)
class TokenizedTexts:
    """A tokenized batch: word `w` is `data[starts[w]:ends[w]]`, and text `t` spans words `bounds[t]:bounds[t + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word values within each text."""
        return np.bincount(self.owners, values, len(self.counts))

    def at_every_byte(self, dtype: str) -> np.ndarray:
        """Return a strided view of `data` with one `dtype` integer starting at each byte offset."""
        return np.ndarray(
            len(self.data) - np.dtype(dtype).itemsize + 1, dtype, self.data, strides=1
        )

    def strings(self) -> pa.Array:
        """Return the words as an Arrow string array."""
        offsets = np.stack([self.starts, self.ends], axis=1).ravel()
        buffers = [None, pa.py_buffer(np.append(0, offsets)), pa.py_buffer(self.data)]
        gaps_and_words = pa.Array.from_buffers(pa.large_string(), len(offsets), buffers)
        return gaps_and_words.take(np.arange(1, len(offsets), 2))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, computed in 8-byte blocks."""
        blocks = self.at_every_byte("<u8")
        lengths = self.ends - self.starts
        hashes = splitmix64(
            blocks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        ) + lengths.view(np.uint64)
        long_words = np.flatnonzero(lengths > 8)
        n_extra_blocks = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, n_extra_blocks)
        offset = 8 * (index_within_groups(n_extra_blocks) + 1)
        block = (
            blocks[self.starts[word_idx] + offset]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - offset, 8)]
        )
        np.add.at(
            hashes, word_idx, combine_hashes(splitmix64(block), offset.view(np.uint64))
        )
        return splitmix64(hashes)


def split_on_whitespace(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace, without normalization."""
    data, offsets = _concatenate(texts)
    return _split_byte_runs(data, offsets, _IS_NON_WHITESPACE)


def split_words_and_symbols(texts: pa.Array) -> TokenizedTexts:
    """Split texts into alphanumeric runs and runs of ASCII symbols, without normalization."""
    data, offsets = _concatenate(texts)
    return _split_byte_runs(data, offsets, _BYTE_CLASSES)


def split_by_word_bytes(texts: pa.Array, word_bytes: bytes) -> TokenizedTexts:
    """Split texts into runs of `word_bytes`, without normalization. `word_bytes` must not contain a space."""
    data, offsets = _concatenate(texts)
    return _split_byte_runs(
        data, offsets, bytes(byte in word_bytes for byte in range(256))
    )


def split_normalized(texts: pa.Array, digits: bool = True) -> TokenizedTexts:
    """Split texts into lowercase runs of letters and, optionally, digits. All other bytes in `data` become spaces."""
    data, offsets = _concatenate(pc.utf8_lower(texts))
    word_bytes = _ALPHANUMERIC if digits else _LETTERS
    normalized = bytearray(
        data.translate(
            bytes(byte if byte in word_bytes else 0x20 for byte in range(256))
        )
    )
    _blank_unicode_punctuation(np.frombuffer(normalized, np.uint8))
    return _split_byte_runs(normalized, offsets, _IS_NON_WHITESPACE)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def combine_hashes(hashes: np.ndarray, *others: np.ndarray) -> np.ndarray:
    """Combine hash arrays element-wise into one. The result depends on argument order."""
    for other in others:
        hashes = hashes * _ODD_MULTIPLIER + other
    return splitmix64(hashes)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the n-gram of `width` words starting at each word. Callers must skip n-grams that cross a text boundary."""
    padded = np.concatenate([hashes, np.zeros(width - 1, np.uint64)])
    return combine_hashes(
        *(padded[offset : offset + len(hashes)] for offset in range(width))
    )


def index_within_groups(sizes: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its group, given the sizes of consecutive groups."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def _concatenate(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    parts = texts.cast(pa.large_binary()).to_pylist()
    return _TEXT_SEPARATOR.join([b"", *parts, b""]), np.cumsum(
        [0, *(len(part) + len(_TEXT_SEPARATOR) for part in parts)]
    )


def _split_byte_runs(
    data: bytes | bytearray, offsets: np.ndarray, class_table: bytes
) -> TokenizedTexts:
    byte_classes = np.frombuffer(data.translate(class_table), np.uint8)
    boundaries = np.flatnonzero(byte_classes[1:] != byte_classes[:-1]) + 1
    start_indices = np.flatnonzero(byte_classes[boundaries] != 0)
    starts = boundaries[start_indices]
    return TokenizedTexts(
        np.frombuffer(data, np.uint8),
        starts,
        boundaries[start_indices + 1],
        np.searchsorted(starts, offsets),
    )


def _blank_unicode_punctuation(data: np.ndarray) -> None:
    """Overwrite UTF-8 symbols, quotes, dashes and spaces (U+0080-00BF, U+2000-207F, U+3000-303F) with ASCII spaces."""
    lead_offsets = np.flatnonzero(data >= 0xC2)
    prefixes = data[lead_offsets].astype(np.uint16) << 8 | data[lead_offsets + 1]
    data[lead_offsets[prefixes >> 8 == 0xC2, None] + np.arange(2)] = 0x20
    data[
        lead_offsets[np.isin(prefixes, (0xE280, 0xE281, 0xE380)), None] + np.arange(3)
    ] = 0x20
