"""Reader and writer for the Zstandard seekable format.

A file consists of independent frames followed by a skippable frame that holds the seek table of frame sizes. Any
Zstandard tool can decompress the file as a whole.
"""

from __future__ import annotations

import struct
from itertools import accumulate

import pyarrow as pa
import zstandard

# Magic numbers and struct layouts from the format specification.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_TABLE_HEADER_FORMAT = "<II"
_ENTRY_FORMAT = "<II"
_FOOTER_FORMAT = "<IBI"


class SeekableWriter:
    """Writes records into frames of about `frame_bytes` uncompressed bytes. A record never spans frames."""

    def __init__(self, stream: pa.NativeFile, frame_bytes: int, level: int) -> None:
        self.n_bytes = 0
        self._stream = stream
        self._frame_bytes = frame_bytes
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._entries: list[bytes] = []
        self._frame = bytearray()

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and its offset within the decompressed frame."""
        position = len(self._entries), len(self._frame)
        self._frame += record
        if len(self._frame) >= self._frame_bytes:
            self._end_frame()
        return position

    def finish(self) -> None:
        """Flush the last frame and write the seek table."""
        if self._frame:
            self._end_frame()
        seek_table = b"".join(self._entries) + struct.pack(
            _FOOTER_FORMAT, len(self._entries), 0, _SEEKABLE_MAGIC
        )
        self._stream.write(
            struct.pack(_TABLE_HEADER_FORMAT, _SKIPPABLE_MAGIC, len(seek_table))
            + seek_table
        )

    def _end_frame(self) -> None:
        compressed = self._compressor.compress(self._frame)
        self._stream.write(compressed)
        self._entries.append(
            struct.pack(_ENTRY_FORMAT, len(compressed), len(self._frame))
        )
        self.n_bytes += len(compressed)
        self._frame.clear()


class SeekableReader:
    """Provides random access to the frames of a file written by `SeekableWriter`, using its seek table."""

    def __init__(self, file: pa.NativeFile) -> None:
        table_end = file.size() - struct.calcsize(_FOOTER_FORMAT)
        self.n_frames, flags, magic = struct.unpack(
            _FOOTER_FORMAT, file.read_at(struct.calcsize(_FOOTER_FORMAT), table_end)
        )
        if magic != _SEEKABLE_MAGIC or flags:
            raise ValueError(
                "The file does not end with a plain seek table; it may have been cut off."
            )
        table_bytes = self.n_frames * struct.calcsize(_ENTRY_FORMAT)
        entries = struct.iter_unpack(
            _ENTRY_FORMAT, file.read_at(table_bytes, table_end - table_bytes)
        )
        self._offsets = [
            0,
            *accumulate(compressed_size for compressed_size, _ in entries),
        ]
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()

    def frame(self, index: int) -> bytes:
        """Decompress the frame at `index` and verify its checksum."""
        start, end = self._offsets[index : index + 2]
        return self._decompressor.decompress(self._file.read_at(end - start, start))
