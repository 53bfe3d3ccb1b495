"""Read and write Zstandard seekable files: independent frames, then a seek table with checksums.

The seek table is a skippable frame, so ``zstd -d`` outputs the concatenated frame contents.
"""

import struct
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

# Magic numbers, checksum flag and binary layouts of the seekable format.
_METADATA_MAGIC = 0x184D2A50
_SEEK_TABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80
_SKIPPABLE_HEADER = struct.Struct("<II")
_SEEK_ENTRY_DTYPE = np.dtype([("stored", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
_FOOTER = struct.Struct("<IBI")


class DamagedFileError(ValueError):
    """Raised when a file's seek table or one of its frames is corrupt."""


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


def _build_skippable_frame(magic: int, content: bytes) -> bytes:
    return _SKIPPABLE_HEADER.pack(magic, len(content)) + content


class FrameWriter:
    """Appends frames to an open file."""

    def __init__(self, sink: BinaryIO, level: int) -> None:
        self._sink = sink
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._entries: list[tuple[int, int, int]] = []

    def add(self, content: bytes) -> None:
        """Compress and write one frame."""
        frame = self._compressor.compress(content)
        self._sink.write(frame)
        self._entries.append((len(frame), len(content), _checksum(content)))

    def finish(self, metadata: bytes) -> None:
        """Write the metadata as a skippable frame, followed by the seek table."""
        compressed = zstandard.ZstdCompressor(write_checksum=True).compress(metadata)
        frame = _build_skippable_frame(_METADATA_MAGIC, compressed)
        entries = np.array(
            [*self._entries, (len(frame), 0, _checksum(b""))], _SEEK_ENTRY_DTYPE
        )
        footer = _FOOTER.pack(len(entries), _CHECKSUM_FLAG, _SEEKABLE_MAGIC)
        self._sink.write(
            frame
            + _build_skippable_frame(_SEEK_TABLE_MAGIC, entries.tobytes() + footer)
        )


class FrameReader:
    """Provides random access to the frames of an open file written by ``FrameWriter``."""

    def __init__(self, source: BinaryIO, name: str) -> None:
        self._source = source
        self._name = name
        self._decompressor = zstandard.ZstdDecompressor()
        table_end = source.seek(0, 2) - _FOOTER.size
        num_frames, _, magic = _FOOTER.unpack(self._read(table_end, _FOOTER.size))
        if magic != _SEEKABLE_MAGIC:
            raise DamagedFileError(f"{name} does not end in a seek table")
        table_size = num_frames * _SEEK_ENTRY_DTYPE.itemsize
        self._entries = np.frombuffer(
            self._read(table_end - table_size, table_size), _SEEK_ENTRY_DTYPE
        )
        self._bounds = [0, *np.cumsum(self._entries["stored"], dtype=np.int64).tolist()]
        if self._bounds[-1] + _SKIPPABLE_HEADER.size + table_size != table_end:
            raise DamagedFileError(f"the seek table of {name} does not fit the file")

    def _read(self, start: int, size: int) -> bytes:
        if start < 0:
            raise DamagedFileError(f"{self._name} is cut short")
        self._source.seek(start)
        return self._source.read(size)

    def _decompress(self, frame: bytes) -> bytes:
        try:
            return self._decompressor.decompress(frame)
        except zstandard.ZstdError as error:
            raise DamagedFileError(f"{self._name} holds an unreadable frame") from error

    def sizes(self) -> np.ndarray:
        """Return the decompressed size of each data frame."""
        return self._entries["size"][:-1].astype(np.int64)

    def note(self) -> bytes:
        """Return the metadata written by ``FrameWriter.finish``."""
        start = self._bounds[-2] + _SKIPPABLE_HEADER.size
        return self._decompress(self._read(start, self._bounds[-1] - start))

    def frames(self, start: int, stop: int) -> list[bytes]:
        """Fetch consecutive frames in one read, decompress them and verify their checksums."""
        base_offset = self._bounds[start]
        compressed = self._read(base_offset, self._bounds[stop] - base_offset)
        contents = [
            self._decompress(
                compressed[
                    self._bounds[i] - base_offset : self._bounds[i + 1] - base_offset
                ]
            )
            for i in range(start, stop)
        ]
        if (
            list(map(_checksum, contents))
            != self._entries["checksum"][start:stop].tolist()
        ):
            raise DamagedFileError(f"a frame of {self._name} fails its checksum")
        return contents
