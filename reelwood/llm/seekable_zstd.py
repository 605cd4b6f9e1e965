"""The seekable Zstandard format: independent frames followed by a seek table of their sizes.

The seek table is a skippable frame, so any standard Zstandard decoder can read the file.
"""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa
import zstandard

from reelwood.llm.texts import lengths_to_offsets

# The format's magic numbers, and the footer flag indicating per-frame checksums in the seek table.
SKIPPABLE_FRAME_MAGIC = 0x184D2A5E
SEEK_TABLE_MAGIC = 0x8F92EAB1
HAS_CHECKSUMS = 0x80
_FOOTER = "<IBI"


def build_seek_table(frame_sizes: list[tuple[int, int]]) -> bytes:
    """Build the trailing seek table from each frame's (compressed, decompressed) sizes."""
    table = np.array(frame_sizes, "<u4").tobytes() + struct.pack(
        _FOOTER, len(frame_sizes), 0, SEEK_TABLE_MAGIC
    )
    return struct.pack("<II", SKIPPABLE_FRAME_MAGIC, len(table)) + table


class FrameReader:
    """Uses a file's seek table to locate and decompress individual frames."""

    def __init__(self, file: pa.NativeFile) -> None:
        footer_bytes = struct.calcsize(_FOOTER)
        table_end = file.size() - footer_bytes
        num_frames, flags, magic = struct.unpack(
            _FOOTER, file.read_at(footer_bytes, table_end)
        )
        if magic != SEEK_TABLE_MAGIC:
            raise ValueError("the file does not end in a seek table")
        num_fields = 3 if flags & HAS_CHECKSUMS else 2
        table = file.read_at(
            4 * num_fields * num_frames, table_end - 4 * num_fields * num_frames
        )
        self._file = file
        self._sizes = np.frombuffer(table, "<u4").reshape(num_frames, num_fields)[:, :2]
        self._offsets = lengths_to_offsets(self._sizes[:, 0])

    def frame(self, index: int) -> bytes:
        compressed_size, decompressed_size = self._sizes[index].tolist()
        data = self._file.read_at(compressed_size, int(self._offsets[index]))
        return zstandard.ZstdDecompressor().decompress(
            data, max_output_size=decompressed_size
        )
