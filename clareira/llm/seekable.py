"""The Zstandard seekable format: independent frames followed by a seek table of their sizes.

The seek table is stored in a skippable frame, so any Zstandard decoder can read the file as a
single stream.
"""

import struct
from collections.abc import Sequence

import numpy as np
import pyarrow as pa

_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
# Footer layout: frame count, flags byte, magic number.
_FOOTER, _FOOTER_BYTES = "<IBI", 9
_CHECKSUM_FLAG = 0x80


def build_seek_table(frame_sizes: Sequence[tuple[int, int]]) -> bytes:
    """Build the trailing seek table frame from each frame's (compressed, decompressed) size."""
    entries = b"".join(struct.pack("<II", *pair) for pair in frame_sizes)
    payload = entries + struct.pack(_FOOTER, len(frame_sizes), 0, _SEEKABLE_MAGIC)
    return struct.pack("<II", _SKIPPABLE_MAGIC, len(payload)) + payload


def read_frame_offsets(file: pa.NativeFile) -> list[int]:
    """Read each frame's start offset, plus the last frame's end offset, from the seek table."""
    footer_offset = file.size() - _FOOTER_BYTES
    n_frames, flags, magic = struct.unpack(
        _FOOTER, file.read_at(_FOOTER_BYTES, footer_offset)
    )
    if magic != _SEEKABLE_MAGIC:
        raise ValueError("the file ends in no seek table")
    n_fields = 3 if flags & _CHECKSUM_FLAG else 2
    table_size = 4 * n_fields * n_frames
    compressed_sizes = np.frombuffer(
        file.read_at(table_size, footer_offset - table_size), "<u4"
    )[::n_fields]
    return [0, *np.cumsum(compressed_sizes, dtype=np.int64).tolist()]
