"""Variable-length integer (varint) encoding, with seven data bits per byte, to reduce the size of large shuffles."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from logloom.llm.arrays import bounds_from_sizes, from_bytes, to_bytes

_CONTINUATION_BIT = 0x80
_SIZE_THRESHOLDS = np.uint64(1) << np.arange(7, 64, 7, dtype=np.uint64)


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode unsigned ``values`` as varints, returning one binary value per segment delimited by ``offsets``."""
    remaining = values.astype(np.uint64)
    byte_offsets = bounds_from_sizes(
        np.searchsorted(_SIZE_THRESHOLDS, remaining, "right") + 1
    )
    data = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(remaining):
        has_more = remaining >= _CONTINUATION_BIT
        data[positions] = remaining.astype(np.uint8) | has_more.view(np.uint8) << 7
        remaining = remaining[has_more] >> 7
        positions = positions[has_more] + 1
    return from_bytes(data, byte_offsets[offsets])


def unpack(encoded: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of `pack` into a flat array of values and their segment offsets."""
    data, byte_offsets = to_bytes(encoded)
    positions = np.flatnonzero(data < _CONTINUATION_BIT)
    values = data[positions].astype(np.uint64)
    offsets = np.searchsorted(positions, byte_offsets)
    pending_indices = np.arange(len(positions))
    while len(positions):
        has_more = data[positions - 1] >= _CONTINUATION_BIT
        pending_indices = pending_indices[has_more]
        positions = positions[has_more] - 1
        values[pending_indices] = (
            values[pending_indices] << 7 | data[positions] - _CONTINUATION_BIT
        )
    return values, offsets
