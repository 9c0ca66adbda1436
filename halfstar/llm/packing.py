"""Compact encodings for storing and shuffling arrays of unsigned 64-bit integers."""

import numpy as np
import pyarrow as pa
import zstandard

from halfstar.llm.arrays import lengths_to_offsets, utf8_bytes


def compress(values: np.ndarray) -> bytes:
    """Compress one large array with Zstandard after grouping its bytes by significance (byte shuffling)."""
    return zstandard.compress(
        values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes(), level=1
    )


def decompress(data: bytes) -> np.ndarray:
    """Restore an array written by `compress`."""
    byte_planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(byte_planes.T).view("<u8").ravel()


def encode_varints(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Encode each segment of values as base-128 varints. Vectorized across segments, so short ones add no overhead."""
    values, lengths = values.astype(np.uint64), np.ones(len(values), np.uint8)
    for n_bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        lengths += values >= 2**n_bits
    byte_offsets = lengths_to_offsets(lengths)
    data = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(positions):
        has_more = values > 127
        data[positions] = values.astype(np.uint8) | has_more.view(np.uint8) << 7
        active = np.flatnonzero(has_more)
        values = values[active] >> 7
        positions = positions[active] + 1
    buffers = [
        None,
        pa.py_buffer(byte_offsets[offsets].astype(np.int32)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def decode_varints(encoded: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of `encode_varints` into values and segment offsets."""
    data, offsets = utf8_bytes(encoded.combine_chunks())
    last_positions = np.flatnonzero(data < 128)
    is_continuation = np.append(False, data > 127)
    # Read each varint backwards from its last byte, which holds the most significant bits.
    values = data[last_positions].astype(np.uint64)
    active = np.flatnonzero(is_continuation[last_positions])
    positions = last_positions[active] - 1
    while len(active):
        values[active] = values[active] << 7 | data[positions] & 127
        remaining = np.flatnonzero(is_continuation[positions])
        active = active[remaining]
        positions = positions[remaining] - 1
    return values, np.searchsorted(last_positions, offsets)
