"""Integer arrays as short byte strings, for shuffles of very many numbers.

Billions of hashes move between tasks as a few large rows instead of one row
each.  An array is stored as the distance from its smallest value (or, when it
is sorted, as steps between neighbours) in as few whole bytes as that needs.
"""

from __future__ import annotations

import struct

import numpy as np

_HEAD = struct.Struct("<IBBQ")


def pack(values: np.ndarray, ascending: bool = False) -> bytes:
    """Bytes of a 64-bit integer array; ``ascending`` arrays take fewer."""
    values = np.ascontiguousarray(values).view(np.uint64)
    if not len(values):
        return _HEAD.pack(0, 0, 0, 0)
    if ascending:
        base, rest = int(values[0]), np.diff(values, prepend=values[:1])
    else:
        signed = values.view(np.int64)
        low = signed.min()
        base, rest = int(low) & (2**64 - 1), (signed - low).view(np.uint64)
    width = (int(rest.max()).bit_length() + 7) // 8
    return _HEAD.pack(len(values), width, ascending, base) + rest.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].tobytes()


def unpack(data: bytes) -> np.ndarray:
    """The array behind ``pack``, as unsigned 64-bit integers."""
    count, width, ascending, base = _HEAD.unpack_from(data)
    out = np.zeros((count, 8), np.uint8)
    if width:
        out[:, :width] = np.frombuffer(data, np.uint8, count * width, _HEAD.size).reshape(count, width)
    values = out.view("<u8").ravel().astype(np.uint64)
    if ascending:
        values = np.cumsum(values, dtype=np.uint64)
    return values + np.uint64(base)


def unpack_all(column) -> np.ndarray:
    """All arrays of an Arrow binary column, one after another."""
    return np.concatenate([np.zeros(0, np.uint64), *(unpack(x) for x in column.to_pylist() if x is not None)])
