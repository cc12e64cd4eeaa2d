"""XXH64 and CRC-32 of many short strings at once, with numpy.

Both equal the values of the libraries ``xxhash`` and ``zlib``.
"""

from __future__ import annotations

import zlib
from functools import lru_cache

import numpy as np
import xxhash

#: The five primes of XXH64.
PRIMES = [np.uint64(p) for p in (0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5)]


def eight_bytes(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position of ``data`` on, as one number; zeros follow the end."""
    return np.ndarray(len(data) + 1, "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,))


def _turn(values: np.ndarray, bits: int) -> np.ndarray:
    return values << np.uint64(bits) | values >> np.uint64(64 - bits)


def xxh64(data: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """XXH64 of each string ``data[start : start + size]``, seed 0."""
    p1, p2, p3, p4, p5 = PRIMES
    eight = eight_bytes(data)
    out = size.astype(np.uint64) + p5
    for done in (0, 8, 16):
        has = np.flatnonzero(size >= done + 8)
        part = _turn(eight[start[has] + done] * p2, 31) * p1
        out[has] = _turn(out[has] ^ part, 27) * p1 + p4
    has = np.flatnonzero(size & 4)
    part = eight[start[has] + (size[has] & ~7)] & np.uint64(0xFFFFFFFF)
    out[has] = _turn(out[has] ^ part * p1, 23) * p2 + p3
    for done in range(3):
        has = np.flatnonzero((size & 3) > done)
        out[has] = _turn(out[has] ^ data[start[has] + (size[has] & ~3) + done] * p5, 11) * p1
    out = (out ^ out >> np.uint64(33)) * p2
    out = (out ^ out >> np.uint64(29)) * p3
    out ^= out >> np.uint64(32)
    # Strings from 32 bytes on are mixed in another way, and are rare.
    for i in np.flatnonzero(size >= 32).tolist():
        out[i] = xxhash.xxh64_intdigest(data[start[i] : start[i] + size[i]].tobytes())
    return out


@lru_cache(maxsize=64)
def _zeros_after(power: int) -> np.ndarray:
    """What 2 ** power zero bytes after a string do to its CRC-32, for each of its four bytes."""
    if power == 0:
        # zlib inverts the value before and after, which cancels out here.
        one = np.array([zlib.crc32(b"\0", i) ^ zlib.crc32(b"\0", 0) for i in range(256)], np.uint32)
        return np.stack([one, *(np.arange(256, dtype=np.uint32) << np.uint32(8 * k) for k in range(3))])
    half = _zeros_after(power - 1)
    return _look_up(half, half)


def _look_up(table: np.ndarray, values: np.ndarray) -> np.ndarray:
    out = table[0][values & np.uint32(255)]
    for k in (1, 2, 3):
        out = out ^ table[k][values >> np.uint32(8 * k) & np.uint32(255)]
    return out


def crc32_joined(left: np.ndarray, right: np.ndarray, right_size: np.ndarray) -> np.ndarray:
    """CRC-32 of strings put together from two, whose own CRC-32 is known."""
    left = left.copy()
    for power in range(int(right_size.max(initial=0)).bit_length()):
        has = np.flatnonzero(right_size >> power & 1)
        left[has] = _look_up(_zeros_after(power), left[has])
    return left ^ right
