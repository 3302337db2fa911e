"""Vectorized 64-bit hash functions."""

import numpy as np
import xxhash

# The five XXH64 prime constants.
_PRIME_1 = np.uint64(0x9E3779B185EBCA87)
_PRIME_2 = np.uint64(0xC2B2AE3D27D4EB4F)
_PRIME_3 = np.uint64(0x165667B19E3779F9)
_PRIME_4 = np.uint64(0x85EBCA77C2B2AE63)
_PRIME_5 = np.uint64(0x27D4EB2F165667C5)

_STRIPE_BYTES = 32


def xxh64(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0
) -> np.ndarray:
    """Compute the XXH64 hash of each byte range of ``data``.

    Most words and shingles are shorter than one XXH64 stripe. These use a vectorized path to avoid
    a Python call per value; the rest fall back to the xxhash library.
    """
    padded = data.tobytes() + bytes(8)
    lanes = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    long_rows = np.flatnonzero(ends - starts >= _STRIPE_BYTES)
    sizes = (ends - starts).astype(np.uint8)
    sizes[long_rows] = 0

    hashes = sizes + _PRIME_5 + np.uint64(seed)
    for offset in (0, 8, 16):
        rows = np.flatnonzero(sizes >= offset + 8)
        hashes[rows] = _mix_lane(hashes[rows], lanes[starts[rows] + offset])
    rows = np.flatnonzero(sizes & 4 > 0)
    half_lane = lanes[starts[rows] + (sizes[rows] & 24)] & 0xFFFFFFFF
    hashes[rows] = (
        _rotate_left(hashes[rows] ^ half_lane * _PRIME_1, 23) * _PRIME_2 + _PRIME_3
    )
    for remaining in (3, 2, 1):
        rows = np.flatnonzero(sizes & 3 >= remaining)
        hashes[rows] = (
            _rotate_left(hashes[rows] ^ data[ends[rows] - remaining] * _PRIME_5, 11)
            * _PRIME_1
        )
    hashes = _avalanche(hashes)

    bounds = zip(starts[long_rows].tolist(), ends[long_rows].tolist())
    hashes[long_rows] = np.array(
        [xxhash.xxh64_intdigest(padded[a:b], seed) for a, b in bounds], np.uint64
    )
    return hashes


def hash_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hash each ordered pair of unsigned 64-bit values."""
    return _avalanche(_mix_lane(first, second))


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return (values << bits) | (values >> (64 - bits))


def _mix_lane(state: np.ndarray, lane: np.ndarray) -> np.ndarray:
    return (
        _rotate_left(state ^ _rotate_left(lane * _PRIME_2, 31) * _PRIME_1, 27)
        * _PRIME_1
        + _PRIME_4
    )


def _avalanche(state: np.ndarray) -> np.ndarray:
    state = (state ^ (state >> 33)) * _PRIME_2
    state = (state ^ (state >> 29)) * _PRIME_3
    return state ^ (state >> 32)
