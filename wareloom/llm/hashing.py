"""Hashes of many byte ranges at once."""

from __future__ import annotations

import numpy as np

# the five primes of XXH64
_P1, _P2, _P3, _P4, _P5 = (
    np.uint64(p)
    for p in (
        0x9E3779B185EBCA87,
        0xC2B2AE3D27D4EB4F,
        0x165667B19E3779F9,
        0x85EBCA77C2B2AE63,
        0x27D4EB2F165667C5,
    )
)


def _turn(x: np.ndarray, by: int) -> np.ndarray:
    return (x << np.uint64(by)) | (x >> np.uint64(64 - by))


def _round(acc: np.ndarray | np.uint64, lane: np.ndarray) -> np.ndarray:
    return _turn(acc + lane * _P2, 31) * _P1


def xxh64(data: np.ndarray, start: np.ndarray, end: np.ndarray, seed: int = 42) -> np.ndarray:
    """XXH64 of ``data[start[i]:end[i]]`` for every ``i``, as unsigned longs."""
    data = np.concatenate([data, np.zeros(8, np.uint8)])
    wide = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))  # the eight bytes from each place
    half = np.ndarray((len(data) - 3,), "<u4", data, strides=(1,))
    size = (end - start).astype(np.uint64)
    at = start.astype(np.int64).copy()
    with np.errstate(over="ignore"):
        s = np.uint64(seed)
        h = np.full(len(at), s + _P5, np.uint64)
        long = np.flatnonzero(size >= 32)
        if len(long):
            lanes = [np.full(len(long), v, np.uint64) for v in (s + _P1 + _P2, s + _P2, s, s - _P1)]
            active = np.arange(len(long))
            while len(active):
                p = at[long[active]]
                for k in range(4):
                    lanes[k][active] = _round(lanes[k][active], wide[p + 8 * k])
                at[long[active]] = p + 32
                active = active[end[long[active]] - (p + 32) >= 32]
            acc = _turn(lanes[0], 1) + _turn(lanes[1], 7) + _turn(lanes[2], 12) + _turn(lanes[3], 18)
            for v in lanes:
                acc = (acc ^ _round(np.uint64(0), v)) * _P1 + _P4
            h[long] = acc
        h += size
        for _ in range(3):
            i = np.flatnonzero(end - at >= 8)
            if not len(i):
                break
            h[i] = _turn(h[i] ^ _round(np.uint64(0), wide[at[i]]), 27) * _P1 + _P4
            at[i] += 8
        i = np.flatnonzero(end - at >= 4)
        h[i] = _turn(h[i] ^ (half[at[i]].astype(np.uint64) * _P1), 23) * _P2 + _P3
        at[i] += 4
        for _ in range(3):
            i = np.flatnonzero(end > at)
            if not len(i):
                break
            h[i] = _turn(h[i] ^ (data[at[i]].astype(np.uint64) * _P5), 11) * _P1
            at[i] += 1
        h = (h ^ (h >> np.uint64(33))) * _P2
        h = (h ^ (h >> np.uint64(29))) * _P3
        return h ^ (h >> np.uint64(32))
