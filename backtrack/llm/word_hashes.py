"""Fast 64-bit hashes of the words in a block of bytes."""

from __future__ import annotations

from functools import cache

import numpy as np

#: Bytes hashed at a time; arrays of eight bytes for each are needed meanwhile.
SLAB = 1 << 20
#: ASCII white space separates words.
SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit numbers (the finalizer of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@cache
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A number for each byte value; powers of BASE and of its inverse modulo 2**64."""
    value = mix(np.arange(1, 257, dtype="u8") * np.uint64(BASE))
    up, down = (np.cumprod(np.array([1] + [x] * SLAB, "u8"))
                for x in (BASE, pow(BASE, -1, 1 << 64)))
    return value, up, down


def word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end of every word in ``data``.

    The hash of a word is a polynomial in its bytes, taken from running sums, so the work
    is a few array operations for each slab whatever the words' lengths.
    """
    value, up, down = _tables()
    buf, parts, at = np.frombuffer(data, "u1"), [], 0
    while at < len(buf):
        slab = buf[at:at + SLAB]
        if at + SLAB < len(buf) and (gaps := np.flatnonzero(SPACE[slab])).size:
            slab = slab[:gaps[-1] + 1]
        edges = np.flatnonzero(np.diff(~SPACE[slab], prepend=False, append=False))
        start, end = edges[::2], edges[1::2]
        sums = np.concatenate([[np.uint64(0)], np.cumsum(value[slab] * up[:len(slab)], dtype="u8")])
        parts.append((mix((sums[end] - sums[start]) * down[start]), start + at, end + at))
        at += len(slab)
    if not parts:
        return np.empty(0, "u8"), np.empty(0, "i8"), np.empty(0, "i8")
    return _whole([np.concatenate(x) for x in zip(*parts, strict=True)])


def _whole(words: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Joins the pieces of words longer than a slab."""
    hashes, start, end = words
    cut = np.flatnonzero(start[1:] == end[:-1]) + 1
    if cut.size:
        hashes = hashes.copy()
        for i in cut:
            hashes[i] = mix(hashes[i - 1:i] * np.uint64(3) + hashes[i])[0]
        last = np.ones(len(hashes), bool)
        last[cut - 1] = False
        first = np.ones(len(hashes), bool)
        first[cut] = False
        return hashes[last], start[first], end[last]
    return hashes, start, end
