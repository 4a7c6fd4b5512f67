"""Words and word shingles of a text as 64-bit hashes, computed with numpy.

A text is read as UTF-8 bytes with ``A-Z`` lower-cased; words are runs of
bytes other than ASCII white space.  Hashes depend on the words alone, so
they agree between tasks, machines and runs.
"""

from __future__ import annotations

import sys

import numpy as np
from pyspark import cloudpickle

_M1, _M2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values (a bijection), so that any of their bits can serve as a hash."""
    x = (x ^ (x >> np.uint64(30))) * _M1
    x = (x ^ (x >> np.uint64(27))) * _M2
    return x ^ (x >> np.uint64(31))


def _series(seed: int, n: int) -> np.ndarray:
    steps = np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return mix(steps + np.uint64(seed)) | np.uint64(1)


_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_WORD = np.ones(256, dtype=bool)
_WORD[[0x20, *range(0x09, 0x0E)]] = False
_KEEP = np.array([(1 << 8 * i) - 1 for i in range(9)], dtype=np.uint64)
_TURN = _series(3, 64)


def words(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first byte and end byte of every word; a missing text has no words."""
    raw = (text or "").encode("utf-8", "replace").translate(_LOWER)
    inside = np.zeros(len(raw) + 2, dtype=bool)
    inside[1:-1] = _WORD[np.frombuffer(raw, dtype=np.uint8)]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    # eight bytes from every position on, read in place
    eights = np.ndarray((len(raw) + 1,), "<u8", raw + bytes(8), strides=(1,))
    left = ends - starts
    hashes = mix((eights[starts] & _KEEP[np.minimum(left, 8)]) + left.astype(np.uint64) * _TURN[0])
    more, at = np.flatnonzero(left > 8), 8
    while len(more):
        part = eights[starts[more] + at] & _KEEP[np.minimum(left[more] - at, 8)]
        hashes[more] = mix(hashes[more] * _TURN[1] + part)
        at += 8
        more = more[left[more] > at]
    return hashes, starts, ends


def grams(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    total = np.zeros(n, dtype=np.uint64)
    for i in range(size):
        total += hashes[i : i + n] * _TURN[i]
    return mix(total)


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted values without repeats."""
    values = np.sort(values)
    keep = np.ones(len(values), dtype=bool)
    np.not_equal(values[1:], values[:-1], out=keep[1:])
    return values[keep]


def shingles(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct shingle hashes; a text of fewer than ``size`` words is one shingle."""
    h, _, _ = words(text)
    if 0 < len(h) < size:
        return grams(h, len(h)) + np.uint64(len(h))
    return distinct(grams(h, size))


cloudpickle.register_pickle_by_value(sys.modules[__name__])
