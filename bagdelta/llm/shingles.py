"""Hashed word shingles of texts."""

from __future__ import annotations

import numpy as np

SHINGLE_WORDS = 5
_BASE = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, *range(9, 14)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int) -> np.ndarray:
    steps = np.full(1 << 16, base % 2**64, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


# Any power modulo 2**64 is a low one times one of 2**16 steps, so no table grows with the text.
_UP, _DOWN = ((_powers(base), _powers(pow(base, 1 << 16, 2**64))) for base in (_BASE, pow(_BASE, -1, 2**64)))


def prefix_hashes(raw: np.ndarray) -> np.ndarray:
    """Hashes of the first 0, 1, 2, ... bytes of ``raw``, from which ``span_hashes`` takes those of any part."""
    low, high = _UP
    out = np.zeros(len(raw) + 1, dtype=np.uint64)
    for at in range(0, len(raw), len(low)):
        part = raw[at : at + len(low)].astype(np.uint64) + np.uint64(1)
        part *= low[: len(part)]
        part *= high[at >> 16]
        part[:1] += out[at : at + 1]
        np.cumsum(part, out=out[at + 1 : at + 1 + len(part)])
    return out


def span_hashes(prefix: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes from each ``first`` to its ``end``, wherever they stand."""
    low, high = _DOWN
    return mix((prefix[end] - prefix[first]) * low[first & 0xFFFF] * high[first >> 16])


def words(text: str) -> np.ndarray:
    """A 64-bit hash per word, in text order; words are what ASCII white space separates, A-Z lower-cased."""
    raw = np.frombuffer(text.encode("utf-8", "surrogatepass").lower(), dtype=np.uint8)
    inside = np.zeros(len(raw) + 2, dtype=np.int8)
    inside[1:-1] = ~_SPACE[raw]
    edges = np.flatnonzero(np.diff(inside))
    starts, ends = edges[::2], edges[1::2]
    return span_hashes(prefix_hashes(raw), starts, ends)


def shingles(text: str, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Distinct hashed shingles of ``size`` words, sorted.

    With fewer words, the whole sequence is the only shingle; without words there is none.
    """
    word = words(text)
    if not len(word):
        return word
    size = min(size, len(word))
    total = np.full(len(word) - size + 1, size, dtype=np.uint64)
    for at in range(size):
        total = mix(total + word[at : at + len(total)])
    return np.unique(total)
