"""Vectorised hashing of the words of a text.

Words are runs of bytes other than the six ASCII white-space characters.
Hashes are 64-bit, depend on the bytes alone and are the same in every
process, so they can be joined across tasks.
"""

from __future__ import annotations

import numpy as np

U64 = np.uint64
SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_STEP = 0x9E3779B97F4A7C15
_powers = {"up": np.ones(1, dtype=U64), "down": np.ones(1, dtype=U64)}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> U64(30))
    x = x * U64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> U64(27))
    x = x * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


BYTE_VALUE = mix(np.arange(1, 257, dtype=U64) * U64(_STEP))


def _power(kind: str, n: int) -> np.ndarray:
    """The first n powers of the hash base ("up") or of its inverse ("down")."""
    if len(_powers[kind]) < n:
        base = _STEP if kind == "up" else pow(_STEP, -1, 2**64)
        steps = np.full(max(n, 1 << 16), base, dtype=U64)
        steps[0] = 1
        _powers[kind] = np.cumprod(steps)
    return _powers[kind][:n]


def as_bytes(text: str | None, lower: bool = False) -> np.ndarray:
    """The UTF-8 bytes of a text (null: none), A-Z optionally in lower case."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)
    return LOWER[data] if lower else data


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of the words in a byte array."""
    edge = np.ones(len(data) + 2, dtype=bool)
    edge[1:-1] = SPACE[data]
    turns = np.flatnonzero(edge[1:] != edge[:-1])
    return turns[0::2], turns[1::2]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash for each span of bytes, the same wherever the span stands."""
    sums = np.zeros(len(data) + 1, dtype=U64)
    np.cumsum(BYTE_VALUE[data] * _power("up", len(data)), out=sums[1:])
    raw = (sums[ends] - sums[starts]) * _power("down", len(data) + 1)[starts]
    return mix(raw + (ends - starts).astype(U64))


def word_hashes(data: np.ndarray) -> np.ndarray:
    """One hash for each word, in text order."""
    starts, ends = word_bounds(data)
    return span_hashes(data, starts, ends)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of ``size`` neighbouring words."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=U64)
    total = np.zeros(n, dtype=U64)
    for k in range(size):
        total = total * U64(_STEP) + words[k : k + n]
    return mix(total)
