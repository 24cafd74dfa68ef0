"""Vectorised hashes of the spans and words of a UTF-8 text.

The bytes of a text are the coefficients of a polynomial over 64-bit words.
Prefix sums give the hash of any span in constant time, equal for equal spans
wherever they stand.
"""

from __future__ import annotations

import numpy as np

_SEEDS = np.random.default_rng(20240115)
_BYTES = _SEEDS.integers(1, 2**64, 256, dtype=np.uint64, endpoint=False)
_BASE = 0x5851F42D4C957F2D
_INVERSE = pow(_BASE, -1, 2**64)
_SPACE = np.isin(np.arange(256), [0x20, 9, 10, 11, 12, 13])
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)

_powers = {_BASE: np.ones(1, dtype=np.uint64), _INVERSE: np.ones(1, dtype=np.uint64)}


def powers(base: int, n: int) -> np.ndarray:
    """At least ``n`` powers of ``base`` modulo 2**64, kept for the next call."""
    if len(_powers[base]) < n:
        factors = np.full(max(n, 2 * len(_powers[base])), base, dtype=np.uint64)
        factors[0] = 1
        _powers[base] = np.multiply.accumulate(factors)
    return _powers[base]


def scramble(x: np.ndarray) -> np.ndarray:
    """A bijective mix of 64-bit words."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Running polynomial of 64-bit ``values``, one entry longer than they are."""
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * powers(_BASE, len(values))[:len(values)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the spans ``[start, end)``; equal spans have equal hashes."""
    raw = (sums[ends] - sums[starts]) * powers(_INVERSE, len(sums))[starts]
    return scramble(raw + (ends - starts).astype(np.uint64))


def text_bytes(scalar) -> np.ndarray:
    """UTF-8 bytes of an Arrow string without decoding it; empty for null."""
    buffer = scalar.as_buffer()
    return np.empty(0, dtype=np.uint8) if buffer is None else np.frombuffer(buffer, dtype=np.uint8)


def byte_sums(data: np.ndarray) -> np.ndarray:
    return prefix_sums(_BYTES[data])


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of bytes other than space and \\t to \\r."""
    edge = np.ones(len(data) + 2, dtype=bool)
    edge[1:-1] = _SPACE[data]
    turns = np.flatnonzero(edge[1:] != edge[:-1])
    return turns[::2], turns[1::2]


def word_hashes(data: np.ndarray, lower: bool = False) -> np.ndarray:
    """One hash per word of a text, with A-Z lower-cased on request."""
    starts, ends = word_spans(data)
    return span_hashes(byte_sums(_LOWER[data] if lower else data), starts, ends)
