"""Whole texts of an Arrow column as byte arrays, their words, and 64-bit word hashes.

A word is a run of bytes other than the six ASCII white-space characters (space, tab,
line feed, vertical tab, form feed, carriage return), or other than ``SIGNS`` where an
operator asks for it, with A-Z lower-cased. A null text counts as empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: The same class of characters as a regular expression, for Spark's own functions.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
#: All ASCII characters but letters and digits.
SIGNS = np.array([k < 128 and not chr(k).isalnum() for k in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_powers = {"up": np.ones(0, np.uint64), "down": np.ones(0, np.uint64)}


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit reaches every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _power(kind: str, n: int) -> np.ndarray:
    """Powers 0 to n-1 of the hash base (``up``) or of its inverse modulo 2**64 (``down``)."""
    if len(_powers[kind]) < n:
        base = _BASE if kind == "up" else pow(_BASE, -1, 1 << 64)
        steps = np.full(max(n, 1 << 16), base, np.uint64)
        steps[0] = 1
        _powers[kind] = np.cumprod(steps, dtype=np.uint64)
    return _powers[kind][:n]


def text_slices(texts: pa.Array, limit: int = 1 << 21) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of whole texts of about ``limit`` bytes.

    Yields the first and last row (exclusive), the bytes, and the offset of each text in
    them plus the end. A text longer than the limit is a run of its own.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    buffers = texts.buffers()
    offsets = np.frombuffer(buffers[1], np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(buffers[2] or b"", np.uint8) if len(texts) else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        last = min(last, len(texts))
        yield first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def word_hashes(data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and for each text the index of its first word (plus the end).

    ``breaks`` tells for each byte value whether it separates words.
    """
    n = len(data)
    if n == 0:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    space = breaks[data]
    border = np.zeros(n + 1, bool)
    border[offsets] = True
    inside = ~space
    begins = inside.copy()
    begins[1:] &= space[:-1] | border[1:n]
    ends = inside
    ends[:-1] &= space[1:] | border[1:n]
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((_LOWER[data].astype(np.uint64) + np.uint64(1)) * _power("up", n), out=sums[1:])
    hashes = mix((sums[stops] - sums[starts]) * _power("down", n)[starts])
    return hashes, np.searchsorted(starts, offsets)
