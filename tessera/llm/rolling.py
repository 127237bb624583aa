"""Rolling hashes and window anchors over concatenated documents.

Texts are laid end to end as one array of symbols (UTF-8 bytes, or one 64-bit
hash per word).  A prefix sum of ``symbol * BASE**position`` then gives the hash
of any span in constant time, so every function here is a handful of NumPy
passes, however many documents the array holds.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np

MASK = (1 << 64) - 1
# Odd multipliers; any odd number is invertible modulo 2**64.
BASES = (0x9E3779B97F4A7C15 | 3, 0xC2B2AE3D27D4EB4F)
POSITION_BITS = 26
WORDS_AT_ONCE = 1 << 14


def mix64(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mix64(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


@lru_cache(maxsize=8)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base & MASK, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def powers(base: int, count: int) -> np.ndarray:
    """``base**0 .. base**(count-1)`` modulo 2**64, from a table grown by doubling."""
    return _powers(base, 1 << max(10, (max(count, 1) - 1).bit_length()))[:count]


class SpanHasher:
    """Hashes of spans of one symbol array, each in constant time."""

    def __init__(self, symbols: np.ndarray, base: int = BASES[0]):
        self.inverse = powers(pow(base, -1, 1 << 64), len(symbols) + 1)
        self.sums = np.zeros(len(symbols) + 1, dtype=np.uint64)
        np.cumsum(symbols * powers(base, len(symbols)), out=self.sums[1:])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix64((self.sums[ends] - self.sums[starts]) * self.inverse[starts])

    def windows(self, length: int) -> np.ndarray:
        """The hash of every span of ``length`` symbols."""
        count = len(self.sums) - length
        if count <= 0:
            return np.empty(0, dtype=np.uint64)
        return mix64((self.sums[length:] - self.sums[:count]) * self.inverse[:count])


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least value of every run of ``width`` consecutive values."""
    span, least = 1, values
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    rest = width - span
    return np.minimum(least[:len(least) - rest], least[rest:]) if rest else least


def byte_table(inside: str) -> np.ndarray:
    """Which bytes belong to words: those that the regular expression class matches, and 0x80 on."""
    return np.array([b >= 128 or bool(re.match(inside, chr(b))) for b in range(256)])


NOT_WHITE = byte_table("[^\\x20\\x09-\\x0D]")


def word_spans(data: np.ndarray, inside: np.ndarray = NOT_WHITE) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of the longest runs of bytes that ``inside`` marks."""
    marks = np.zeros(len(data) + 2, dtype=np.int8)
    marks[1:-1] = inside[data]
    edges = np.diff(marks)
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def word_hashes(data: np.ndarray, begin: np.ndarray, end: np.ndarray, values: np.ndarray = BYTE_VALUES) -> np.ndarray:
    """The hash of every word, a block of words at a time; ``values`` maps bytes to symbols."""
    out = np.empty(len(begin), np.uint64)
    for i in range(0, len(begin), WORDS_AT_ONCE):
        first, last = begin[i:i + WORDS_AT_ONCE], end[i:i + WORDS_AT_ONCE]
        hasher = SpanHasher(values[data[first[0]:last[-1]]])
        out[i:i + WORDS_AT_ONCE] = hasher.spans(first - first[0], last - first[0])
    return out


def anchored_runs(grams: np.ndarray, owner: np.ndarray, gram: int, window: int):
    """Group the windows of every document by the gram that anchors them.

    The anchor of a window is the gram inside it with the least hash, the
    leftmost of equals.  Equal windows therefore have equal anchors at the same
    offset, wherever they stand.  Returns ``(first, last, anchor)``: windows
    starting at ``first..last`` share the gram at ``anchor``.
    """
    count = len(owner) - window + 1
    if count <= 0:
        return (np.empty(0, dtype=np.int64),) * 3
    position = np.uint64((1 << POSITION_BITS) - 1)
    keys = (grams & ~position) | np.arange(len(grams), dtype=np.uint64)
    anchor = (sliding_min(keys, window - gram + 1) & position).astype(np.int64)
    whole = owner[:count] == owner[window - 1:]
    anchor[~whole] = -1
    cuts = np.flatnonzero(np.diff(anchor, prepend=-2))
    last = np.append(cuts[1:], count) - 1
    keep = anchor[cuts] >= 0
    return cuts[keep], last[keep], anchor[cuts[keep]]
