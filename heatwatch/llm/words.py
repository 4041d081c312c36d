"""Words of a block of texts as arrays: where they stand, and 64-bit hashes of words and word sequences.

Everything here works on the UTF-8 bytes of many texts at once, so that no word becomes a Python
object. Equal sequences have equal hashes in every process; different ones collide with a chance of
about n * n / 2**65 among n sequences.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from heatwatch.llm.blocks import bytes_of

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

#: An odd multiplier has an inverse modulo 2**64, which takes a word's place in its block out of its hash.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 to base**n modulo 2**64, kept for the next block."""
    if base not in _powers or len(_powers[base]) <= n:
        steps = np.full(max(n, 1 << 20) + 1, base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][: n + 1]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of splitmix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of each byte range [start, end), whatever stands around it."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(data))[:-1], out=sums[1:])
    return mixed((sums[end] - sums[start]) * powers(INVERSE, len(data))[start] + (end - start).astype(np.uint64))


@dataclass
class Words:
    """Words of a block of texts, in order."""

    data: np.ndarray  # bytes of all texts
    texts: np.ndarray  # where each text starts in `data`, and its end
    start: np.ndarray  # of each word
    end: np.ndarray
    text: np.ndarray  # which text each word stands in
    first: np.ndarray  # index of each text's first word, and the number of words

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self) -> np.ndarray:
        return span_hashes(self.data, self.start, self.end)


def words_of(texts: pa.Array, separators: np.ndarray = WHITE_SPACE, lower: bool = False) -> Words:
    """Split texts at the bytes that `separators` marks; `lower` turns A-Z into a-z."""
    data, at = bytes_of(texts)
    if lower:
        data = LOWER[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~separators[data]
    begins, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    edges = at[(at > 0) & (at < len(data))]  # a word never runs from one text into the next
    begins[edges] |= inside[edges + 1]
    ends[edges - 1] |= inside[edges]
    start = np.flatnonzero(begins)
    first = np.searchsorted(start, at)
    return Words(data, at, start, np.flatnonzero(ends) + 1, np.repeat(np.arange(len(at) - 1), np.diff(first)), first)


def sequence_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of `size` hashes that follow one another, by the index of its first."""
    n = max(0, len(hashes) - size + 1)
    total = np.zeros(n, np.uint64)
    for i in range(size):
        total = total * np.uint64(BASE) + hashes[i : i + n]
    return mixed(total)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `size` words within one text, and the index of each run's first word."""
    runs = sequence_hashes(words.hashes(), size)
    whole = words.text[: len(runs)] == words.text[size - 1 :][: len(runs)]
    return runs[whole], np.flatnonzero(whole)
