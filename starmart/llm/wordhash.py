"""Hashed words and word shingles of many texts at once.

Words are maximal runs of bytes other than space and 0x09-0x0D, with A-Z
lower-cased. A word's hash is a polynomial over its bytes, read off one prefix
sum for a whole column of texts, so no Python object is made per word. Hashes
have 64 bits; two different words or shingles share one with odds of 2**-64.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

_SEED = np.random.default_rng(20240229)
_BYTE = _SEED.integers(1, 2**64, 256, dtype=np.uint64)
_CASED = _BYTE.copy()
_BYTE[65:91] = _BYTE[97:123]
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
#: Visible ASCII bytes; beyond them Unicode has more white space than the six bytes above.
_OTHER = np.zeros(256, bool)
_OTHER[33:127] = True
_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_STOP = np.zeros(256, bool)
_STOP[[44, 46]] = True
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_FIRST, _SECOND = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

#: Texts are hashed in groups of about this many bytes; a longer text is a group of its own.
GROUP_BYTES = 1 << 17


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS = [_powers(_BASE, GROUP_BYTES), _powers(_BASE_INVERSE, GROUP_BYTES)]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits (one to one)."""
    h = (h ^ (h >> np.uint64(30))) * _FIRST
    h = (h ^ (h >> np.uint64(27))) * _SECOND
    return h ^ (h >> np.uint64(31))


def text_bytes(texts: pa.Array, group_bytes: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, rows, their UTF-8 bytes, the texts' ends in them with a leading 0), group by group."""
    texts = texts.cast(pa.large_binary())
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        last = max(row + 1, int(np.searchsorted(ends, ends[row] + group_bytes, "right")) - 1)
        yield row, last - row, data[ends[row] : ends[last]], ends[row : last + 1] - ends[row]
        row = last


def word_hashes(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """(row, hashes of its words in order) for every row; null texts have no words."""
    for row, _, data, ends in text_bytes(texts, GROUP_BYTES):
        yield from _hash_group(data, ends, row)


def _sums(data: np.ndarray, values: np.ndarray) -> np.ndarray:
    if len(data) > len(_POWERS[0]):
        _POWERS[:] = _powers(_BASE, 2 * len(data)), _powers(_BASE_INVERSE, 2 * len(data))
    return np.cumsum(values[data] * _POWERS[0][: len(data)])


def byte_hashes(data: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function that hashes data[first:end] for arrays of firsts and ends."""
    sums = np.r_[np.uint64(0), _sums(data, _CASED)]
    return lambda first, end: mix((sums[end] - sums[first]) * _POWERS[1][first])


def unit_hashes(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of the units that texts fall into, letter case kept.

    A unit starts with each text, at each single white-space byte between two
    others, and at a comma or full stop after an ASCII letter.
    """
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    solid, starts = _OTHER[data], np.zeros(len(data), bool)
    accented = data == 0xC3  # the first of the two bytes of U+00C0 to U+00FF
    solid |= accented
    solid[1:] |= accented[:-1]
    starts[1:-1] = _SPACE[data[1:-1]] & solid[:-2] & solid[2:]
    starts[1:] |= _STOP[data[1:]] & _LETTER[data[:-1]]
    starts[ends[:-1][ends[:-1] < len(data)]] = True
    begin = np.flatnonzero(starts)
    sums = _sums(data, _CASED)
    totals = np.diff(np.r_[np.uint64(0), sums[np.r_[begin[1:], len(data)] - 1]])
    return begin, mix(totals * _POWERS[1][begin])


def _hash_group(data: np.ndarray, ends: np.ndarray, row: int) -> Iterator[tuple[int, np.ndarray]]:
    if not len(data):
        yield from ((row + i, np.zeros(0, np.uint64)) for i in range(len(ends) - 1))
        return
    solid = ~_SPACE[data]
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    firsts = ends[:-1][ends[:-1] < len(data)]
    begins[firsts] = solid[firsts]
    closes = solid.copy()
    closes[:-1] &= ~solid[1:]
    lasts = ends[1:][ends[1:] > ends[:-1]] - 1
    closes[lasts] = solid[lasts]
    begin, close = np.flatnonzero(begins), np.flatnonzero(closes)
    sums = _sums(data, _BYTE)
    before = np.where(begin > 0, sums[begin - 1], np.uint64(0))
    words = mix((sums[close] - before) * _POWERS[1][begin])
    cuts = np.searchsorted(begin, ends)
    yield from ((row + i, words[cuts[i] : cuts[i + 1]]) for i in range(len(ends) - 1))


def line_hashes(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(row, hashes of its lines in order, their numbers of words) for every row, letter case kept."""
    for row, rows, data, ends in text_bytes(texts, GROUP_BYTES):
        if not len(data):
            yield from ((row + i, np.zeros(1, np.uint64), np.zeros(1, np.int64)) for i in range(rows))
            continue
        sums = np.r_[np.uint64(0), _sums(data, _CASED)]
        solid = ~_SPACE[data]
        words = np.r_[0, np.cumsum(solid & np.r_[True, ~solid[:-1]])]
        breaks = np.flatnonzero(data == 10)
        for i in range(rows):
            own = breaks[slice(*np.searchsorted(breaks, ends[i : i + 2]))]
            begin, end = np.r_[ends[i], own + 1], np.r_[own, ends[i + 1]]
            hashes = mix((sums[end] - sums[begin]) * _POWERS[1][np.minimum(begin, len(data) - 1)])
            yield row + i, hashes, words[end] - words[begin]


def shingles(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of every run of n words, in order; of the whole sequence if it is shorter."""
    if not len(words):
        return words
    n = min(n, len(words))
    h = words[n - 1 :] + np.uint64(n)
    for i in range(n - 1):
        h = h * _FIRST + words[i : len(words) - n + 1 + i]
    return mix(h)


def distinct(hashes: np.ndarray) -> np.ndarray:
    """The distinct values, sorted."""
    s = np.sort(hashes)
    return s[np.r_[True, s[1:] != s[:-1]]] if len(s) else s
