"""Words and shingles of whole Arrow batches as 64-bit hashes.

A word is a run of bytes other than the six ASCII white-space characters,
with A-Z read as a-z.  All work is done on the text bytes of a batch with
NumPy, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
_BLOCK = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15 | 5)

WHITE = np.zeros(256, bool)
WHITE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers, one to one."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_CODES = mix(LOWER.astype(np.uint64) + np.uint64(1))


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base and of its inverse modulo 2**64."""
    both = []
    for base in (int(_BASE), pow(int(_BASE), -1, 1 << 64)):
        p = np.full(n, base, np.uint64)
        p[0] = 1
        both.append(np.multiply.accumulate(p))
    return both[0], both[1]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a text column and each text's offsets; null reads as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def row_slices(texts: pa.Array, max_bytes: int) -> Iterator[tuple[int, int]]:
    """Row ranges with about ``max_bytes`` of text each; one longer text stands alone."""
    _, offsets = text_bytes(texts)
    start = 0
    while start < len(texts):
        stop = int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        stop = min(max(stop, start + 1), len(texts))
        yield start, stop
        start = stop


@dataclass
class Words:
    """``hashes[first[i]:first[i + 1]]`` are text i's words in order."""

    hashes: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def hash_words(texts: pa.Array) -> Words:
    """Hash every word of every text."""
    data, offsets = text_bytes(texts)
    hashes, starts, at = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], 0
    while at < len(data):
        end = min(at + _BLOCK, len(data))
        size = _BLOCK
        while end < len(data) and not WHITE[data[end - 1]]:  # cut behind white space only
            gaps = np.flatnonzero(WHITE[data[at:end]])
            if len(gaps):
                end = at + int(gaps[-1]) + 1
                break
            size *= 2
            end = min(at + size, len(data))
        block = data[at:end]
        inside = ~WHITE[block]
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        cuts = offsets[np.searchsorted(offsets, at, "right"):np.searchsorted(offsets, end)] - at
        begins[cuts] = inside[cuts]
        ends[cuts - 1] = inside[cuts - 1]
        s, e = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        power, inverse = _powers(max(_BLOCK, 1 << (len(block) - 1).bit_length()))
        total = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[block] * power[:len(block)], out=total[1:])
        hashes.append(mix((total[e] - total[s]) * inverse[s]))
        starts.append(s + at)
        at = end
    return Words(np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets))


def shingles(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of five words, and the text number of each.

    A text of one to four words has one shingle of all its words; a text
    without words has none.
    """
    n = len(words.hashes)
    row = np.repeat(np.arange(len(words.counts)), words.counts)
    stop = words.first[1:][row]
    at = np.arange(n)
    out = np.zeros(n, np.uint64)
    for j in range(SHINGLE_WORDS):
        out *= _BASE
        if j < n:
            inside = at[:n - j] + j < stop[:n - j]
            out[:n - j] += np.where(inside, words.hashes[j:], np.uint64(0))
    keep = (at + SHINGLE_WORDS <= stop) | (at == words.first[:-1][row])
    return mix(out[keep]), row[keep]


def counted(hashes: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (hash, row) pairs with how often each occurs."""
    order = np.argsort(hashes + mix(row.astype(np.uint64)))
    h, r = hashes[order], row[order]
    new = np.ones(len(h), bool)
    new[1:] = (h[1:] != h[:-1]) | (r[1:] != r[:-1])
    at = np.flatnonzero(new)
    return h[at], r[at], np.diff(np.append(at, len(h)))
