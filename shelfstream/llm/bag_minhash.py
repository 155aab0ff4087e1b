"""Weighted-Jaccard signatures of multisets (BagMinHash).

Every element carries Poisson processes over its weight axis: one for the
weights from 0 to 1 and one for each range from a power of two to the next.
A point has a time, a place on the weight axis and a register.  It counts for
a multiset that holds the element with a weight beyond that place.  Each
register keeps its earliest point, so two multisets agree in a register with
a probability equal to their weighted Jaccard similarity.  A process stops as
soon as its time passes the latest register of its multiset.
"""

from __future__ import annotations

import numpy as np

from shelfstream.llm.words import mix

_STEP = np.uint64(0x9E3779B97F4A7C15)


def signatures(hashes: np.ndarray, row: np.ndarray, weight: np.ndarray, rows: int,
               registers: int) -> np.ndarray:
    """A (rows, registers) array of 32-bit point names; ``weight`` holds whole numbers from 1."""
    best = np.full(rows * registers, np.iinfo(np.uint64).max, np.uint64)
    key, doc, limit, low = [hashes], [row], [weight], [np.zeros(len(hashes), np.int64)]
    start = 1
    while (more := weight > start).any():
        key.append(mix(hashes[more] + mix(np.full(1, start, np.uint64))))
        doc.append(row[more])
        limit.append(weight[more])
        low.append(np.full(int(more.sum()), start))
        start *= 2
    key, doc, limit, low = map(np.concatenate, (key, doc, limit, low))
    width = np.maximum(low, 1)
    time = np.zeros(len(key), np.float64)
    while len(key):
        key = key + _STEP
        draw = mix(key)
        time = time - np.log(((draw >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0 ** -53) / width
        other = mix(draw)
        place = low + (other >> np.uint64(34)).astype(np.int64) % width
        slot = doc * registers + ((other & np.uint64(0xFFFF)) % np.uint64(registers)).astype(np.int64)
        point = (time.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32)) | (draw & np.uint64(0xFFFFFFFF))
        hit = (place < limit) & (point < best[slot])
        np.minimum.at(best, slot[hit], point[hit])
        latest = best.reshape(rows, registers).max(axis=1)
        on = point < latest[doc]
        key, doc, limit, low, width, time = (x[on] for x in (key, doc, limit, low, width, time))
    return (best & np.uint64(0xFFFFFFFF)).astype(np.uint32).reshape(rows, registers)
