"""Lossless compression of token ids by mixed contexts and arithmetic coding.

A block is cut into lanes of equal length, which advance together, one id per
step, so that every step is a few NumPy operations on all lanes.  Three
predictions compete for each id: the id that last followed the two ids before
it, the id that last followed the one before it, and the frequencies of all
ids so far.  How much of the coding range each gets is learned from how well
it did at its present confidence.  All of this starts anew in every block,
and a checksum guards it.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

MAX_IDS = 1 << 16
LANE_IDS, MAX_LANES = 1024, 2048
_ORDER0, _WEIGHT, _PAIRS = 19, 8, 18  # bits: of frequencies, of mixing weights, of the two-id table
WEIGH_EVERY = 8  # steps
_HEAD = struct.Struct("<IIII")
_U = np.uint64
_DIGIT, _MASK = _U(32), _U(0xFFFFFFFF)


class _Contexts:
    """The adaptive predictions that coder and decoder share."""

    def __init__(self, lanes: int, alphabet: int):
        self.alphabet = alphabet
        self.guess = np.zeros(MAX_IDS, np.int64), np.zeros(1 << _PAIRS, np.int64)
        self.trust = np.zeros(MAX_IDS, np.int64), np.zeros(1 << _PAIRS, np.int64)
        self.score = np.ones((32, 3), np.int64)
        self.counts = np.zeros(alphabet, np.int64)
        self.last = self.before = np.zeros(lanes, np.int64)
        self.step = 0
        self._weigh()
        self._spread()

    def _weigh(self) -> None:
        """The two guesses' shares of the coding range at each confidence, by their success so far."""
        share = self.score * ((1 << _WEIGHT) - 3) // self.score.sum(axis=1, keepdims=True) + 1
        self.share = np.ascontiguousarray(share.T[:2])

    def _spread(self) -> None:
        """Deal out the order-0 range: at least 1 for every id, the rest by its count."""
        rest = (1 << _ORDER0) - self.alphabet
        self.freq = 1 + self.counts * rest // max(int(self.counts.sum()), 1)
        self.freq[0] += (1 << _ORDER0) - int(self.freq.sum())
        self.start = np.cumsum(self.freq) - self.freq

    def predict(self) -> None:
        self.pair = (self.before * 40503 + self.last * 2654435) >> 3 & ((1 << _PAIRS) - 1)
        self.one, self.two = self.guess[0][self.last], self.guess[1][self.pair]
        self.trust1, self.trust2 = self.trust[0][self.last], self.trust[1][self.pair]
        self.state = self.trust2 * 4 + self.trust1 + 16 * (self.one == self.two)
        self.weight2, self.weight1 = self.share[0][self.state], self.share[1][self.state]
        self.weight0 = (1 << _WEIGHT) - self.weight2 - self.weight1

    def place(self, ids: np.ndarray, by2: np.ndarray, by1: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and length of each id's part of the coding range."""
        start = ((self.weight2 + self.weight1) << _ORDER0) + self.start[ids] * self.weight0
        size = self.freq[ids] * self.weight0
        start = np.where(by2, 0, np.where(by1, self.weight2 << _ORDER0, start))
        size = np.where(by2, self.weight2 << _ORDER0, np.where(by1, self.weight1 << _ORDER0, size))
        return start.astype(np.uint64), size.astype(np.uint64)

    def learn(self, ids: np.ndarray, by2: np.ndarray, by1: np.ndarray) -> None:
        if self.step % WEIGH_EVERY == 0:
            self.score += np.bincount(self.state * 3 + np.where(by2, 0, np.where(by1, 1, 2)), minlength=96).reshape(32, 3)
            self._weigh()
        self.step += 1
        for k, at, hit, trust, guess in ((0, self.last, ids == self.one, self.trust1, self.one),
                                         (1, self.pair, by2, self.trust2, self.two)):
            self.trust[k][at] = np.where(hit, np.minimum(trust + 1, 3), trust >> 1)
            self.guess[k][at] = np.where(hit | (trust > 1), guess, ids)
        self.before, self.last = self.last, ids

    def recount(self, step: int, ids: np.ndarray) -> None:
        """Renew the frequencies after 1, 2, 4, ... steps; ``ids`` holds all steps so far."""
        if step & (step - 1) == 0:
            self.counts = np.bincount(ids[:step].ravel(), minlength=self.alphabet)
            self._spread()


def encode(ids: np.ndarray) -> bytes:
    """Compress ids from 0 to 65535 into one block."""
    n = len(ids)
    if n and (ids.min() < 0 or ids.max() >= MAX_IDS):
        raise ValueError(f"token ids must be from 0 to {MAX_IDS - 1}")
    lanes = min(max(n // LANE_IDS, 1), MAX_LANES)
    steps = -(-n // lanes)
    alphabet = int(ids.max()) + 1 if n else 1
    table = np.zeros(lanes * steps, np.int64)
    table[:n] = ids
    table = np.ascontiguousarray(table.reshape(lanes, steps).T)
    contexts, lane = _Contexts(lanes, alphabet), np.arange(lanes)
    low, size = np.zeros(lanes, np.uint64), np.full(lanes, ~_U(0))
    digits, at = np.zeros((steps + 3, lanes), np.uint64), np.zeros(lanes, np.int64)
    for step in range(steps):
        x = table[step]
        contexts.predict()
        by2 = x == contexts.two
        by1 = ~by2 & (x == contexts.one)
        start, width = contexts.place(x, by2, by1)
        unit = size >> _U(_ORDER0 + _WEIGHT)
        add = unit * start
        low = low + add
        carry = low < add
        digits[at[carry] - 1, lane[carry]] += _U(1)
        size = unit * width
        out = np.flatnonzero(size <= _MASK)
        digits[at[out], out] = low[out] >> _DIGIT
        low[out] <<= _DIGIT
        size[out] <<= _DIGIT
        at[out] += 1
        contexts.learn(x, by2, by1)
        contexts.recount(step + 1, table)
    for part in (low >> _DIGIT, low & _MASK):
        digits[at, lane] = part
        at += 1
    for k in range(len(digits) - 1, 0, -1):
        digits[k - 1] += digits[k] >> _DIGIT
    digits = (digits & _MASK).astype("<u4").T
    body = _HEAD.pack(n, lanes, alphabet, zlib.crc32(ids.astype("<u4").tobytes())) + at.astype("<u4").tobytes()
    return body + digits[np.arange(digits.shape[1]) < at[:, None]].tobytes()


def decode(block: bytes) -> np.ndarray:
    """The ids of one block; a damaged block raises ``ValueError``."""
    n, lanes, alphabet, checksum = _HEAD.unpack_from(block)
    steps = -(-n // lanes)
    length = np.frombuffer(block, "<u4", lanes, _HEAD.size).astype(np.int64)
    stream = np.frombuffer(block, "<u4", offset=_HEAD.size + 4 * lanes)
    if int(length.sum()) != len(stream) or alphabet > MAX_IDS:
        raise ValueError("damaged block of token ids")
    stream = np.append(stream, np.zeros(3, np.uint32)).astype(np.uint64)
    at = np.cumsum(length) - length
    code, at = stream[at] << _DIGIT | stream[at + 1], at + 2
    size = np.full(lanes, ~_U(0))
    contexts, table = _Contexts(lanes, alphabet), np.zeros((steps, lanes), np.int64)
    slots = np.repeat(np.arange(alphabet), contexts.freq)
    for step in range(steps):
        contexts.predict()
        unit = size >> _U(_ORDER0 + _WEIGHT)
        value = np.minimum(code // unit, _U((1 << (_ORDER0 + _WEIGHT)) - 1)).astype(np.int64)
        end2 = contexts.weight2 << _ORDER0
        end1 = end2 + (contexts.weight1 << _ORDER0)
        by2 = value < end2
        by1 = ~by2 & (value < end1)
        other = slots[np.maximum(value - end1, 0) // contexts.weight0]
        x = np.where(by2, contexts.two, np.where(by1, contexts.one, other))
        start, width = contexts.place(x, by2, by1)
        code = code - unit * start
        size = unit * width
        more = np.flatnonzero(size <= _MASK)
        code[more] = code[more] << _DIGIT | stream[np.minimum(at[more], len(stream) - 1)]
        size[more] <<= _DIGIT
        at[more] += 1
        table[step] = x
        contexts.learn(x, by2, by1)
        contexts.recount(step + 1, table)
        if (step + 1) & step == 0:
            slots = np.repeat(np.arange(alphabet), contexts.freq)
    ids = table.T.ravel()[:n]
    if zlib.crc32(ids.astype("<u4").tobytes()) != checksum:
        raise ValueError("damaged block of token ids")
    return ids
