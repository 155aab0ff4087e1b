"""A probabilistic suffix tree over sequences of symbols, never held in one place.

The tree holds contexts of up to ``DEPTH`` symbols that were seen at least
twice.  The distribution after a context is smoothed with that after the next
shorter one.  A context is kept only where what follows it differs clearly
from what follows its own shorter ending, and a symbol is scored by the
longest context kept.

Texts are worked on in slices.  A slice asks for the counts of its own
sequences over the whole corpus, first of pairs and then of all longer ones,
and last which of its contexts have enough evidence.  It leaves out what
follows from earlier answers: no sequence is more frequent than its parts, and
a context hardly rarer than its shorter ending can't tell enough.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from shelfstream.llm.words import mix

DEPTH = 3
COUNTED = ((1,), (2, 3))  # context lengths whose sequences are counted by one question
QUESTIONS = len(COUNTED) + 1
LEAST_SEEN = 2  # times, for a context to count and for a sequence to be evidence
NAT = 64  # evidence is summed in whole 64ths of a nat, so the order of adding doesn't matter
EVIDENCE = 10 * NAT  # by which a context must tell more than its shorter ending
SMOOTHING = 4.0
SCORED = 1 << 36  # added to a pair's count for each slice that has it in a text outside the training texts
_BASE = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Places:
    """The symbols of a slice in a row, ``DEPTH`` ends before each text.

    ``counts`` are those of each symbol over the training texts, for the ends
    before a text the number of texts; ``before`` marks these ends and
    ``train`` the places of training texts.
    """

    symbols: np.ndarray
    counts: np.ndarray
    before: np.ndarray
    train: np.ndarray


@dataclass
class _Level:
    """Places whose context of one length is known: the context, its count and that of the whole sequence.

    ``open`` marks the contexts that may have enough evidence to be kept.
    """

    at: np.ndarray
    context: np.ndarray
    whole: np.ndarray
    n: np.ndarray
    open: np.ndarray


def question(places: Places, root: np.ndarray, answers: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted keys to sum over all slices, and this slice's values, after the ``answers`` so far.

    All questions but the last count sequences.  The last sums up the evidence
    for contexts, and is answered by whether it reaches ``EVIDENCE``.
    """
    levels, keys, own = _levels(places, answers)
    if len(answers) < len(COUNTED):
        return keys, own
    gains = []
    for level, shorter in zip(levels, _smoothed(root, levels)):
        told = places.train[level.at] & (level.n >= LEAST_SEEN)
        gain = np.zeros(len(level.at))
        gain[told] = np.rint(NAT * np.log(level.n[told] / level.whole[told] / shorter[level.at[told]]))
        gains.append(gain[level.open])
    keys, inverse = _contexts(levels)
    return keys, np.bincount(inverse, np.concatenate(gains), len(keys)).astype(np.int64)


def log_probability(places: Places, root: np.ndarray, answers: list[np.ndarray]) -> np.ndarray:
    """Log10 probability of the symbol at each place, from the answers to all questions."""
    levels, _, _ = _levels(places, answers)
    kept = answers[-1][_contexts(levels)[1]] > 0
    value = root.copy()
    for level, longer in zip(levels, _smoothed(root, levels)[1:]):
        at = level.at[level.open]
        stays, kept = at[kept[:len(at)]], kept[len(at):]
        value[stays] = longer[stays]
    return np.log10(value)


def _contexts(levels: list[_Level]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct open contexts of all lengths, and where each level's open contexts stand among them."""
    return np.unique(np.concatenate([level.context[level.open] for level in levels]), return_inverse=True)


def _levels(places: Places, answers: list[np.ndarray]) -> tuple[list[_Level], np.ndarray, np.ndarray]:
    """All lengths that were answered, and the next question's distinct sequences with their counts in this slice."""
    levels, grams, n = [], places.symbols, places.counts
    ending = np.full(len(n), np.inf)  # counts of the next shorter contexts
    for number in range(len(COUNTED)):
        masks = _longer(places, n) if number else [~places.before & (np.roll(n, 1) >= LEAST_SEEN)]
        # A training text's own sequence is unique if a part of it is, and matters then only to texts outside.
        part, unknown = n, (n > places.train) | (places.train & outside) if number else np.ones(len(n), bool)
        at, contexts, sequences = [], [], []
        for mask in masks:
            context, grams = np.roll(grams, 1), mix((np.roll(grams, 1) + np.uint64(1)) * _BASE + places.symbols)
            at.append(np.flatnonzero(mask))
            contexts.append(context[at[-1]])
            sequences.append(grams[mask & unknown])
        keys, inverse = np.unique(np.concatenate(sequences), return_inverse=True)
        if number == len(answers):
            own = np.concatenate([places.train[mask & unknown] for mask in masks])
            values = np.bincount(inverse, own, len(keys)).astype(np.int64)
            return levels, keys, values if number else values + SCORED * (np.bincount(inverse, ~own, len(keys)) > 0)
        found = answers[number][inverse]
        if not number:
            outside = np.zeros(len(n), bool)
            outside[masks[0]], found = found >= SCORED, found % SCORED
        for mask, here, context in zip(masks, at, contexts):
            whole = np.roll(n, 1)
            n = np.where(places.before, places.counts, np.where(mask, part, 0.0))
            asked = np.flatnonzero(mask & unknown)
            n[asked], found = found[:len(asked)], found[len(asked):]
            seen = whole[here] >= LEAST_SEEN
            here, context = here[seen], context[seen]
            levels.append(_Level(here, context, whole[here], n[here], _may_tell(whole[here], ending[here])))
            ending = whole
    return levels, np.zeros(0, np.uint64), np.zeros(0, np.int64)


def _longer(places: Places, pairs: np.ndarray) -> list[np.ndarray]:
    """Where contexts of two and of three symbols matter, given how often the pair ending at each place was seen."""
    two, part = np.roll(pairs, 1), np.roll(pairs, 2)
    inside = ~places.before & (two >= LEAST_SEEN)
    most = (two + SMOOTHING) * np.exp(0.5 / NAT - 1)  # the count with which a longer context could tell most
    three = inside & (part >= LEAST_SEEN) & _may_tell(np.minimum(np.minimum(two, part), most), two)
    # Longer contexts are smoothed with those of two symbols, and counted as the sequence one place before.
    return [inside & (_may_tell(two, np.roll(places.counts, 1)) | three | np.roll(three, -1)), three]


def _may_tell(whole: np.ndarray, ending: np.ndarray) -> np.ndarray:
    """Whether contexts seen ``whole`` times, their shorter endings ``ending`` times, can reach ``EVIDENCE``.

    A symbol is at most (ending + SMOOTHING) / whole times as likely after the
    context as after its ending; rounding adds half a unit at most.
    """
    whole = np.maximum(whole, 1)
    return whole * (NAT * np.log((ending + SMOOTHING) / whole) + 0.5) >= EVIDENCE - 1


def _smoothed(root: np.ndarray, levels: list[_Level]) -> list[np.ndarray]:
    """Probabilities at all places after contexts of no symbol, one symbol and so on."""
    values = [root]
    for level in levels:
        value = values[-1].copy()
        value[level.at] = (level.n + SMOOTHING * value[level.at]) / (level.whole + SMOOTHING)
        values.append(value)
    return values
