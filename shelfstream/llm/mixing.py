"""Mixing a corpus to target shares of its domains.

Documents belong to domains softly: a naive Bayes classifier, learnt from the
rows whose domain is known, gives each document a probability for every
domain.  Projected gradient steps then find how often to use each document so
that the expected tokens of every domain meet their targets.  Everything runs
as DataFrame expressions; the driver holds one number per domain and step.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfstream.llm.storage import saved

BUCKETS = 4096  # words are counted by hash
TRAIN_ROWS = 20_000
EVIDENCE_WORDS = 30  # longer texts count as so many words, else every posterior would be 0 or 1
STEPS = 60


@dataclass
class Mixture:
    """Use rates as an expression over ``text``, and the fitted documents.

    ``documents`` has ``doc_id``, ``n_tokens``, ``posterior`` (by the order of
    ``domains``) and ``rate``.  ``expected`` are the domains' token shares.
    """

    domains: list[str]
    rate: Column
    documents: DataFrame
    expected: dict[str, float]


def fit_mixture(docs: DataFrame, domain: str, targets: dict[str, float], min_rate: float = 0.0,
                tolerance: float = 0.001, train_rows: int = TRAIN_ROWS) -> Mixture:
    """Fit a use rate of at least ``min_rate`` for every row of ``docs``.

    ``targets`` gives each domain's share of the tokens; shares are scaled to
    sum to 1.  ``domain`` names the column that holds the known domain; rows
    where it is null or has no target are only classified.  About
    ``train_rows`` known rows are learnt from, picked by hash.  The mixture
    has as many tokens as ``docs``, or with a ``min_rate`` so many that no
    domain has to shrink below it.

    A token is a run of characters between spaces.  Null and empty texts have
    none, the prior as posterior, and a rate like any other.  A domain without
    any tokens can't reach its target; the others keep theirs.
    """
    names = sorted(targets)
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, " "), lambda w: w != "")
    posterior = _posterior(docs, domain, names, words, train_rows)
    counted = docs.select("doc_id", words.alias("_words")).select(
        "doc_id", F.size("_words").cast("long").alias("n_tokens"), _buckets(F.col("_words")).alias("_buckets"))
    fitted = saved(counted.select("doc_id", "n_tokens", posterior(F.col("_buckets")).alias("posterior")), "mixing")

    def totals(rate: Column) -> list[float]:
        row = fitted.agg(*(F.sum(F.col("n_tokens") * rate * F.col("posterior")[k]) for k in range(len(names)))).first()
        return [float(x or 0) for x in row]

    have = totals(F.lit(1.0))
    share = [targets[n] / sum(targets.values()) for n in names]
    size = max([sum(have), *(min_rate * h / s for h, s in zip(have, share) if s)])
    steps: list[list[float]] = []
    now = have
    for _ in range(STEPS):
        # A domain's error divided by its tokens: with this scaling a step of 1 always converges.
        error = [(n - size * s) / h if h else 0.0 for n, s, h in zip(now, share, have)]
        if max(abs(e) * h / max(size * s, 1) for e, h, s in zip(error, have, share)) <= tolerance:
            break
        steps.append(error)
        now = totals(_rate(steps, F.col("posterior"), min_rate))
    rate = _rate(steps, F.col("posterior"), min_rate)
    by_text = F.transform(F.array(posterior(_buckets(words))), lambda p: _rate(steps, p, min_rate))[0]
    total = sum(now) or 1.0
    return Mixture(names, by_text, fitted.withColumn("rate", rate), {n: x / total for n, x in zip(names, now)})


def copies(rate: Column, key: Column) -> Column:
    """A whole number of uses whose mean is ``rate``, settled by a hash of ``key``."""
    return F.floor(rate + F.pmod(F.xxhash64(key), F.lit(1 << 20)) / (1 << 20)).cast("int")


def mixed(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """``docs`` with every row repeated by its rate; a row with no use goes."""
    # The generator over one value keeps the rate from being worked out again for a filter on it.
    uses = docs.select(F.struct("*").alias("doc"), F.explode(F.array(copies(mixture.rate, F.col("doc_id")))).alias("uses"))
    return uses.select("doc", F.explode(F.array_repeat(F.lit(1), F.col("uses")))).select("doc.*")


def _buckets(words: Column) -> Column:
    return F.transform(words, lambda w: F.pmod(F.xxhash64(w), F.lit(BUCKETS)).cast("int"))


def _numbers(values: list, kind: str) -> Column:
    """Many constants as one literal, which the optimizer folds."""
    return F.from_json(F.lit(json.dumps(values)), kind)


def _posterior(docs: DataFrame, domain: str, names: list[str], words: Column, rows: int):
    """A function from a column of word buckets to the domains' probabilities."""
    known = docs.where(F.col(domain).isin(names))
    total = known.count()
    picked = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < 1_000_000 * rows / max(total, 1)
    chosen = known.where(picked).select(F.col(domain).alias("_domain"), words.alias("_words"))
    prior = {r[0]: r[1] for r in chosen.groupBy("_domain").count().collect()}
    seen = {n: [0] * BUCKETS for n in names}
    by_word = chosen.select("_domain", F.explode("_words").alias("_word")).groupBy(
        "_domain", F.pmod(F.xxhash64("_word"), F.lit(BUCKETS)).cast("int").alias("_bucket")).count()
    for name, bucket, count in by_word.collect():  # a row per domain and bucket at most
        seen[name][bucket] = count
    tables = []
    for name in names:
        all_words = sum(seen[name]) + 0.5 * BUCKETS
        tables.append(_numbers([round(math.log((c + 0.5) / all_words), 6) for c in seen[name]], "array<double>"))
    priors = [math.log((prior.get(n, 0) + 1) / (sum(prior.values()) + len(names))) for n in names]

    def posterior(buckets: Column) -> Column:
        weight = F.least(F.lit(1.0), EVIDENCE_WORDS / F.greatest(F.size(buckets), F.lit(1)))
        scores = F.array(*(
            F.lit(p) + weight * F.aggregate(buckets, F.lit(0.0), lambda a, b: a + t[b])
            for p, t in zip(priors, tables)))
        # transform over an array of one gives each intermediate result a name, so it is computed once
        powers = F.transform(F.array(scores), lambda s: F.transform(s, lambda x: F.exp(x - F.array_max(s))))
        return F.transform(powers, lambda e: F.transform(
            e, lambda x: x / F.aggregate(e, F.lit(0.0), lambda a, b: a + b)))[0]

    return posterior


def _rate(steps: list[list[float]], posterior: Column, min_rate: float) -> Column:
    """The rate after all gradient steps, each followed by a projection to ``min_rate`` or more."""
    if not steps:
        return F.lit(max(1.0, min_rate))
    return F.aggregate(
        _numbers(steps, "array<array<double>>"), F.lit(1.0),
        lambda rate, step: F.greatest(F.lit(float(min_rate)), rate - reduce(
            lambda a, b: a + b, (posterior[k] * step[k] for k in range(len(steps[0]))))))
