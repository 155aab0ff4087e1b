"""Grouped notices against following each group check by check; the episodes are made up for these tests."""

from __future__ import annotations

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from plain_digest import replay_digest
from shelfstream.operators import alerts, notices

SCHEMA = ("alertname string, instance string, series string, fire_value double, fired long, resolved long, "
          "opened long, noticed long")


def found(spark, episodes, until):
    df = spark.createDataFrame([(a, s[0], s, 1.0, f, r, None, None) for a, s, f, r in episodes], SCHEMA)
    rows = notices.digest(notices.notices(notices.checked(df, F.lit(until))))
    return {(r.alertname, r.sent, tuple(r.firing), tuple(r.resolved))
            for r in rows.withColumn("sent", F.unix_seconds("sent_at")).collect()}


def expected(episodes, until):
    df = pd.DataFrame(episodes, columns=["alertname", "series", "fired", "resolved"]).astype({"resolved": "float"})
    df["until"] = until
    return {(r.alertname, r.sent_at, tuple(r.firing), tuple(r.resolved))
            for _, group in df.groupby("alertname") for r in replay_digest(group.reset_index(drop=True)).itertuples()}


def test_timelines(spark):
    assert found(spark, [("A", "s", 60, 390)], 10_000) == {("A", 90, ("s",), ()), ("A", 390, (), ("s",))}
    assert {r[1] for r in found(spark, [("A", "s", 60, None)], 30_000)} == {90, 10_890, 21_690}
    assert found(spark, [("A", "s", 60, None), ("A", "t", 100, 700), ("A", "u", 200, 250)], 1000) == {
        ("A", 90, ("s",), ()), ("A", 390, ("s", "t"), ()), ("A", 990, ("s",), ("t",))}
    assert found(spark, [("A", "s", 60, 75)], 1000) == set()


@pytest.mark.parametrize("seed", range(4))
def test_as_followed_check_by_check(spark, seed):
    rng = random.Random(seed)
    episodes = []
    for name in "ABCDEF":
        for series in ("s1", "s2", "s3", "s3"):  # one name for two series, as of two jobs
            at = 0
            for _ in range(rng.randint(0, 12)):
                at += 15 * rng.choice([1, 3, 10, 19, 20, 21, 40, 900])
                end = at + 15 * rng.choice([1, 2, 15, 20, 60, 2000])
                episodes.append((name, series, at, end))
                at = end
        if rng.random() < 0.3:
            episodes.append((name, "s4", at, None))
    until = rng.choice([5_000, 40_000, 90_000])
    episodes = [(a, s, f, r if r is not None and r <= until else None) for a, s, f, r in episodes if f <= until]
    assert found(spark, episodes, until) == expected(episodes, until) != set()


def test_stored_alerts(spark, sf001):
    samples = spark.read.parquet(f"{sf001}/metric_samples.parquet")
    eps = notices.episode_times(alerts.episodes(samples, spark.read.parquet(f"{sf001}/alert_rules.parquet"))).collect()
    until = spark.range(1).select(F.unix_seconds(alerts.last_tick_time(samples))).first()[0]
    episodes = [(r.alertname, r.series, r.fired, r.resolved) for r in eps]
    assert found(spark, episodes, until) == expected(episodes, until) != set()
