"""Metric series queries, rates and alerting on hand-worked timelines."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelfstream.operators import alerts, metrics, notices

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
# Made-up alert rules and series for the tests.
RULES = [("KafkaBrokerDown", "up", "kafka-brokers", "==", 0.0, 60, "critical",
          "Broker down ({{ $labels.instance }})", "{{ $labels.instance }} value {{ $value }}"),
         ("Under", "under", None, ">", 0.0, 300, "warning", "s", "d")]


def samples(spark, rows):
    data = [(m, j, i, labels or {}, T0 + dt.timedelta(seconds=s), float(v)) for m, j, i, labels, s, v in rows]
    return spark.createDataFrame(data, "metric string, job string, instance string, "
                                       "labels map<string,string>, ts timestamp, value double")


def rules(spark):
    return spark.createDataFrame(RULES, "alertname string, metric string, job string, op string, "
                                        "threshold double, hold_seconds int, severity string, "
                                        "summary string, description string")


def test_rate_example_and_reset(spark):
    rows = [("bytes", "j", "i", {"t": "x"}, s, v) for s, v in [(15, 100), (30, 130), (45, 15), (60, 60)]]
    got = {r.tick: r.rate for r in metrics.counter_rates(samples(spark, rows), ["bytes"]).collect()}
    assert got[T0.replace(tzinfo=None) + dt.timedelta(seconds=60)] == pytest.approx(2.0)
    assert got[T0.replace(tzinfo=None) + dt.timedelta(seconds=30)] == pytest.approx(2.0)
    assert T0.replace(tzinfo=None) + dt.timedelta(seconds=15) not in got


def test_dedup_keeps_greatest_and_nan(spark):
    rows = [("m", "j", "i", {"b": "2", "a": "1"}, 0, 1.0), ("m", "j", "i", {"a": "1", "b": "2"}, 0, 3.0),
            ("m", "j", "i", {"a": "1", "b": "2"}, 15, float("nan")), ("m", "j", "i", {"a": "1", "b": "2"}, 15, 9.0)]
    got = sorted(metrics.dedup_samples(samples(spark, rows)).collect(), key=lambda r: r.ts)
    assert len(got) == 2 and got[0].value == 3.0
    assert got[0].labels == [("a", "1"), ("b", "2")]
    assert got[1].value != got[1].value


def test_gaps_latest_availability(spark):
    rows = [("up", "kafka-brokers", "b1", {}, s, v) for s, v in [(0, 1), (15, 1), (30, 0), (75, 1), (75, 1)]]
    df = samples(spark, rows)
    gaps = metrics.scrape_gaps(df).collect()
    assert [(g.missing_steps) for g in gaps] == [2]
    latest = metrics.latest_values(df, metrics.status_panels_selection()).collect()
    assert [(r.instance, r.value) for r in latest] == [("b1", 1.0)]
    av = metrics.availability(df).first()
    assert (av.samples, av.up_samples, av.availability) == (4, 3, 0.75)


def episodes_of(spark, timeline):
    rows = [("up", "kafka-brokers", "b1", {}, s, v) for s, v in timeline]
    return alerts.episodes(samples(spark, rows), rules(spark)).collect()


def test_short_breach_never_fires(spark):
    assert episodes_of(spark, [(0, 0), (15, 0), (30, 0), (45, 0), (60, 1)]) == []


def test_fires_after_hold_and_resolves(spark):
    eps = episodes_of(spark, [(s, 0) for s in range(0, 121, 15)] + [(135, 1), (150, 1)])
    assert len(eps) == 1
    e = eps[0]
    assert (e.started_at, e.fired_at, e.resolved_at) == tuple(
        T0.replace(tzinfo=None) + dt.timedelta(seconds=s) for s in (0, 60, 135))
    rendered = alerts.render_alerts(alerts.episodes(samples(spark, [
        ("up", "kafka-brokers", "b1", {}, s, 0) for s in range(0, 121, 15)]), rules(spark)), rules(spark)).first()
    assert rendered.summary == "Broker down (b1)" and rendered.description == "b1 value 0"


def test_still_breaching_at_last_tick_and_gap_breaks(spark):
    eps = episodes_of(spark, [(s, 0) for s in range(0, 91, 15)])
    assert len(eps) == 1 and eps[0].resolved_at is None
    gap = [(s, 0) for s in (0, 15, 30, 45)] + [(75, 0), (90, 0)]
    assert episodes_of(spark, gap) == []


def test_digest_and_notifications_end_to_end(spark):
    rows = [("up", "kafka-brokers", "b1", {}, s, 0 if s <= 120 else 1) for s in range(0, 600, 15)]
    df = samples(spark, rows)
    eps = alerts.episodes(df, rules(spark))
    rows = notices.notices(notices.checked(notices.episode_times(eps), F.unix_seconds(alerts.last_tick_time(df))))
    dig = notices.digest(rows).orderBy("sent_at").collect()
    assert [(r.sent_at - T0.replace(tzinfo=None)).seconds for r in dig] == [90, 390]
    notes = notices.messages(rows, rules(spark)).collect()
    msgs = sorted((r.status, r.message) for r in notes)
    assert msgs[0] == ("firing", "\U0001F525 [FIRING] KafkaBrokerDown\nBroker down (b1)\nb1 value 0")
    assert msgs[1][1].startswith("✅ [RESOLVED] KafkaBrokerDown\n")


def test_notify_job_writes_digest_and_outbox(spark, sf001, scratch):
    from shelfstream.plans import monitoring
    monitoring.notify_job(spark, sf001, f"{scratch}/digest", f"{scratch}/outbox")
    digest = spark.read.parquet(f"{scratch}/digest")
    outbox = spark.read.parquet(f"{scratch}/outbox")
    listed = digest.selectExpr("size(firing) + size(resolved) AS n").groupBy().sum("n").first()[0]
    assert outbox.count() == listed > 0


def test_alert_state_keeps_two_minutes_of_a_long_first_batch():
    import json

    import pandas as pd

    from shelfstream.operators import alert_state

    class FirstBatch:
        exists, kept = False, None

        def getCurrentWatermarkMs(self):
            return 0

        def update(self, values):
            self.kept = values

        def setTimeoutTimestamp(self, ms):
            assert ms > 0

    # One sample per tick; breaching for ticks 1000 to 1019, then well.
    ticks = range(1000, 3000)
    batch = pd.DataFrame({
        "tick": ticks, "ts_us": [t * alert_state.STEP_US for t in ticks],
        "value": [0.0 if t < 1020 else 1.0 for t in ticks],
        "op": "==", "threshold": 0.0, "hold_ticks": 4, "severity": "critical"})
    state = FirstBatch()
    rows = pd.concat(alert_state.evaluate_series(("Down", "up", "j", "i", "[]"), iter([batch]), state))
    assert {s[0] for s in json.loads(state.kept[6])} == set(range(2991, 3000))
    final = rows[rows["final"] & rows["resolved_at"].notna()]
    assert list(final[["started_at", "fired_at", "resolved_at"]].itertuples(index=False, name=None)) == [
        (1000, 1004, 1020)]


def test_a_window_of_samples_is_sorted_once(spark):
    from shelfstream.streaming.metrics import rate_of_window
    at = dt.datetime(2026, 1, 1)
    samples = spark.createDataFrame([([(at + dt.timedelta(seconds=t), v) for t, v in [
        (45, 15.0), (15, 100.0), (60, 60.0), (30, 130.0), (30, 120.0)]],)], "s array<struct<ts: timestamp, value: double>>")
    rates = samples.select(rate_of_window(F.col("s")).alias("rate"), rate_of_window(F.slice("s", 1, 1)).alias("one"))
    assert [tuple(r) for r in rates.collect()] == [(2.0, None)]
    assert str(rate_of_window(F.col("s"))).count("array_sort") == 1
