"""Small tables with results worked out by hand; all rows are made up for these tests."""

from __future__ import annotations

import datetime as dt
import json
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from helpers import records
from shelfstream.operators import alerts, feed, metrics, products, requests
from shelfstream.plans import streams
from shelfstream.schemas import ALERT_RULE, JMX_READING, METRIC_SAMPLE, RECORD
from shelfstream.sources.records import kafka_stream

T0 = dt.datetime(2026, 3, 2)


def at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def samples(spark, rows):
    return spark.createDataFrame([(m, j, i, labels, at(s).replace(tzinfo=dt.timezone.utc), float(v)) for m, j, i, labels, s, v in rows],
                                 METRIC_SAMPLE)


@pytest.fixture(scope="module")
def brokers(spark):
    return samples(spark, [
        ("up", "kafka-brokers", "b1", {}, 0, 1), ("up", "kafka-brokers", "b1", {}, 0, 1), ("up", "kafka-brokers", "b2", {}, 15, 0),
        ("up", "zookeeper", "z1", {}, 0, 0), ("bytes", "kafka-brokers", "b1", {"topic": "t", "cluster": "c"}, 30, 7),
        ("bytes", "kafka-brokers", "b1", {"cluster": "c"}, 45, 8), ("bytes", "kafka-brokers", "b1", {"topic": "u", "cluster": "c"}, 60, float("nan"))])


def test_metric_selectors(spark, brokers):
    def found(*args):
        return sorted((r.instance, (r.ts - T0).seconds) for r in metrics.select_samples(brokers, *args).collect())
    assert found() == [("b1", 0), ("b1", 0), ("b2", 15)]
    assert found("up", {}) == [("b1", 0), ("b1", 0), ("b2", 15), ("z1", 0)]
    assert found("up", {"job": "kafka-brokers", "instance": "b2"}) == [("b2", 15)]
    assert found("bytes", {"topic": "t"}) == [("b1", 30)] and found("bytes", {"topic": "T"}) == found("bytes", {"rack": "r"}) == []
    assert found("bytes", {"cluster": "c"}, "2026-03-02 00:00:30", "2026-03-02 00:00:45") == [("b1", 30), ("b1", 45)]
    assert metrics.select_samples(brokers, "bytes", {"topic": "t"}).first().labels == [("cluster", "c"), ("topic", "t")]


def test_thresholds(spark, brokers):
    rules = spark.createDataFrame([("Down", "up", "kafka-brokers", "==", 0.0, 60, "critical", "", ""), ("AnyDown", "up", None, "==", 0.0, 60, "warning", "", ""),
                                   ("Busy", "bytes", None, ">", 7.0, 60, "warning", "", ""), ("Odd", "up", None, "<", 5.0, 60, "warning", "", "")], ALERT_RULE)
    found = sorted((r.alertname, r.instance, r.value) for r in alerts.threshold_breaches(brokers, rules).collect())
    assert found == [("AnyDown", "b2", 0.0), ("AnyDown", "z1", 0.0), ("Busy", "b1", 8.0), ("Down", "b2", 0.0)]


def test_resolved_alerts(spark):
    table = samples(spark, [("up", "j", i, {}, s, 0 if s in down else 1) for i, down in (("b1", range(15, 90)), ("b2", range(45, 200))) for s in range(0, 150, 15)])
    rules = spark.createDataFrame([("Down", "up", None, "==", 0.0, 30, "critical", "", "")], ALERT_RULE)
    rows = alerts.resolved_events(alerts.episodes(table, rules)).collect()
    assert [(r.alertname, r.instance, r.fired_at, r.resolved_at) for r in rows] == [("Down", "b1", at(45), at(90))]


def test_scrape_targets_and_readings(spark):
    bean = "kafka.server<type=ReplicaManager, name=LeaderCount><>Value"
    readings = spark.createDataFrame([(b, t, at(s).replace(tzinfo=dt.timezone.utc), float(v)) for b, t, s, v in [
        (bean, "b1:9999", 0, 3), (bean, "b1:9999", 0, 5), (bean, "b1:9999", 15, 4), (bean, " B1:9999", 0, 1), ("java.lang<type=Memory><>Used", "b3:9999", 0, 1)]], JMX_READING)
    targets = {tuple(r) for r in metrics.relabel_targets(readings).collect()}
    assert targets == {(t, "kafka-brokers", t, t, "jmx-exporter:9110") for t in ("b1:9999", " B1:9999", "b3:9999")}
    stored = sorted(tuple(r) for r in metrics.ingest_readings(readings).collect())
    name = "kafka_server_ReplicaManager_LeaderCount"
    assert stored == [(name, "kafka-brokers", " B1:9999", at(0), 1.0), (name, "kafka-brokers", "b1:9999", at(0), 5.0), (name, "kafka-brokers", "b1:9999", at(15), 4.0)]


def test_dashboard_panels(spark):
    table = samples(spark, [(metrics.UP, "kafka-brokers", "b1", {}, s, s < 15) for s in (0, 15)] + [(metrics.UP, "zookeeper", "z1", {}, 0, 1)]
                    + [(metrics.ACTIVE_CONTROLLERS, "kafka-brokers", "b1", {}, 0, 1), (metrics.UNDER_REPLICATED, "kafka-brokers", "b1", {}, 0, 2)] * 2
                    + [(m, "kafka-brokers", "b1", {"topic": "t"}, s, f * s) for m, f in ((metrics.BYTES_IN, 2), (metrics.BYTES_OUT, 3)) for s in (15, 30)])
    found = sorted((r.panel, r.instance, (r.ts - T0).seconds, r.value) for r in metrics.dashboard(table).collect())
    ticks = [30, 45, 60]  # both samples lie in the minute before each
    assert found == sorted([("active_controller", "b1", 0, 1.0), ("broker_status", "b1", 15, 0.0), ("under_replicated", "b1", 0, 2.0)]
                           + [("bytes_in", "b1", t, 2.0) for t in ticks] + [("bytes_out", "b1", t, 3.0) for t in ticks])


def test_client_behaviour(spark):
    rows = [("u1", "search", "red", 10), ("u1", "search", "red", 20), ("u1", "search", "", 5), ("u1", "search", None, None), ("u1", "recommendations", None, 99),
            ("u2", "recommendations", None, None), (None, "search", "red", 1)]
    decoded = spark.createDataFrame([("ok", u, t, q, None if s is None else at(s).replace(tzinfo=dt.timezone.utc)) for u, t, q, s in rows]
                                    + [("malformed", "u1", "search", "x", None)], "status string, user_id string, type string, norm_query string, event_ts timestamp")
    found = {tuple(r) for r in requests.client_behaviour(decoded).collect()}
    assert found == {("u1", 4, 1, 1, at(5), at(99)), ("u2", 0, 1, 0, None, None)}


def test_times_in_payloads(spark):
    table = records(spark, [(0, 5, '{"a":1,"@timestamp":"old","b":{"c":[1,null]}}'), (0, 6, "{}"), (0, 7, "[1]"), (0, 8, None)])
    rows = {r.offset: json.loads(r.document) for r in feed.insert_record_timestamp(table).collect()}
    start = int(T0.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    assert rows == {5: {"a": 1, "b": {"c": [1, None]}, "@timestamp": start + 5000}, 6: {"@timestamp": start + 6000}}


def test_processing_time(spark):
    before = dt.datetime.now(dt.timezone.utc)
    stamps = {r.timestamp for r in products.stamp_processing_time(spark.range(1000).repartition(4)).collect()}
    fixed = products.stamp_processing_time(spark.range(2), F.lit("2026-03-02 00:00:07").cast("timestamp")).collect()
    after = dt.datetime.now(dt.timezone.utc)
    assert len(stamps) == 1 and {r.timestamp for r in fixed} == {at(7)}
    assert before.timestamp() <= stamps.pop().replace(tzinfo=dt.timezone.utc).timestamp() <= after.timestamp()


def test_feed_quality(spark):
    product = records(spark, [(0, 0, '{"product_id":"p"}'), (0, 1, '{"product_id":"p"}'), (0, 3600, "{oops"), (1, 2, None), (1, 3, ""), (1, 4, '{"stock":{"available":"x"}}')])
    request = records(spark, [(2, 0, '{"type":"search","data":{"action":"search","query":"q","user_id":"u"},"timestamp":"2026-03-02T00:00:00"}'), (2, 1, "x")])
    found = {(r.topic, r.partition, r.hour, r.status, r.messages) for r in feed.feed_quality(product, request.withColumn("topic", F.lit("client_queries"))).collect()}
    assert found == {("products", 0, at(0), "ok", 2), ("products", 0, at(3600), "malformed", 1), ("products", 1, at(0), "null", 1), ("products", 1, at(0), "empty", 1),
                     ("products", 1, at(0), "bad_field", 1), ("client_queries", 2, at(0), "ok", 1), ("client_queries", 2, at(0), "malformed", 1)}


def test_statistics_of_the_current_state(spark):
    rows = [("p1", "A", "s1", (10.0, "RUB"), (5, 0)), ("p2", "A", "s1", None, (None, 1)), ("p3", "a", None, (30.0, "USD"), None), ("p4", None, "s1", (2.0, None), (1, 0))]
    current = spark.createDataFrame(rows, "product_id string, category string, store_id string, price struct<amount:double,currency:string>, stock struct<available:int,reserved:int>")
    assert {tuple(r) for r in products.category_stats_current(current).collect()} == {("A", 2, 10.0, 5), ("a", 1, 30.0, None), (None, 1, 2.0, 1)}
    assert {tuple(r) for r in products.store_catalog_stats(current).collect()} == {("s1", 3, 1, 6, 6.0), (None, 1, 1, None, 30.0)}


def test_topic_scan_passes_every_message_on(spark, scratch):
    table = records(spark, [(i % 3, i, None if i % 5 == 0 else f"text {i}", b"k") for i in range(20)])
    table.repartition(3).write.parquet(f"{scratch}/product_records.parquet")
    found = streams.topic_stream_scan(spark, scratch)
    assert found.schema == RECORD and sorted(map(tuple, found.collect()), key=lambda r: r[4]) == [tuple(r) for r in table.orderBy("offset").collect()]


def test_topic_source_options():
    """A stand-in for the session notes what is asked of the topic source, so no broker is needed."""
    asked = {}

    class Reader:
        def format(self, name):
            asked["format"] = name
            return self

        def option(self, key, value):
            asked[key] = value
            return self

        def options(self, **more):
            asked.update(more)
            return self

        def load(self):
            return self

        def select(self, *columns):
            asked["columns"] = columns
            return self

    session = SimpleNamespace(readStream=Reader(), sparkContext=SimpleNamespace(defaultParallelism=6))
    kafka_stream(session, ["products", "client_queries"], {"kafka.bootstrap.servers": "broker:9093", "maxOffsetsPerTrigger": "5000"})
    assert asked["format"] == "kafka" and asked["subscribe"] == "products,client_queries" and asked["startingOffsets"] == "earliest"
    assert asked["kafka.bootstrap.servers"] == "broker:9093" and asked["maxOffsetsPerTrigger"] == "5000"
    assert asked["minPartitions"] == "6" and asked["columns"] == tuple(RECORD.fieldNames())
