"""Column functions: tokens, queries, times, payload fields, naming, numbers."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from shelfstream.functions import monitoring, payloads, text, times


def one(spark, expr):
    return spark.range(1).select(expr.alias("x")).first().x


def test_tokens_split_on_marks_and_punctuation(spark):
    # "ă" written as "a" plus a combining breve splits the word.
    got = one(spark, text.tokens(F.lit("Умные ЧАСЫ xyz-12 éăb ²")))
    assert got == ["умные", "часы", "xyz", "12", "éa", "b"]
    assert one(spark, text.tokens(F.lit(None).cast("string"))) == []


def test_normalize_query_trims_outer_space_only(spark):
    assert one(spark, text.normalize_query(F.lit("\t  Смарт  ЧАСЫ  "))) == "смарт  часы"
    assert one(spark, text.normalize_query(F.lit(None).cast("string"))) is None


def test_parse_iso_timestamp(spark):
    cases = {
        "2026-03-02T00:02:59.644950": dt.datetime(2026, 3, 2, 0, 2, 59, 644950),
        "2026-03-02T00:02:59": dt.datetime(2026, 3, 2, 0, 2, 59),
        "2026-03-02T00:02:59.5Z": dt.datetime(2026, 3, 2, 0, 2, 59, 500000),
        "2026-03-02T10:00:00+03:00": dt.datetime(2026, 3, 2, 7, 0),
        "2026-03-02T10:00:00-01:30": dt.datetime(2026, 3, 2, 11, 30),
        "2026-02-30T00:00:00": None,
        "2026-03-02T24:00:00": None,
        "2026-03-02 10:00:00": None,
        "2026-03-02T10:00:00.1234567": None,
        "yesterday": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: r.t for r in df.select("s", times.parse_iso_timestamp(F.col("s")).alias("t")).collect()}
    assert got == cases


def test_iso_utc_text(spark):
    ts = F.lit("2026-03-02 10:00:00").cast("timestamp")
    assert one(spark, times.iso_utc_text(ts)) == "2026-03-02T10:00:00"
    ts = F.lit("2026-03-02 10:00:00.000250").cast("timestamp")
    assert one(spark, times.iso_utc_text(ts)) == "2026-03-02T10:00:00.000250"


def test_set_json_field_adds_replaces_and_keeps_values(spark):
    src = '{"a": 1.50, "b": {"c": [1, "x"]}, "kafka_timestamp": 5, "u": "мы"}'
    got = json.loads(one(spark, payloads.set_json_field(F.lit(src), "kafka_timestamp", F.lit("42"))))
    assert got == {"a": 1.5, "b": {"c": [1, "x"]}, "kafka_timestamp": 42, "u": "мы"}
    assert json.loads(one(spark, payloads.set_json_field(F.lit("{}"), "@timestamp", F.lit("7")))) == {"@timestamp": 7}
    for bad in ("[1]", "null", "{oops", ""):
        assert one(spark, payloads.set_json_field(F.lit(bad), "x", F.lit("1"))) is None


def test_compact_json_writes_non_ascii_raw(spark):
    line = one(spark, payloads.compact_json(F.lit('{"q": "\\u0447\\u0430\\u0441\\u044b",\n "n": 1}')))
    assert "\\u" not in line and "\n" not in line
    assert json.loads(line) == {"q": "часы", "n": 1}


def test_metric_name_rules(spark):
    cases = {
        "kafka.server<type=ReplicaManager, name=LeaderCount><>Value": "kafka_server_ReplicaManager_LeaderCount",
        "kafka.<name=ProduceLatency><>Percentile99": "kafka_ProduceLatency_Percentile99",
        "kafka.server<type=BrokerTopicStats, name=BytesInPerSec, topic=products><>Value":
            "kafka_server_BrokerTopicStats_BytesInPerSec_topic_products",
        "kafka.controller<type=KafkaController, name=ActiveControllerCount><>Value":
            "kafka_controller_KafkaController_ActiveControllerCount",
        "kafka.server<type=ReplicaManager,name=IsrShrinksPerSec><>Value": None,
        "kafka.server<type=Replica-Manager, name=X><>Value": None,
        "kafka.server<type=ReplicaManager, name=LeaderCount><>Count": None,
        "kafka.network<type=RequestMetrics, name=TotalTimeMs, request=Produce><>Mean": None,
        "kafkaXserver<type=A, name=B><>Value": "kafka_server_A_B",
    }
    df = spark.createDataFrame([(k,) for k in cases], "b string")
    got = {r.b: r.m for r in df.select("b", monitoring.metric_name(F.col("b")).alias("m")).collect()}
    assert got == cases


def test_shortest_number_and_render(spark):
    df = spark.createDataFrame([(3.0,), (2.5,), (0.1,), (-4.0,), (1e20,)], "v double")
    got = [r.s for r in df.select(monitoring.shortest_number(F.col("v")).alias("s")).collect()]
    assert got[:4] == ["3", "2.5", "0.1", "-4"]
    assert float(got[4]) == 1e20
    tpl = F.lit("{{ $labels.instance }} has {{ $value }} ({{ $labels.instance }})")
    assert one(spark, monitoring.render_template(tpl, F.lit("b:1"), F.lit(2.0))) == "b:1 has 2 (b:1)"


def test_series_name(spark):
    entries = monitoring.labels_entries(F.create_map(F.lit("topic"), F.lit("t"), F.lit("cluster"), F.lit("c0")))
    assert one(spark, monitoring.series_name(F.lit("h:1"), entries)) == "h:1{cluster=c0,topic=t}"
