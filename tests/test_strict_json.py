"""Payloads that look like JSON but aren't one object; all texts are made up for these tests."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from shelfstream.functions.monitoring import shortest_number
from shelfstream.functions.payloads import compact_json, is_json_object, set_json_field
from shelfstream.functions.times import parse_iso_timestamp
from shelfstream.operators import products
from shelfstream.sources.tables import table_stream
from shelfstream.schemas import METRIC_SAMPLE
from shelfstream.streaming.metrics import start_counter_rates
from shelfstream.streaming.products import start_banned_filter

PRODUCT = '{"product_id":"p-1","category":"Дом","price":{"amount":12.5,"currency":"RUB"},"stock":{"available":3}}'


def messages(spark, texts):
    return spark.createDataFrame([(0, i, bytearray(t if isinstance(t, bytes) else t.encode())) for i, t in enumerate(texts)],
                                 "partition int, offset long, value binary")


def test_only_one_whole_object_counts(spark):
    texts = {'{"a":1}': True, "{}": True, ' {"a":1}\n': True, '{"a":1} x': False, '{"a":1}{"b":2}': False,
             '{"a":1},{"b":2}': False, "{'a':1}": False, '{"a":NaN}': False, "[1]": False, '{"a":1': False, "": False}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", is_json_object(F.col("t"))).collect()
    assert dict(map(tuple, rows)) == texts


BROKEN = [f"{PRODUCT}{tail}" for tail in (
    "]", "}", "] x", "} x", " junk", "]}", "}]", '] , {"a":1}', '} , "b":{"a":1}', ",", "[]", PRODUCT, "\u0000", "]]]", '}, "k":1', "],[1")]
BROKEN += [PRODUCT.replace('"', "'"), f"[{PRODUCT}]", f"x{PRODUCT}", PRODUCT[:-1], f'"k":{PRODUCT}', json.dumps(PRODUCT)]


def test_a_product_cut_at_any_byte_counts_under_the_null_category(spark):
    whole = PRODUCT.encode()
    cut = messages(spark, [whole[:n] for n in range(len(whole))])
    decoded = products.decode_products(cut, ["category", "price", "stock"], with_status=False)
    rows = products.category_stats(decoded).collect()
    assert [(r.category, r.product_count, r.avg_price, r.total_available) for r in rows] == [(None, len(whole), None, None)]


def test_quoted_not_a_number_is_a_bad_field(spark):
    texts = [PRODUCT.replace("12.5", v) for v in ('"NaN"', '"Infinity"', '"12.5"', "12.5")]
    rows = products.decode_products(messages(spark, texts), ["price"]).orderBy("offset").collect()
    assert [(r.status, r.price.amount) for r in rows] == [("bad_field", None)] * 3 + [("ok", 12.5)]


def test_objects_with_repeated_inner_keys_are_kept(spark):
    row = spark.createDataFrame([('{"a":{"b":1,\n"b":2}}',)], "t string").select(
        compact_json(F.col("t")).alias("line"), set_json_field(F.col("t"), "k", F.lit("5")).alias("more")).first()
    assert "\n" not in row.line and json.loads(row.line) == {"a": {"b": 2}}
    assert json.loads(row.more) == {"a": {"b": 2}, "k": 5}


@pytest.mark.parametrize("value, text", [
    (12345678.5, "12345678.5"), (1e15, "1" + "0" * 15), (1e20, "1" + "0" * 20), (1.5e-7, "0.00000015"), (-2.25e10, "-22500000000"),
    (3.0, "3"), (100.0, "100"), (0.0, "0"), (2.5, "2.5"), (float("nan"), "NaN")])
def test_numbers_in_messages_are_plain_decimals(spark, value, text):
    assert spark.range(1).select(shortest_number(F.lit(value))).first()[0] == text


def test_a_timestamp_with_a_line_feed_is_null(spark):
    assert spark.range(1).select(parse_iso_timestamp(F.lit("2026-03-02T10:00:00\n"))).first()[0] is None


def test_rate_stream_drops_old_state(spark, scratch, sf0001):
    samples = spark.read.schema(METRIC_SAMPLE).parquet(f"{sf0001}/metric_samples.parquet")
    cuts = samples.selectExpr("percentile_approx(unix_seconds(ts), array(0.25, 0.5, 0.75)) q").first().q
    for i, (a, b) in enumerate(zip([0, *cuts], [*cuts, 1 << 40])):
        samples.where(f"unix_seconds(ts) >= {a} and unix_seconds(ts) < {b}").coalesce(1).write.mode("append").parquet(
            f"{scratch}/metric_samples.parquet")
    query = start_counter_rates(table_stream(spark, scratch, "metric_samples", METRIC_SAMPLE, max_files_per_trigger=1),
                                f"{scratch}/rates", f"{scratch}/checkpoint")
    query.awaitTermination()
    assert sum(p["stateOperators"][0]["numRowsRemoved"] for p in query.recentProgress if p["stateOperators"]) > 0
