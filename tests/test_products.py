"""Product decoding, statistics, moderation, current state and price history."""

from __future__ import annotations

import json
import random

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, records
from shelfstream.operators import feed, ordered, products

# Made-up payloads for the tests, deliberately corrupted ones included.
PAYLOADS = [
    '{"product_id": "p1", "name": "Умные часы", "price": {"amount": 10, "currency": "RUB"},'
    ' "category": "A", "stock": {"available": 5, "reserved": 1}, "extra": {"x": 1}}',
    '{"product_id": "p2", "price": {"amount": 30.0}, "category": "A", "stock": {"available": 7}}',
    '{"product_id": "p3", "price": null, "category": "A"}',
    '{"product_id": "p4", "price": {"amount": "12.5", "currency": "USD"}, "category": "B"}',
    '{"product_id": "p5", "stock": {"available": 1.5, "reserved": 2}, "category": "B"}',
    '{"product_id": "p6", "stock": {"available": 3000000000}, "category": " b"}',
    '{"product_id": 77, "name": 5, "tags": [1, "x", {"k": 1}], "specifications": {"w": 1.5, "o": {"z": [1]}}}',
    "{}",
    "{oops",
    "null",
    "[1, 2]",
    '{"product_id": "p1", "price": {"amount": 0}, "category": "A"}',
    '{"product_id": "p7", "price": {"amount": -3.5}, "category": null}',
    "",
    None,
]


def ref_status(text):
    if text is None:
        return "null"
    if text == "":
        return "empty"
    try:
        obj = json.loads(text)
    except ValueError:
        return "malformed"
    if not isinstance(obj, dict):
        return "malformed"
    price, stock = obj.get("price"), obj.get("stock")
    if isinstance(price, dict) and price.get("amount") is not None and (
            isinstance(price["amount"], bool) or not isinstance(price["amount"], (int, float))):
        return "bad_field"
    if isinstance(stock, dict):
        for k in ("available", "reserved"):
            v = stock.get(k)
            if v is not None and not (isinstance(v, int) and -2 ** 31 <= v < 2 ** 31):
                return "bad_field"
    return "ok"


@pytest.fixture()
def feed_rows(spark):
    return records(spark, [(0, i, p) for i, p in enumerate(PAYLOADS)])


def test_decode_status_matches_json_reading(feed_rows):
    got = {r.offset: r for r in products.decode_products(feed_rows).collect()}
    for i, p in enumerate(PAYLOADS):
        assert got[i].status == ref_status(p), p
    assert got[3].price.amount is None and got[3].price.currency == "USD"
    assert got[4].stock.available is None and got[4].stock.reserved == 2
    assert got[6].product_id == "77" and got[6].name == "5"
    assert got[6].tags == ["1", "x", '{"k":1}']
    assert got[6].specifications == {"w": "1.5", "o": '{"z":[1]}'}
    for i in (8, 9, 10, 13, 14):
        assert got[i].product_id is None and got[i].category is None


def test_category_stats_counts_every_message(spark, feed_rows):
    narrow = products.decode_products(feed_rows, fields=["category", "price", "stock"], with_status=False)
    stats = {r.category: r for r in products.category_stats(narrow).collect()}
    a = stats["A"]
    assert (a.product_count, a.avg_price, a.total_available) == (4, 40 / 3, 12)
    assert stats["B"].avg_price is None and stats["B"].total_available is None
    assert stats[" b"].product_count == 1
    nulls = stats[None]
    # {}, p7 and the five unusable payloads; product 77 has no category either
    assert nulls.product_count == 8 and nulls.avg_price == -3.5


def test_fixture_mean_with_null_price(spark):
    rows = records(spark, [(0, 0, '{"category": "C", "price": {"amount": 10}}'),
                           (0, 1, '{"category": "C", "price": {"amount": 30}}'),
                           (0, 2, '{"category": "C", "price": {"amount": null}}'),
                           (0, 3, "{oops")])
    stats = {r.category: r for r in products.category_stats(products.decode_products(rows)).collect()}
    assert (stats["C"].product_count, stats["C"].avg_price) == (3, 20.0)
    assert (stats[None].product_count, stats[None].avg_price, stats[None].total_available) == (1, None, None)


def test_current_state_takes_latest_usable_message(spark):
    rows = records(spark, [
        (0, 1, '{"product_id": "a", "name": "old", "price": {"amount": 1}}'),
        (0, 5, '{"product_id": "a", "name": "new"}'),
        (1, 0, '{"product_id": "a", "name": "later partition", "price": {"amount": 3}}'),
        (0, 9, "{oops"),
        (0, 10, '{"product_id": "b", "stock": {"available": "x"}}'),
    ])
    decoded = products.decode_products(rows, keep=("partition", "offset", "timestamp"))
    cur = {r.product_id: r for r in products.current_products(decoded).collect()}
    assert cur["a"].name == "later partition" and cur["a"].src_partition == 1
    assert cur["b"].stock.available is None and cur["b"].src_offset == 10
    merged = products.merge_current(products.current_products(decoded), products.current_products(decoded))
    assert_same_rows(merged.collect(), products.current_products(decoded).collect(), merged.columns)


def test_with_previous_across_segments_matches_brute_force(spark):
    rng = random.Random(3)
    rows = [(rng.choice("abc"), i, rng.randint(0, 3)) for i in range(400)]
    df = spark.createDataFrame(rows, "k string, o long, v int")
    got = ordered.with_previous(df, ["k"], ["o"], [F.floor(F.col("o") / 7)], ["v"])
    got = {(r.k, r.o): r.prev_v for r in got.collect()}
    last = {}
    for k, o, v in sorted(rows, key=lambda r: r[1]):
        assert got[(k, o)] == last.get(k), (k, o)
        last[k] = v


def test_price_changes(spark):
    rows = records(spark, [
        (0, 0, '{"product_id": "a", "price": {"amount": 1, "currency": "RUB"}}'),
        (0, 1, '{"product_id": "a", "price": {"amount": 1, "currency": "USD"}}'),
        (0, 2, '{"product_id": "a", "price": {"amount": "2"}}'),
        (0, 3, '{"product_id": "a", "price": {"amount": 2}}'),
        (0, 4, '{"product_id": "b", "price": {"amount": 5}}'),
        (1, 0, '{"product_id": "a", "price": {"amount": 1}}'),
    ])
    decoded = products.decode_products(rows, keep=("partition", "offset", "timestamp"))
    got = sorted((r.product_id, r.partition, r.offset, r.old_amount, r.new_amount)
                 for r in products.price_changes(decoded).collect())
    assert got == [("a", 0, 3, 1.0, 2.0), ("a", 1, 0, 2.0, 1.0)]


def test_drop_resends_keeps_least_position(spark):
    rows = records(spark, [(1, 0, "x", b"k"), (0, 5, "x", b"k"), (0, 6, "x", None),
                           (0, 7, None, None), (0, 8, None, None), (0, 9, "y", b"k")])
    kept = sorted((r.partition, r.offset) for r in products.drop_resends(rows).collect())
    assert kept == [(0, 5), (0, 6), (0, 7), (0, 9)]


def test_feed_filters_and_quarantine(spark, feed_rows):
    clean = {r.offset for r in feed.drop_malformed(feed_rows).collect()}
    assert clean == {i for i, p in enumerate(PAYLOADS) if ref_status(p) in ("ok", "null")}
    assert {r.offset for r in feed.drop_null_values(feed_rows).collect()} == \
        {i for i, p in enumerate(PAYLOADS) if p is not None}
    requests = records(spark, [(0, 0, '{"type": "search"}'), (0, 1, b"\xff{"), (0, 2, None)]) \
        .withColumn("topic", F.lit("client_queries"))
    q = {(r.topic, r.offset): r.status for r in feed.quarantine(feed_rows, requests).collect()}
    assert q[("client_queries", 1)] == "malformed" and q[("client_queries", 2)] == "null"
    assert ("client_queries", 0) not in q
    assert q[("products", 3)] == "bad_field" and q[("products", 13)] == "empty"


def test_stamps_and_publish(spark, feed_rows):
    now = F.lit("2026-03-02 00:00:01.5").cast("timestamp")
    stamped = {r.offset: json.loads(r.value) for r in feed.stamp_send_time(feed_rows, now).collect()}
    assert stamped[0]["kafka_timestamp"] == 1772409601500 and stamped[0]["extra"] == {"x": 1}
    assert 8 not in stamped and 7 in stamped
    messages, rejects = products.publish_products(products.decode_products(feed_rows))
    got = {r.offset: r for r in messages.collect()}
    assert got[0].key == b"p1"
    body = json.loads(got[0].value.decode("utf-8"))
    assert body["name"] == "Умные часы" and "description" not in body and "extra" not in body
    assert "Умные".encode() in got[0].value
    assert sorted(r.offset for r in rejects.collect()) == [7]


def test_send_delays_and_stockouts(spark):
    import datetime as dt
    from shelfstream.schemas import RECORD
    base = dt.datetime(2026, 3, 2, 10, tzinfo=dt.timezone.utc)
    ms = int(base.timestamp() * 1000)
    rows = [(None, json.dumps({"store_id": "s1", "kafka_timestamp": ms - d}).encode(), "products", 0, i,
             base) for i, d in enumerate([100, 200, 300, -50])]
    rows.append((None, b'{"store_id": "s1"}', "products", 0, 9, base))
    rows.append((None, b"{oops", "products", 0, 10, base))
    got = products.send_delays(spark.createDataFrame(rows, RECORD)).collect()
    assert len(got) == 1
    r = got[0]
    assert (r.store_id, r.messages, r.stamped, r.max_delay_ms) == ("s1", 5, 4, 300)
    assert r.p50_delay_ms in (100, 200)
    current = spark.createDataFrame(
        [("a", "C", (0, 1)), ("b", "C", (5, 9)), ("c", "C", None), ("d", "D", (3, 0))],
        "product_id string, category string, stock struct<available:int,reserved:int>")
    rep = {r.category: r for r in products.stockout_report(current).collect()}
    assert (rep["C"].products, rep["C"].with_stock, rep["C"].out_of_stock, rep["C"].over_reserved) == (3, 2, 1, 2)
    assert rep["C"].out_of_stock_share == 0.5 and rep["D"].out_of_stock == 0


def test_running_max_before_matches_brute_force(spark):
    rng = random.Random(5)
    rows = [(rng.choice("ab"), i, rng.randint(0, 50)) for i in range(300)]
    df = spark.createDataFrame(rows, "k string, o long, v long")
    got = ordered.running_max_before(df, ["k"], ["o"], [F.floor(F.col("o") / 11)], "v", "m")
    got = {(r.k, r.o): r.m for r in got.collect()}
    best = {}
    for k, o, v in rows:
        assert got[(k, o)] == best.get(k), (k, o)
        best[k] = max(best.get(k, v), v)


def test_late_arrivals(spark):
    import datetime as dt
    from shelfstream.schemas import RECORD
    base = dt.datetime(2026, 3, 2, 10, tzinfo=dt.timezone.utc)
    times = [0, 10, 5, 20, 2, 30]
    rows = [(None, b'{"store_id": "s"}', "products", 0, i, base + dt.timedelta(seconds=t))
            for i, t in enumerate(times)]
    rows.append((None, b"{oops", "products", 1, 0, base))
    got = {r.store_id: r for r in products.late_arrivals(spark.createDataFrame(rows, RECORD)).collect()}
    s = got["s"]
    assert (s.messages, s.late_messages, s.max_late_seconds) == (6, 2, 18.0)
    assert got[None].late_messages == 0
