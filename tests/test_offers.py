"""Offers, restocking and catalog exports against comparisons of everything with everything."""

from __future__ import annotations

import datetime as dt
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows
from shelfstream.functions.text import distinct_tokens
from shelfstream.operators import offers, products, reconcile, requests
from shelfstream.operators.components import components
from shelfstream.plans import clients, shop

CURRENT = ("product_id string, name string, category string, store_id string, price struct<amount:double,currency:string>, "
           "stock struct<available:int,reserved:int>")


def plain_groups(nodes, linked):
    """Least node that each node is connected with."""
    root = {n: n for n in nodes}
    for a in nodes:
        for b in nodes:
            if a < b and root[a] != root[b] and linked(a, b):
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = {n: new if r == old else r for n, r in root.items()}
    return root


def plain_offers(rows):
    words = {r.product_id: frozenset(r.words) for r in rows if r.words}
    names = sorted(set(words.values()), key=sorted)
    group = plain_groups(range(len(names)), lambda a, b: Fraction(len(names[a] & names[b]), len(names[a] | names[b])) >= Fraction(4, 5))
    of = {r.product_id: group[names.index(words[r.product_id])] for r in rows if r.words}
    out = []
    for r in rows:
        if r.words:
            mates = [o for o in rows if o.words and of[o.product_id] == of[r.product_id]]
            amount, currency = r.price or (None, None)

            def good(o):
                return o.price and (o.price.amount or 0) > 0 and o.stock and (o.stock.available or 0) > 0
            rivals = [o.price.amount for o in mates if good(o) and o.price.currency == currency]
            out.append({"product_id": r.product_id, "group_id": min(o.product_id for o in mates), "offers": len(mates), "store_id": r.store_id,
                        "amount": amount, "currency": currency, "cheapest": bool(good(r)) and amount == min(rivals)})
    return out


def made_up(spark, seed, n):
    rng = random.Random(seed)
    words = ["smart", "watch", "pro", "X2", "red", "blue", "часы", "mini", "new", "set"]
    rows = []
    for i in range(n):
        name = rng.choice(["", None, "!?"]) if i % 17 == 0 else rng.choice([" ", ", "]).join(
            rng.choice([str.upper, str.lower])(w) for w in rng.choices(words, k=rng.randint(1, 12)))
        price = None if i % 11 == 0 else (rng.choice([None, 0.0, 5.0, 7.5]), rng.choice(["RUB", "rub", None]))
        rows.append((f"p{i}", name, "c", f"s{i % 3}", price, None if i % 7 == 0 else (rng.choice([None, 0, -1, 4]), 0)))
    return spark.createDataFrame(rows, CURRENT)


@pytest.mark.parametrize("seed", range(2))
def test_offers_as_compared_pair_by_pair(spark, seed):
    table = made_up(spark, seed, 150)
    expected = plain_offers(table.withColumn("words", distinct_tokens(F.col("name"))).collect())
    assert_same_rows(offers.compare_offers(table).collect(), expected, list(expected[0]))
    assert offers.compare_offers(table.limit(0)).count() == 0


def test_stored_offers(spark, sf0001):
    current = products.current_products(products.decode_products(
        spark.read.parquet(f"{sf0001}/product_records.parquet"), keep=("partition", "offset", "timestamp")))
    banned = {r.product_id for r in spark.read.parquet(f"{sf0001}/banned_products.parquet").collect()}
    rows = [r for r in current.withColumn("words", distinct_tokens(F.col("name"))).collect() if r.product_id not in banned]
    expected = plain_offers(rows)
    assert_same_rows(shop.offer_comparison(spark, sf0001).collect(), expected, list(expected[0]))


def test_components_of_long_chains(spark):
    rng = random.Random(1)
    names = [f"n{i:03}" for i in rng.sample(range(1000), 300)]
    links = [(a, b) for a, b in zip(names, names[1:]) if names.index(a) % 100 != 99] + [("x", "x"), ("n5", "n5")]
    found = {r.node: r.root for r in components(spark.createDataFrame(links, "a string, b string")).collect()}
    expected = {n: min(names[i // 100 * 100:i // 100 * 100 + 100]) for i, n in enumerate(names)}
    assert found == expected | {"x": "x", "n5": "n5"}


def plain_wanted(gone, searches):
    out = []
    for r in gone:
        hits = [s for s in searches if s.query and set(s.query) <= set(r.words)]
        if hits:
            times = [s.event_ts for s in hits if s.event_ts is not None]
            out.append({"product_id": r.product_id, "searches": len(hits), "last_searched": max(times, default=None)})
    return out


def test_restocking_as_compared_pair_by_pair(spark, sf0001):
    table = made_up(spark, 3, 120)
    time = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    asked = ["smart watch", "WATCH  smart watch!", "red", "часы pro", "unknown red", "", None, "?", "x2"] * 3
    searches = spark.createDataFrame([(q, None if i % 4 == 0 else time + dt.timedelta(seconds=i)) for i, q in enumerate(asked)],
                                     "norm_query string, event_ts timestamp")
    tokens = searches.withColumn("query", distinct_tokens(F.col("norm_query"))).collect()
    gone = table.where("stock.available <= 0").withColumn("words", distinct_tokens(F.col("name"))).collect()
    expected = plain_wanted(gone, tokens)
    assert expected
    assert_same_rows(offers.wanted_products(table, searches).collect(), expected, list(expected[0]))
    assert offers.wanted_products(table, searches.limit(0)).count() == 0 == offers.wanted_products(table.limit(0), searches).count()

    stored = clients.restock_priorities(spark, sf0001).collect()
    searches = requests.ok_requests(clients.request_decode(spark, sf0001)).where("type = 'search'").withColumn(
        "query", distinct_tokens(F.col("norm_query"))).collect()
    banned = {r.product_id for r in spark.read.parquet(f"{sf0001}/banned_products.parquet").collect()}
    current = products.current_products(products.decode_products(
        spark.read.parquet(f"{sf0001}/product_records.parquet"), keep=("partition", "offset", "timestamp")))
    gone = [r for r in current.where("stock.available <= 0").withColumn("words", distinct_tokens(F.col("name"))).collect()
            if r.product_id not in banned]
    assert_same_rows(stored, plain_wanted(gone, searches), ["product_id", "searches", "last_searched"])


# A made-up product, and for each compared field another value.
PRODUCT = ('{"product_id":"%s","name":"n","description":"d","price":{"amount":1,"currency":"RUB"},"category":"c","brand":"b",'
           '"stock":{"available":1,"reserved":0},"sku":"s","tags":["x","y"],"specifications":{"a":"1","b":"2"},'
           '"created_at":"t1","updated_at":"t2","store_id":"s1"}')
CHANGES = {"name": ('"n"', '"N"'), "description": ('"d"', "null"), "price": ('"amount":1', '"amount":2'), "category": ('"c"', '"c "'),
           "brand": ('"brand":"b",', ""), "stock": ('"reserved":0', '"reserved":1'), "sku": ('"sku":"s"', '"sku":"t"'), "tags": ('"x","y"', '"y","x"'),
           "specifications": ('"b":"2"', '"b":"3"'), "created_at": ("t1", "t3"), "updated_at": ("t2", "t3"), "store_id": ('"s1"', '"s2"')}


def test_stored_reconciliation(spark, sf0001, odd):
    for folder in (sf0001, odd):
        rows = shop.catalog_reconcile(spark, folder).collect()
        ids = {r.product_id for r in shop.catalog_scan(spark, folder).select("product_id").collect()} - {None}
        sent = {r.product_id for r in shop._current(spark, folder).select("product_id").collect()}
        assert sorted(r.product_id for r in rows) == sorted(ids | sent)
        assert {r.product_id for r in rows if r.status == "not_sent"} == ids - sent
        assert {r.product_id for r in rows if r.status == "not_exported"} == sent - ids


def test_retention(spark, sf0001):
    day = dt.datetime(2026, 3, 2, 12, tzinfo=dt.timezone.utc)
    visits = [("a", 0), ("a", 0), ("a", 2), ("b", 0), ("b", 1.4), ("b", 1.45), ("c", 2), (None, 0), ("d", None)]
    decoded = spark.createDataFrame([("ok", u, None if d is None else day + dt.timedelta(days=d)) for u, d in visits] + [("malformed", "e", day)],
                                    "status string, user_id string, event_ts timestamp")
    first, third = (dt.datetime(2026, 3, d) for d in (2, 4))
    assert {tuple(r) for r in requests.client_retention(decoded).collect()} == {
        (first, 0, 2, 2, 1.0), (first, 2, 1, 2, 0.5), (first, 1, 1, 2, 0.5), (third, 0, 1, 1, 1.0)}
    rows = clients.client_retention(spark, sf0001).collect()
    decoded = requests.ok_requests(clients.request_decode(spark, sf0001)).where("user_id is not null and event_ts is not null")
    assert sum(r.clients for r in rows if r.day_no == 0) == decoded.select("user_id").distinct().count()
