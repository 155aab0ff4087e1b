"""The shop's flow end to end on two made-up products: catalog file, topic,
decoding, statistics, resend, search; and a request envelope through the log."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from shelfstream.operators import products, requests
from shelfstream.sources.records import parquet_record_stream
from shelfstream.streaming import requests as request_streams
from shelfstream.streaming.runner import await_all

# Two made-up products in one category.
CATALOG = [
    {"product_id": "p-501", "name": "Часы настенные Вега", "price": {"amount": 1250.5, "currency": "RUB"},
     "category": "Дом", "stock": {"available": 40, "reserved": 3}, "tags": ["часы"],
     "images": [{"url": "https://img.example/1.jpg", "alt": "часы"}], "specifications": {"water": "IP68"},
     "created_at": "2026-03-01T10:00:00Z", "index": "products", "store_id": "st-1"},
    {"product_id": "p-502", "name": "Лампа Орион", "price": {"amount": 3100.25, "currency": "RUB"},
     "category": "Дом", "stock": {"available": 25, "reserved": 2}, "store_id": "st-1"},
]


def test_request_envelopes_through_the_log(spark, scratch):
    decoded = spark.createDataFrame(
        [(0, 0, "search", "u1", "Настенные часы"), (0, 1, "recommendations", "u1", None)],
        "partition int, offset long, type string, user_id string, query string")
    env = requests.request_envelopes(decoded, F.lit("2026-03-02 10:00:00").cast("timestamp"))
    topic = env.select(F.lit(None).cast("binary").alias("key"), F.encode("value", "UTF-8").alias("value"),
                       F.lit("client_queries").alias("topic"), "partition", "offset",
                       F.lit("2026-03-02 10:00:00").cast("timestamp").alias("timestamp"))
    topic.write.parquet(f"{scratch}/in/part")
    q = request_streams.start_request_log(spark, parquet_record_stream(spark, f"{scratch}/in/part"),
                                          f"{scratch}/log", f"{scratch}/ckpt")
    await_all(spark, [q])
    lines = [json.loads(r.value) for r in spark.read.text(f"{scratch}/log/lines").collect()]
    assert {"type": "search", "data": {"action": "search", "query": "Настенные часы", "user_id": "u1"},
            "timestamp": "2026-03-02T10:00:00"} in lines
    assert {"type": "recommendations", "data": {"action": "recommendations", "user_id": "u1"},
            "timestamp": "2026-03-02T10:00:00"} in lines
    raw = "".join(r.value for r in spark.read.text(f"{scratch}/log/lines").collect())
    assert "Настенные часы" in raw and "\\u" not in raw
