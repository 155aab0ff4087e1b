"""Jobs that write tables: catalog publishing, metric ingest, quarantine,
and reading catalog files from a folder."""

from __future__ import annotations

import json
import os

from shelfstream.operators import feed
from shelfstream.plans import monitoring
from shelfstream.streaming.products import compact_current, read_current, start_current_upsert
from shelfstream.streaming.runner import await_all
from shelfstream.sources.records import parquet_record_stream


def test_ingest_job_and_quarantine_tables(spark, sf001, scratch):
    monitoring.ingest_job(spark, sf001, f"{scratch}/metrics")
    stored = spark.read.parquet(f"{scratch}/metrics")
    assert stored.count() == monitoring.jmx_metric_ingest(spark, sf001).count()
    assert stored.groupBy("metric", "instance", "ts").count().where("count > 1").count() == 0
    products = spark.read.parquet(f"{sf001}/product_records.parquet")
    requests = spark.read.parquet(f"{sf001}/request_records.parquet")
    feed.write_quarantine(products, requests, f"{scratch}/quarantine")
    valid_p, valid_r, bad = feed.split_quarantine(products, requests)
    assert spark.read.parquet(f"{scratch}/quarantine").count() == bad.count()
    assert valid_p.count() + valid_r.count() + bad.count() == products.count() + requests.count()


def test_compacted_current_table(spark, sf001, scratch):
    os.makedirs(f"{scratch}/in")
    spark.read.parquet(f"{sf001}/product_records.parquet").write.parquet(f"{scratch}/in/part")
    q = start_current_upsert(spark, parquet_record_stream(spark, f"{scratch}/in/part"),
                             f"{scratch}/current", f"{scratch}/ckpt")
    await_all(spark, [q])
    compact_current(spark, f"{scratch}/current", f"{scratch}/snapshot")
    snap = spark.read.parquet(f"{scratch}/snapshot")
    assert snap.count() == read_current(spark, f"{scratch}/current").count() == \
        snap.select("product_id").distinct().count()
