"""Streams equal batch results, across micro-batches and a restart."""

from __future__ import annotations

import json
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows
from shelfstream.operators import alerts, metrics, products, requests
from shelfstream.schemas import METRIC_SAMPLE, RECORD
from shelfstream.sources.records import parquet_record_stream
from shelfstream.streaming import alerts as alert_streams
from shelfstream.streaming import changes
from shelfstream.streaming import metrics as metric_streams
from shelfstream.streaming import products as product_streams
from shelfstream.streaming import requests as request_streams
from shelfstream.streaming import topics
from shelfstream.streaming.runner import await_all, latest_per_key


def split_table(src: str, dest: str, parts: int) -> list[str]:
    """Write a stored table as ``parts`` files of consecutive rows."""
    table = pq.read_table(src)
    os.makedirs(dest, exist_ok=True)
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = f"{dest}/part-{i}.parquet.staged"
        pq.write_table(table.slice(i * size, size), path)
        paths.append(path)
    return paths


def release(path: str) -> None:
    """Make a staged file visible to the stream."""
    os.rename(path, path[: -len(".staged")])


def run(spark, start):
    q = start()
    await_all(spark, [q])


def record_stream(spark, folder):
    return parquet_record_stream(spark, folder, "part-*.parquet", max_files_per_trigger=1)


@pytest.fixture()
def product_parts(sf001, scratch):
    return split_table(f"{sf001}/product_records.parquet", f"{scratch}/in", 3)


def test_category_stats_stream_restart(spark, sf001, scratch, product_parts):
    dest = {"path": f"{scratch}/recommendations"}
    for p in product_parts[:2]:
        release(p)
    run(spark, lambda: product_streams.start_category_stats(
        record_stream(spark, f"{scratch}/in"), dest, f"{scratch}/ckpt"))
    release(product_parts[2])
    run(spark, lambda: product_streams.start_category_stats(
        record_stream(spark, f"{scratch}/in"), dest, f"{scratch}/ckpt"))
    messages = spark.read.parquet(dest["path"])
    assert messages.select("batch").distinct().count() == 3
    from shelfstream.schemas import CATEGORY_STATS
    rows = messages.select("batch", F.from_json(F.col("value").cast("string"), CATEGORY_STATS).alias("s"))
    latest = latest_per_key(rows.select("batch", "s.*"), ["category"])
    batch = products.category_stats(products.decode_products(
        spark.read.parquet(f"{sf001}/product_records.parquet"), with_status=False))
    cols = ["category", "product_count", "avg_price", "total_available"]
    assert_same_rows(latest.collect(), batch.collect(), cols)


def test_archive_restart_no_loss_no_duplicates(spark, sf001, scratch, product_parts):
    release(product_parts[0])
    run(spark, lambda: product_streams.start_archive(
        record_stream(spark, f"{scratch}/in"), f"{scratch}/archive", f"{scratch}/ckpt"))
    for p in product_parts[1:]:
        release(p)
    run(spark, lambda: product_streams.start_archive(
        record_stream(spark, f"{scratch}/in"), f"{scratch}/archive", f"{scratch}/ckpt"))
    archive = spark.read.parquet(f"{scratch}/archive")
    expected = products.decode_products(spark.read.parquet(f"{sf001}/product_records.parquet"), keep=())
    cols = archive.columns
    assert_same_rows(archive.collect(), expected.select(*cols).collect(), cols)


def test_request_streams(spark, sf001, scratch):
    parts = split_table(f"{sf001}/request_records.parquet", f"{scratch}/in", 3)
    for p in parts[:2]:
        release(p)
    def start():
        return request_streams.start_request_counts(
            spark, record_stream(spark, f"{scratch}/in"), f"{scratch}/counts", f"{scratch}/ckpt")
    run(spark, start)
    release(parts[2])
    run(spark, start)
    got = latest_per_key(spark.read.parquet(f"{scratch}/counts"), ["window_start", "type"])
    decoded = requests.decode_requests(spark.read.parquet(f"{sf001}/request_records.parquet"))
    cols = ["window_start", "window_end", "type", "requests"]
    assert_same_rows(got.collect(), requests.request_counts_per_minute(decoded).collect(), cols)

    run(spark, lambda: request_streams.start_request_log(
        spark, record_stream(spark, f"{scratch}/in"), f"{scratch}/log", f"{scratch}/ckpt_log"))
    lines = [r.value for r in spark.read.text(f"{scratch}/log/lines").collect()]
    ok = decoded.where("status = 'ok'").count()
    assert len(lines) == ok and not any("\\u" in ln for ln in lines)
    source = {(r.partition, r.offset): json.loads(r.value.decode()) for r in
              spark.read.parquet(f"{sf001}/request_records.parquet").where("value is not null").collect()
              if r.value and r.value.strip().startswith(b"{") and _is_json(r.value)}
    traced = request_streams.read_request_log(spark, f"{scratch}/log").collect()
    assert {(r.partition, r.offset) for r in traced} == set(source) and len(traced) == len(source)
    assert sorted(r.line for r in traced) == sorted(lines)
    assert all(json.loads(r.line) == source[(r.partition, r.offset)] for r in traced)


def _is_json(b):
    try:
        json.loads(b.decode("utf-8"))
        return True
    except ValueError:
        return False


def test_request_index_strict_and_lenient(spark, sf001, scratch):
    parts = split_table(f"{sf001}/request_records.parquet", f"{scratch}/in", 1)
    release(parts[0])
    with pytest.raises(Exception, match="partition .* offset"):
        run(spark, lambda: request_streams.start_request_index(
            spark, record_stream(spark, f"{scratch}/in"), f"{scratch}/strict", f"{scratch}/ckpt_s"))
    run(spark, lambda: request_streams.start_request_index(
        spark, record_stream(spark, f"{scratch}/in"), f"{scratch}/docs", f"{scratch}/ckpt_l",
        quarantine_path=f"{scratch}/quarantine", lenient=True))
    docs = spark.read.parquet(f"{scratch}/docs")
    quarantined = spark.read.parquet(f"{scratch}/quarantine")
    assert docs.count() + quarantined.count() == \
        spark.read.parquet(f"{sf001}/request_records.parquet").count()
    doc = json.loads(docs.first().document)
    assert "@timestamp" in doc and "timestamp" in doc


def test_mirror_copies_bytes(spark, sf001, scratch):
    parts = split_table(f"{sf001}/request_records.parquet", f"{scratch}/in", 2)
    for p in parts:
        release(p)
    run(spark, lambda: topics.start_mirror(record_stream(spark, f"{scratch}/in"),
                                           {"path": f"{scratch}/mirror"}, f"{scratch}/ckpt"))
    copies = spark.read.parquet(f"{scratch}/mirror")
    source = spark.read.parquet(f"{sf001}/request_records.parquet")
    assert_same_rows(copies.collect(), source.collect(), ["topic", "key", "value"])


def test_metric_streams_equal_batch(spark, sf001, scratch):
    parts = split_table(f"{sf001}/metric_samples.parquet", f"{scratch}/in", 4)
    for p in parts[:2]:
        release(p)
    rules = spark.read.parquet(f"{sf001}/alert_rules.parquet")

    def stream():
        return spark.readStream.schema(METRIC_SAMPLE).option("maxFilesPerTrigger", "1") \
            .option("pathGlobFilter", "part-*.parquet").parquet(f"{scratch}/in")
    for _ in range(2):
        run(spark, lambda: metric_streams.start_counter_rates(stream(), f"{scratch}/rates", f"{scratch}/c1"))
        run(spark, lambda: alert_streams.start_alert_stream(stream(), rules, f"{scratch}/alerts", f"{scratch}/c2"))
        for p in parts[2:]:
            if os.path.exists(p):
                release(p)
    samples = spark.read.parquet(f"{sf001}/metric_samples.parquet")
    key = ["metric", "job", "instance", "labels", "tick"]
    rates = latest_per_key(spark.read.parquet(f"{scratch}/rates"), key)
    assert_same_rows(rates.collect(), metrics.counter_rates(samples).collect(), key + ["rate"])
    got = alert_streams.read_alert_stream(spark.read.parquet(f"{scratch}/alerts"))
    cols = ["alertname", "severity", "metric", "job", "instance", "labels", "started_at", "fired_at",
            "resolved_at", "fire_value"]
    assert_same_rows(got.collect(), alerts.episodes(samples, rules).collect(), cols)


def test_schema_of_record_stream(spark, scratch):
    assert record_stream(spark, scratch).schema == RECORD


def test_current_upsert_stream_restart(spark, sf001, scratch, product_parts):
    for p in product_parts[:2]:
        release(p)

    def start():
        return product_streams.start_current_upsert(
            spark, record_stream(spark, f"{scratch}/in"), f"{scratch}/current", f"{scratch}/ckpt")
    run(spark, start)
    release(product_parts[2])
    run(spark, start)
    got = product_streams.read_current(spark, f"{scratch}/current")
    decoded = products.decode_products(spark.read.parquet(f"{sf001}/product_records.parquet"),
                                       keep=("partition", "offset", "timestamp"))
    expected = products.current_products(decoded)
    assert_same_rows(got.collect(), expected.collect(), expected.columns)


def test_changes_are_folded_and_nothing_is_lost(spark, sf001, scratch, monkeypatch):
    monkeypatch.setattr(changes, "FOLD", 2)
    parts = split_table(f"{sf001}/product_records.parquet", f"{scratch}/in", 7)
    for p in parts:
        release(p)
    stream = spark.readStream.schema(RECORD).option("maxFilesPerTrigger", 1).option(
        "recursiveFileLookup", True).parquet(f"{scratch}/in")
    run(spark, lambda: product_streams.start_current_upsert(spark, stream, f"{scratch}/current", f"{scratch}/ckpt"))
    batches = spark.read.parquet(f"{scratch}/current/changes").select("batch").distinct().count()
    folders = changes.current_folders(f"{scratch}/current", batches)
    assert batches == 7 and len(folders) == 3  # of 4, 2 and 1 micro-batches
    expected = products.current_products(products.decode_products(
        spark.read.parquet(f"{sf001}/product_records.parquet"), keep=("partition", "offset", "timestamp")))
    assert_same_rows(product_streams.read_current(spark, f"{scratch}/current").collect(), expected.collect(), expected.columns)


@pytest.mark.parametrize("batches", [1, 15, 16, 17, 255, 256, 5000])
def test_few_folders_hold_all_changes(batches):
    folders = changes.current_folders("t", batches)
    sizes = [int(f.split("size=")[1].split("/")[0]) if "size=" in f else 1 for f in folders]
    assert sum(sizes) == batches and len(folders) <= 15 * 4
    assert [int(f.rsplit("=", 1)[1]) for f in folders] == [sum(sizes[:i]) for i in range(len(sizes))]


def test_analytics_job_stops_on_failure(spark, sf001, scratch, product_parts):
    for p in product_parts:
        release(p)
    blocker = f"{scratch}/not-a-folder"
    with open(blocker, "w") as fh:
        fh.write("x")
    with pytest.raises(Exception):
        product_streams.run_analytics_job(
            spark, lambda: record_stream(spark, f"{scratch}/in"), f"{blocker}/archive",
            {"path": f"{scratch}/recommendations"}, f"{scratch}/c1", f"{scratch}/c2")
    assert not any(q.isActive for q in spark.streams.active)


def test_ban_applies_to_later_micro_batches_only(spark, sf001, scratch, product_parts):
    bans = f"{scratch}/bans"
    spark.createDataFrame([("no such product",)], "product_id string").write.parquet(bans)
    release(product_parts[0])

    def start():
        return product_streams.start_banned_filter(
            spark, record_stream(spark, f"{scratch}/in"), bans, {"path": f"{scratch}/filtered"},
            f"{scratch}/ckpt")
    run(spark, start)
    first = spark.read.parquet(f"{scratch}/filtered").count()
    first_file = spark.read.parquet(product_parts[0][: -len(".staged")])
    assert first == first_file.count()
    # Ban the most frequent product of the first file, then let the rest through.
    decoded = products.decode_products(first_file, fields=["product_id"])
    hot = decoded.where("product_id IS NOT NULL").groupBy("product_id").count() \
        .orderBy(F.desc("count"), "product_id").first().product_id
    spark.createDataFrame([(hot,)], "product_id string").write.mode("overwrite").parquet(bans)
    for p in product_parts[1:]:
        release(p)
    run(spark, start)
    out = spark.read.parquet(f"{scratch}/filtered")
    ids = products.decode_products(out, fields=["product_id"], keep=("batch", "partition", "offset"))
    assert ids.where((F.col("batch") == 0) & (F.col("product_id") == hot)).count() > 0
    assert ids.where((F.col("batch") > 0) & (F.col("product_id") == hot)).count() == 0


def test_distinct_users_stream_equals_batch(spark, sf001, scratch):
    parts = split_table(f"{sf001}/request_records.parquet", f"{scratch}/in", 3)
    for p in parts:
        release(p)
    run(spark, lambda: request_streams.start_request_users(
        spark, record_stream(spark, f"{scratch}/in"), f"{scratch}/users", f"{scratch}/ckpt"))
    got = latest_per_key(spark.read.parquet(f"{scratch}/users"), ["day", "type"])
    decoded = requests.decode_requests(spark.read.parquet(f"{sf001}/request_records.parquet"))
    cols = ["day", "type", "requests", "users_approx"]
    assert_same_rows(got.collect(), requests.request_users_approx(decoded).collect(), cols)
