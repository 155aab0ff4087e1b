"""Streaming jobs run over the stored topic tables.

Each job streams a stored table from its earliest file, runs until what is
there has been consumed (``availableNow``), and returns its output read back.
Outputs and checkpoints go to a new folder under the cluster's shared
checkpoint folder (``spark.checkpoint.dir``), so a lost executor or a
restarted job resumes from the checkpoint instead of starting over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstream.plans.clients import recommendable
from shelfstream.schemas import CATEGORY_STATS, METRIC_SAMPLE, RECORD
from shelfstream.session import run_folder
from shelfstream.sources.tables import (
    ALERT_RULES, BANNED_PRODUCTS, METRIC_SAMPLES, PRODUCT_RECORDS, REQUEST_RECORDS,
    read_table, table_path, table_stream)
from shelfstream.streaming import alerts as alert_streams
from shelfstream.streaming import metrics as metric_streams
from shelfstream.streaming import notices as notice_streams
from shelfstream.streaming import products as product_streams
from shelfstream.streaming import recommendations
from shelfstream.streaming import requests as request_streams
from shelfstream.streaming import topics
from shelfstream.streaming.runner import await_all, latest_per_key


def _records(spark: SparkSession, folder: str, table: str = PRODUCT_RECORDS) -> DataFrame:
    return table_stream(spark, folder, table, RECORD)


def topic_stream_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The products topic streamed from its earliest offset with the record
    schema into a record folder (exactly-once file sink), read back."""
    run = run_folder(spark, "topic_stream_scan")
    q = (_records(spark, folder).writeStream.format("parquet").option("path", f"{run}/records")
         .option("checkpointLocation", f"{run}/checkpoint").trigger(availableNow=True).start())
    await_all(spark, [q])
    return spark.read.schema(RECORD).parquet(f"{run}/records")


def product_archive_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Every decoded product message appended to a Parquet archive; the
    archive read back."""
    run = run_folder(spark, "product_archive_stream")
    q = product_streams.start_archive(_records(spark, folder), f"{run}/archive", f"{run}/checkpoint")
    await_all(spark, [q])
    return spark.read.parquet(f"{run}/archive")


def _stats_from_topic(spark: SparkSession, topic_path: str) -> DataFrame:
    messages = spark.read.parquet(topic_path)
    rows = messages.select("batch", F.from_json(F.col("value").cast("string"), CATEGORY_STATS).alias("s"))
    return latest_per_key(rows.select("batch", "s.*"), ["category"]).drop("batch")


def category_stats_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Category statistics kept up to date as a stream and published to the
    recommendations topic; the latest published row per category."""
    run = run_folder(spark, "category_stats_stream")
    q = product_streams.start_category_stats(_records(spark, folder), {"path": f"{run}/recommendations"},
                                             f"{run}/checkpoint")
    await_all(spark, [q])
    return _stats_from_topic(spark, f"{run}/recommendations")


def product_analytics_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The analytics job: archive and statistics from one product stream,
    each query with its own checkpoint; the latest statistics per category."""
    run = run_folder(spark, "product_analytics_stream")
    product_streams.run_analytics_job(
        spark, lambda: _records(spark, folder), f"{run}/archive", {"path": f"{run}/recommendations"},
        f"{run}/checkpoints/archive", f"{run}/checkpoints/stats")
    return _stats_from_topic(spark, f"{run}/recommendations")


def banned_filter_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Product messages streamed through the ban list into the filtered
    products topic; the written messages with their source position."""
    run = run_folder(spark, "banned_filter_stream")
    q = product_streams.start_banned_filter(
        spark, _records(spark, folder), table_path(folder, BANNED_PRODUCTS),
        {"path": f"{run}/filtered_products"}, f"{run}/checkpoint")
    await_all(spark, [q])
    out = spark.read.parquet(f"{run}/filtered_products")
    return out.select(F.col("partition").alias("src_partition"), F.col("offset").alias("src_offset"),
                      "key", "value")


def product_index_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Allowed, well-formed product messages stored as documents."""
    run = run_folder(spark, "product_index_stream")
    q = product_streams.start_product_index(
        spark, _records(spark, folder), table_path(folder, BANNED_PRODUCTS), f"{run}/index",
        f"{run}/checkpoint")
    await_all(spark, [q])
    docs = spark.read.parquet(f"{run}/index")
    return docs.select("src_partition", "src_offset", "product_id", "name", "category",
                       "record_ts", "document")


def request_index_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Request messages stored as documents stamped with their message time
    (lenient: bad messages go to the quarantine table)."""
    run = run_folder(spark, "request_index_stream")
    q = request_streams.start_request_index(
        spark, _records(spark, folder, REQUEST_RECORDS), f"{run}/index", f"{run}/checkpoint",
        quarantine_path=f"{run}/quarantine", lenient=True)
    await_all(spark, [q])
    return spark.read.parquet(f"{run}/index").drop("batch")


def request_log_write(spark: SparkSession, folder: str) -> DataFrame:
    """Every request object appended to a JSON-lines log; lines read back
    with their source position."""
    run = run_folder(spark, "request_log_write")
    q = request_streams.start_request_log(spark, _records(spark, folder, REQUEST_RECORDS),
                                          f"{run}/log", f"{run}/checkpoint")
    await_all(spark, [q])
    return request_streams.read_request_log(spark, f"{run}/log")


def request_counts_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Per-minute request counts by type in event time; the last emission
    per window and type."""
    run = run_folder(spark, "request_counts_stream")
    q = request_streams.start_request_counts(spark, _records(spark, folder, REQUEST_RECORDS),
                                             f"{run}/counts", f"{run}/checkpoint")
    await_all(spark, [q])
    return latest_per_key(spark.read.parquet(f"{run}/counts"), ["window_start", "type"]).drop("batch")


def topic_mirror(spark: SparkSession, folder: str) -> DataFrame:
    """Both topics streamed as one and copied to a second destination."""
    run = run_folder(spark, "topic_mirror")
    both = _records(spark, folder).unionByName(_records(spark, folder, REQUEST_RECORDS))
    q = topics.start_mirror(both, {"path": f"{run}/mirror"}, f"{run}/checkpoint")
    await_all(spark, [q])
    return spark.read.parquet(f"{run}/mirror").select("topic", "src_partition", "src_offset", "key", "value")


def product_resend_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """The product stream without exact resends."""
    run = run_folder(spark, "product_resend_dedup")
    q = product_streams.start_resend_dedup(spark, _records(spark, folder), f"{run}/kept", f"{run}/checkpoint")
    await_all(spark, [q])
    return spark.read.parquet(f"{run}/kept/kept").drop("batch")


def product_current_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The current-state product table after every micro-batch of the product
    stream has been merged into it."""
    run = run_folder(spark, "product_current_upsert")
    q = product_streams.start_current_upsert(spark, _records(spark, folder), f"{run}/table", f"{run}/checkpoint")
    await_all(spark, [q])
    return product_streams.read_current(spark, f"{run}/table").select(
        "product_id", "name", "price", "category", "brand", "stock", "store_id", "updated_at",
        "src_partition", "src_offset", "src_timestamp")


def metric_rate_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-counter rates computed as samples stream in; the last emission
    per series and tick."""
    run = run_folder(spark, "metric_rate_stream")
    samples = table_stream(spark, folder, METRIC_SAMPLES, METRIC_SAMPLE)
    q = metric_streams.start_counter_rates(samples, f"{run}/rates", f"{run}/checkpoint")
    await_all(spark, [q])
    rates = spark.read.parquet(f"{run}/rates")
    return latest_per_key(rates, ["metric", "job", "instance", "labels", "tick"]).drop("batch")


def alert_firing_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Alert rules evaluated continuously over the metric stream; the last
    event per episode."""
    run = run_folder(spark, "alert_firing_stream")
    samples = table_stream(spark, folder, METRIC_SAMPLES, METRIC_SAMPLE)
    rules = read_table(spark, folder, ALERT_RULES)
    q = alert_streams.start_alert_stream(samples, rules, f"{run}/events", f"{run}/checkpoint")
    await_all(spark, [q])
    return alert_streams.read_alert_stream(spark.read.parquet(f"{run}/events"))


def alert_notify_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Notification messages sent while the samples stream in, and the last
    ones at their end; the outbox table."""
    run = run_folder(spark, "alert_notify_stream")
    rules = read_table(spark, folder, ALERT_RULES)
    samples = table_stream(spark, folder, METRIC_SAMPLES, METRIC_SAMPLE)
    await_all(spark, [notice_streams.start_notices(samples, rules, run, f"{run}/checkpoint")])
    notice_streams.finish_notices(spark, rules, run)
    return spark.read.parquet(f"{run}/outbox").drop("batch")


def recommendation_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Recommendation requests answered while they stream in, and answers
    renewed when later searches change them; the last answer per user."""
    run = run_folder(spark, "recommendation_stream")
    products = recommendable(read_table(spark, folder, PRODUCT_RECORDS), read_table(spark, folder, BANNED_PRODUCTS))
    topic = {"path": f"{run}/recommendations"}
    await_all(spark, [recommendations.start_recommendations(
        spark, _records(spark, folder, REQUEST_RECORDS), products, f"{run}/state", topic, f"{run}/checkpoint")])
    return recommendations.read_recommendations(spark.read.parquet(topic["path"]))
