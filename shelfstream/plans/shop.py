"""Batch jobs over the product topic, the ban list and the catalog files.

Each job takes a session and the folder holding the tables and returns a
DataFrame; nothing is collected on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstream.operators import feed, moderation, offers, products, reconcile, search
from shelfstream.sources import catalog
from shelfstream.sources.sinks import stored
from shelfstream.sources.tables import (
    BAN_PERIODS, BANNED_PRODUCTS, CATALOG_FILES, PRODUCT_RECORDS, REQUEST_RECORDS, read_table)

STATS_FIELDS = ["category", "price", "stock"]


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, PRODUCT_RECORDS)


def _banned(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, BANNED_PRODUCTS)


def product_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Every product message decoded into the thirteen analytic fields, with
    a status telling whether and how the payload was usable."""
    return products.decode_products(_records(spark, folder))


def category_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per category over the whole product topic: messages, mean price and
    total available stock, stamped with the processing time."""
    decoded = products.decode_products(_records(spark, folder), fields=STATS_FIELDS,
                                       with_status=False)
    return products.category_stats(decoded)


def allowed_category_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Category statistics after removing banned products."""
    decoded = products.decode_products(_records(spark, folder), fields=["product_id", *STATS_FIELDS],
                                       with_status=False)
    allowed = moderation.drop_banned(decoded, _banned(spark, folder))
    return products.category_stats(allowed)


def banned_product_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Product messages whose product is not banned, unchanged."""
    return moderation.drop_banned_messages(_records(spark, folder), _banned(spark, folder))


# Fields the current-state jobs report; the parser skips the rest.
CURRENT_FIELDS = ["product_id", "name", "price", "category", "brand", "stock", "store_id", "updated_at"]


def _current(spark: SparkSession, folder: str) -> DataFrame:
    decoded = products.decode_products(_records(spark, folder), fields=CURRENT_FIELDS,
                                       keep=("partition", "offset", "timestamp"))
    return products.current_products(decoded)


def category_stats_current(spark: SparkSession, folder: str) -> DataFrame:
    """Per category of the current product state: products, mean price, stock."""
    return products.category_stats_current(_current(spark, folder))


def store_catalog_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per shop of the current product state: products, categories, stock, mean price."""
    return products.store_catalog_stats(_current(spark, folder))


def product_price_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Every change of a product's price amount in message order."""
    decoded = products.decode_products(_records(spark, folder), fields=["product_id", "price"],
                                       keep=("partition", "offset", "timestamp"))
    return products.price_changes(decoded)


def product_resend_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Product messages without exact resends (same key and value bytes)."""
    return products.drop_resends(_records(spark, folder))


def category_stats_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Category statistics as JSON message values for the recommendations topic."""
    return products.encode_category_stats(category_stats(spark, folder))


def processing_time_stamp(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded product messages stamped with the run's processing time."""
    decoded = products.decode_products(_records(spark, folder), fields=["product_id"])
    return products.stamp_processing_time(decoded)


def record_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Usable decoded products turned back into messages keyed by product_id.
    Messages and rejects are stored as tables of this run; the messages are read back."""
    messages, rejects = products.publish_products(products.decode_products(_records(spark, folder)))
    stored(rejects, "record_publish_rejects")
    return stored(messages, "record_publish")


def ingest_stamp(spark: SparkSession, folder: str) -> DataFrame:
    """Product payloads with kafka_timestamp set to the send time."""
    return feed.stamp_send_time(_records(spark, folder))


def record_timestamp_insert(spark: SparkSession, folder: str) -> DataFrame:
    """Payloads of both topics with the message time inserted as @timestamp."""
    both = _records(spark, folder).unionByName(read_table(spark, folder, REQUEST_RECORDS))
    return feed.insert_record_timestamp(both).drop("timestamp")


def drop_malformed(spark: SparkSession, folder: str) -> DataFrame:
    """Product messages that decode cleanly or have no payload."""
    return feed.drop_malformed(_records(spark, folder))


def drop_null_values(spark: SparkSession, folder: str) -> DataFrame:
    """Product messages with a payload."""
    return feed.drop_null_values(_records(spark, folder))


def record_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Messages of both topics that cannot be used as sent, with the reason;
    the quarantine table written by this run."""
    return stored(feed.quarantine(_records(spark, folder), read_table(spark, folder, REQUEST_RECORDS)), "quarantine")


def feed_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Messages per topic, partition, hour and decode status."""
    return feed.feed_quality(_records(spark, folder), read_table(spark, folder, REQUEST_RECORDS))


def product_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Allowed, cleanly decoded product messages as search documents."""
    return search.product_documents(_records(spark, folder), _banned(spark, folder))


def product_term_search(spark: SparkSession, folder: str, q: str = "часы",
                        field: str = "name") -> DataFrame:
    """Product documents with a word of ``q`` in ``field``."""
    return search.term_search(product_documents(spark, folder), q, field)


def catalog_scan(spark: SparkSession, folder: str, lenient: bool = True) -> DataFrame:
    """Products of the shops' catalog files, one row per element of every
    readable file (unreadable files are skipped here and listed by
    ``catalog_rejects``; the library default fails on them)."""
    return catalog.scan_catalog(read_table(spark, folder, CATALOG_FILES), lenient=lenient)


def catalog_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog files and elements that cannot be published, with the reason."""
    return catalog.catalog_rejects(read_table(spark, folder, CATALOG_FILES))


def catalog_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Products-topic messages for every publishable catalog element.
    Messages and rejects are stored as tables of this run; the messages are read back."""
    files = read_table(spark, folder, CATALOG_FILES)
    stored(catalog.catalog_rejects(files), "catalog_rejects")
    return stored(catalog.catalog_messages(files), "catalog_publish")


def category_price_quantiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of price per category, with
    the exact count of amounts.  The quantile sketches merge map-side."""
    decoded = products.decode_products(_records(spark, folder), fields=["category", "price"],
                                       with_status=False)
    amount = F.col("price.amount")
    return decoded.groupBy("category").agg(
        F.count(amount).alias("n"),
        F.percentile_approx(amount, 0.5, accuracy).alias("p50"),
        F.percentile_approx(amount, 0.9, accuracy).alias("p90"))


def store_send_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Per shop and hour: messages and the delay from the producer's send
    stamp to the message time, to watch feed freshness per shop."""
    return products.send_delays(_records(spark, folder))


def stockout_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per category of the current product state: out-of-stock and
    over-reserved products."""
    return products.stockout_report(_current(spark, folder))


def product_late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Per shop and day: messages that arrived with a time older than an
    earlier message of their partition, and how late they were."""
    return products.late_arrivals(_records(spark, folder))


def category_price_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Per category and day: products, mean price and available stock of the
    product state as of the end of each day."""
    decoded = products.decode_products(_records(spark, folder), fields=["product_id", "category", "price", "stock"],
                                       keep=("partition", "offset", "timestamp"))
    return products.category_daily_state(decoded)


def filtered_topic_replay(spark: SparkSession, folder: str) -> DataFrame:
    """The filtered products topic for past messages, each ban applying only
    while it was in force; the topic written by this run."""
    periods = read_table(spark, folder, BAN_PERIODS)
    return stored(moderation.drop_banned_when_sent(_records(spark, folder), periods), "filtered_products")


def product_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every product's dated versions; the history table written by this run."""
    fields = ["product_id", "name", "category", "brand", "store_id", "price", "stock"]
    decoded = products.decode_products(_records(spark, folder), fields=fields, keep=("partition", "offset", "timestamp"))
    return stored(products.product_versions(decoded), "product_history")


def offer_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """The offers of one product from all shops, the cheapest in stock marked."""
    return offers.compare_offers(moderation.drop_banned(_current(spark, folder), _banned(spark, folder)))


def catalog_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Products of the catalog exports against those sent to the topic;
    unreadable files and elements are stored as a table of this run."""
    files = read_table(spark, folder, CATALOG_FILES)
    stored(catalog.catalog_rejects(files), "catalog_rejects")
    exported = reconcile.latest_exported(catalog.scan_catalog(files, lenient=True), files)
    decoded = products.decode_products(_records(spark, folder), keep=("partition", "offset", "timestamp"))
    return reconcile.reconcile(exported, products.current_products(decoded))
