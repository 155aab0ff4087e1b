"""Message-level operators: payload stamps, filters, quarantine and feed health."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfstream.functions.payloads import epoch_millis_json, set_json_field, utf8_text
from shelfstream.functions.times import utc_hour
from shelfstream.operators.once import evaluate_once
from shelfstream.operators.products import decode_products
from shelfstream.operators.requests import with_request_status

DEFAULT_MIRROR_TOPICS = ["products", "client_queries", "recommendations", "filtered_products"]


def stamp_send_time(records: DataFrame, now: Column | None = None,
                    field: str = "kafka_timestamp") -> DataFrame:
    """Messages whose payload is a JSON object, with ``field`` set to the send
    time in epoch milliseconds (added or replaced); other fields keep their
    JSON values.  Other messages give no row."""
    now = now if now is not None else F.current_timestamp()
    value = set_json_field(utf8_text(F.col("value")), field, epoch_millis_json(now))
    stamped = evaluate_once(records, ["partition", "offset"], {"value": value})
    return stamped.where(F.col("value").isNotNull())


def insert_record_timestamp(records: DataFrame, field: str = "@timestamp") -> DataFrame:
    """Copy each message's timestamp into its JSON object payload as ``field``
    (epoch milliseconds, added or replaced).  Non-object payloads give no row."""
    doc = set_json_field(utf8_text(F.col("value")), field, epoch_millis_json(F.col("timestamp")))
    docs = evaluate_once(records, ["topic", "partition", "offset", "timestamp"], {"document": doc})
    return docs.where(F.col("document").isNotNull())


def drop_null_values(records: DataFrame) -> DataFrame:
    """Drop messages without a payload; a null value is not a deletion."""
    return records.where(F.col("value").isNotNull())


def drop_malformed(records: DataFrame) -> DataFrame:
    """Keep product messages whose payload decodes cleanly (status ok) or is
    null (left to ``drop_null_values``); drop empty, malformed and bad_field."""
    return product_status_column(records).where(
        F.col("status").isin("ok", "null")).drop("status")


def product_status_column(records: DataFrame) -> DataFrame:
    """Product messages with their decode status as a column."""
    decoded = decode_products(records.select("*"), fields=["product_id"],
                              keep=tuple(records.columns))
    return decoded.drop("product_id")


def quarantine(products: DataFrame, requests: DataFrame) -> DataFrame:
    """Messages of either topic that cannot be used as sent, with the reason
    (the decode status) and the raw payload unchanged."""
    p = product_status_column(products).where(F.col("status") != "ok")
    r = with_request_status(requests).where(F.col("status") != "ok")
    cols = ["topic", "partition", "offset", "timestamp", "status", "value"]
    return p.select(*cols).unionByName(r.select(*cols))


def split_quarantine(products: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(valid_products, valid_requests, quarantined)``: the messages that
    continue unchanged, and the quarantine rows with their reason."""
    p = product_status_column(products)
    r = with_request_status(requests)
    cols = ["topic", "partition", "offset", "timestamp", "status", "value"]
    bad = p.where(F.col("status") != "ok").select(*cols).unionByName(
        r.where(F.col("status") != "ok").select(*cols))
    return (p.where(F.col("status") == "ok").drop("status"),
            r.where(F.col("status") == "ok").drop("status"), bad)


def write_quarantine(products: DataFrame, requests: DataFrame, path: str) -> None:
    """Write the messages that cannot be used as sent to a new quarantine table."""
    _, _, bad = split_quarantine(products, requests)
    bad.write.parquet(path)


def feed_quality(products: DataFrame, requests: DataFrame) -> DataFrame:
    """Messages per topic, partition, UTC hour and decode status."""
    p = product_status_column(products.select("topic", "partition", "offset", "timestamp", "value"))
    r = with_request_status(requests.select("topic", "partition", "offset", "timestamp", "value"))
    cols = ["topic", "partition", utc_hour(F.col("timestamp")).alias("hour"), "status"]
    both = p.select(*cols).unionByName(r.select(*cols))
    return both.groupBy("topic", "partition", "hour", "status").agg(
        F.count(F.lit(1)).alias("messages"))


def mirror_topics(records: DataFrame, topics: list[str] | None = None) -> DataFrame:
    """Messages of the listed topics, key, value and topic untouched, with
    their source position."""
    topics = topics or DEFAULT_MIRROR_TOPICS
    return records.where(F.col("topic").isin(*topics)).select(
        "topic", F.col("partition").alias("src_partition"),
        F.col("offset").alias("src_offset"), "key", "value", "timestamp")
