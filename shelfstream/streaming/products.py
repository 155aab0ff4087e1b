"""Streaming jobs over the products topic.

Every job takes a streaming DataFrame of records (Kafka or record files),
output locations and a checkpoint location from the caller.  Outputs written
with ``foreachBatch`` go to one folder per micro-batch, overwritten on replay,
so a restart from the checkpoint neither loses nor repeats rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstream.operators import moderation, products, search
from shelfstream.schemas import PRODUCT_FIELDS
from shelfstream.sources.sinks import batch_folder, topic_batch_writer
from shelfstream.streaming.changes import current_folders, write_changes
from shelfstream.streaming.files import read_parquet_or_none
from shelfstream.streaming.runner import Trigger, await_all

RECOMMENDATIONS_TOPIC = "recommendations"
FILTERED_TOPIC = "filtered_products"


def start_archive(records: DataFrame, archive_path: str, checkpoint: str,
                  trigger: Trigger = Trigger(), partition_by: list[str] | None = None):
    """Append every decoded product message (thirteen fields, nothing
    filtered) to a Parquet archive.  The file sink commits each micro-batch
    in its own log, so a restart adds no duplicate and loses no message."""
    decoded = products.decode_products(records, keep=()).select(*PRODUCT_FIELDS)
    writer = (decoded.writeStream.format("parquet").option("path", archive_path)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return trigger.apply(writer).start()


def stats_messages(batch: DataFrame, batch_id: int) -> DataFrame:
    """Updated statistics rows of a micro-batch as recommendations messages,
    stamped with the micro-batch's processing time."""
    stamped = products.stamp_processing_time(batch)
    encoded = products.encode_category_stats(stamped)
    return encoded.select(F.lit(None).cast("binary").alias("key"),
                          F.encode("value", "UTF-8").alias("value"),
                          F.lit(batch_id).cast("long").alias("batch"))


def start_category_stats(records: DataFrame, destination: dict[str, str], checkpoint: str,
                         trigger: Trigger = Trigger(), output_mode: str = "update"):
    """Keep category statistics up to date over the whole topic (no
    watermark: every message counts, however late) and publish the changed
    categories of every micro-batch to the recommendations topic."""
    decoded = products.decode_products(records, fields=["category", "price", "stock"],
                                       with_status=False, keep=())
    stats = decoded.groupBy("category").agg(
        F.count(F.lit(1)).alias("product_count"),
        F.avg(F.col("price.amount")).alias("avg_price"),
        F.sum(F.col("stock.available")).cast("bigint").alias("total_available"))
    writer = (stats.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
              .foreachBatch(topic_batch_writer(destination, RECOMMENDATIONS_TOPIC, stats_messages)))
    return trigger.apply(writer).start()


def run_analytics_job(spark: SparkSession, source: Callable[[], DataFrame], archive_path: str,
                      stats_destination: dict[str, str], archive_checkpoint: str,
                      stats_checkpoint: str, trigger: Trigger = Trigger()) -> None:
    """The shop's analytics job: one product stream feeding the Parquet
    archive and the category statistics topic as two queries, each with its
    own checkpoint.  If either fails the other is stopped and the error
    raised.  ``source`` builds the record stream (connection options stay
    with the caller)."""
    archive = start_archive(source(), archive_path, archive_checkpoint, trigger)
    stats = start_category_stats(source(), stats_destination, stats_checkpoint, trigger)
    await_all(spark, [archive, stats])


def start_banned_filter(spark: SparkSession, records: DataFrame, banned_path: str,
                        destination: dict[str, str], checkpoint: str, trigger: Trigger = Trigger()):
    """Pass product messages that are not banned to the filtered products
    topic.  The ban list is reread for every micro-batch, so a new ban
    applies to messages processed after it appears; emitted messages are
    never withdrawn.  Key and value bytes are unchanged."""
    def passing(batch: DataFrame, batch_id: int) -> DataFrame:
        banned = spark.read.parquet(banned_path)
        return moderation.drop_banned_messages(batch, banned)
    writer = records.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        topic_batch_writer(destination, FILTERED_TOPIC, passing))
    return trigger.apply(writer).start()


def start_product_index(spark: SparkSession, records: DataFrame, banned_path: str,
                        index_path: str, checkpoint: str, trigger: Trigger = Trigger()):
    """Store allowed, cleanly decoded product messages as documents stamped
    with their message time; null and malformed messages are skipped
    without stopping, and nothing is deleted."""
    def write(batch: DataFrame, batch_id: int) -> None:
        banned = spark.read.parquet(banned_path)
        docs = search.product_documents(batch, banned).drop("description", "brand", "value")
        docs.write.mode("overwrite").parquet(batch_folder(index_path, batch_id))
    writer = records.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return trigger.apply(writer).start()


def payload_fingerprint(df: DataFrame) -> DataFrame:
    """(key, payload length, SHA-256 of the payload) of each message: what a
    copy must share, kept compact for the history of passed messages."""
    return df.select("key", F.octet_length("value").alias("_len"),
                     F.sha2(F.col("value"), 256).alias("_sha"))


def start_resend_dedup(spark: SparkSession, records: DataFrame, output_path: str, checkpoint: str,
                       trigger: Trigger = Trigger()):
    """Pass each message unless an earlier one had the same key and value.

    Within a micro-batch the copy with the least (partition, offset) is
    kept (exact byte comparison); copies of messages passed in earlier
    micro-batches are removed by their fingerprint (key, length and SHA-256
    of the value), which each micro-batch appends to a compact history
    instead of comparing against whole 30 KB payloads.  A replayed
    micro-batch overwrites its own folders and only compares against
    earlier ones.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        kept = products.drop_resends(batch)
        earlier = _earlier_batches(spark, f"{output_path}/seen", batch_id)
        if earlier is not None:
            mine = kept.select("*", F.octet_length("value").alias("_len"),
                               F.sha2(F.col("value"), 256).alias("_sha"))
            cond = (mine["key"].eqNullSafe(earlier["key"]) & mine["_len"].eqNullSafe(earlier["_len"])
                    & mine["_sha"].eqNullSafe(earlier["_sha"]))
            kept = mine.join(earlier, cond, "left_anti").drop("_len", "_sha")
        kept = kept.persist()
        try:
            kept.write.mode("overwrite").parquet(batch_folder(f"{output_path}/kept", batch_id))
            payload_fingerprint(kept).write.mode("overwrite").parquet(
                batch_folder(f"{output_path}/seen", batch_id))
        finally:
            kept.unpersist()
    writer = records.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return trigger.apply(writer).start()


def _earlier_batches(spark: SparkSession, root: str, batch_id: int) -> DataFrame | None:
    written = read_parquet_or_none(spark, root) if batch_id > 0 else None
    return written.where(F.col("batch") < batch_id) if written is not None else None


def start_current_upsert(spark: SparkSession, records: DataFrame, table_path: str, checkpoint: str,
                         trigger: Trigger = Trigger()):
    """Merge every micro-batch into the current-state product table.

    A micro-batch adds the latest usable message of every product it carries
    to the table's changes.  Replaying a micro-batch or rerunning over the same
    messages leaves the table unchanged.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        decoded = products.decode_products(batch, keep=("partition", "offset", "timestamp"))
        write_changes(products.current_products(decoded), table_path, batch_id, _latest)
    writer = records.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return trigger.apply(writer).start()


def _latest(changes: DataFrame) -> DataFrame:
    """One row per product: the one with the greatest (partition, offset)."""
    cols = [c for c in changes.columns if c != "product_id"]
    merged = changes.groupBy("product_id").agg(F.max_by(
        F.struct(*cols), F.struct("src_partition", "src_offset")).alias("_s"))
    return merged.select("product_id", "_s.*")


def read_current(spark: SparkSession, table_path: str) -> DataFrame:
    """The current-state table, one row per product_id."""
    last = spark.read.parquet(f"{table_path}/changes").agg(F.max("batch")).first()[0]
    return _latest(spark.read.parquet(*current_folders(table_path, last + 1)))


def compact_current(spark: SparkSession, table_path: str, snapshot_path: str) -> None:
    """Write the merged table once, for readers that want a plain snapshot."""
    read_current(spark, table_path).write.mode("overwrite").parquet(snapshot_path)
