"""Answering clients' recommendation requests while they stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstream.operators.recommend import answers
from shelfstream.operators.requests import decode_requests, ok_requests
from shelfstream.sources.sinks import topic_batch_writer
from shelfstream.streaming.changes import change_folder, read_changes, write_changes
from shelfstream.streaming.products import RECOMMENDATIONS_TOPIC
from shelfstream.streaming.runner import Trigger, latest_per_key

SEARCHES = "user_id string, norm_query string, n long"
PRODUCTS = "array<struct<product_id: string, category: string, score: bigint>>"
ANSWERS = f"user_id string, products {PRODUCTS}, batch long"


def start_recommendations(spark: SparkSession, records: DataFrame, products: DataFrame, state_path: str,
                          destination: dict[str, str], checkpoint: str, trigger: Trigger = Trigger()):
    """Publish each asking user's products, and again when later searches change them.

    ``products`` are those that can be recommended.  A micro-batch answers the
    users who ask in it, and those who asked before if its searches change
    their answer.  How often each user searched for what, and each user's last
    answer, are kept under ``state_path`` as changes by micro-batch, so a
    micro-batch replayed after a restart counts nothing twice.
    """
    publish = topic_batch_writer(destination, RECOMMENDATIONS_TOPIC)

    def write(batch: DataFrame, batch_id: int) -> None:
        requests = ok_requests(decode_requests(batch)).where("user_id is not null").select(
            "user_id", "type", "norm_query").persist()
        try:
            write_changes(_summed(requests.where("type = 'search'").withColumn("n", F.lit(1))),
                          f"{state_path}/searches", batch_id, _summed)
            asking = requests.where("type = 'recommendations'").select("user_id").distinct()
            last = _last(read_changes(spark, f"{state_path}/answers", batch_id, ANSWERS))
            renewed = last.join(requests.where("type = 'search'"), "user_id", "left_semi")
            users = asking.withColumn("asks", F.lit(True)).join(
                renewed.select("user_id", F.col("products").alias("before")), "user_id", "full")
            searches = _summed(read_changes(spark, f"{state_path}/searches", batch_id + 1, SEARCHES).join(
                users, "user_id", "left_semi"))
            found = answers(users.select("user_id"), searches, products).join(users, "user_id").where(
                "asks or not products <=> before")
            write_changes(found.select("user_id", F.col("products").cast(PRODUCTS), F.lit(batch_id).cast("long").alias("batch")),
                          f"{state_path}/answers", batch_id, _last)
        finally:
            requests.unpersist()
        new = spark.read.schema(ANSWERS).parquet(change_folder(f"{state_path}/answers", 1, batch_id))
        publish(new.select(F.encode("user_id", "UTF-8").alias("key"),
                           F.encode(F.to_json(F.struct("user_id", "products")), "UTF-8").alias("value")), batch_id)

    writer = records.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return trigger.apply(writer).start()


def read_recommendations(messages: DataFrame) -> DataFrame:
    """The last answer to each user in the published ``messages``, one row per product."""
    answer = F.from_json(F.col("value").cast("string"), f"user_id string, products {PRODUCTS}")
    last = latest_per_key(messages.select("batch", answer.alias("answer")).select("batch", "answer.*"), ["user_id"])
    return last.select("user_id", F.posexplode("products").alias("at", "product")).select(
        "user_id", (F.col("at") + 1).alias("rank"), "product.*")


def _summed(searches: DataFrame) -> DataFrame:
    return searches.groupBy("user_id", "norm_query").agg(F.sum("n").alias("n"))


def _last(given: DataFrame) -> DataFrame:
    return given.groupBy("user_id").agg(F.max_by("products", "batch").alias("products"), F.max("batch").alias("batch"))
