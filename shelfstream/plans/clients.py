"""Batch jobs over the client request topic."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstream.operators import corrections, moderation, offers, products, recommend, requests, search
from shelfstream.plans.shop import product_documents
from shelfstream.session import checkpoint_root
from shelfstream.sources.tables import BAN_PERIODS, BANNED_PRODUCTS, PRODUCT_RECORDS, REQUEST_RECORDS, read_table


def _decoded(spark: SparkSession, folder: str) -> DataFrame:
    return requests.decode_requests(read_table(spark, folder, REQUEST_RECORDS))


def request_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Every client request decoded, with a status and a normalised query."""
    return _decoded(spark, folder)


def request_envelope(spark: SparkSession, folder: str) -> DataFrame:
    """Request envelopes rebuilt from decoded requests, stamped with now."""
    return requests.request_envelopes(_decoded(spark, folder))


def request_analytics(spark: SparkSession, folder: str) -> DataFrame:
    """Requests and distinct users per day, type and normalised query."""
    return requests.request_analytics(_decoded(spark, folder))


def client_behaviour(spark: SparkSession, folder: str) -> DataFrame:
    """Each client's searches, recommendation requests, distinct queries and
    first and last request time."""
    return requests.client_behaviour(_decoded(spark, folder))


def client_sessions(spark: SparkSession, folder: str, gap_seconds: int = 1800) -> DataFrame:
    """Each client's requests cut into sessions at 30 minutes of inactivity."""
    return requests.client_sessions(_decoded(spark, folder), gap_seconds)


def top_search_queries(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most frequent normalised search queries of each day."""
    return requests.top_search_queries(_decoded(spark, folder))


def request_users_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct users per day and request type."""
    return requests.request_users_approx(_decoded(spark, folder))


def top_queries_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Search queries with at least 1% of all searches, with their counts."""
    return requests.top_queries_share(_decoded(spark, folder))


def _searches(spark: SparkSession, folder: str) -> DataFrame:
    ok = requests.ok_requests(_decoded(spark, folder))
    return ok.where(F.col("type") == "search")


def product_ranked_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best product documents by BM25 for every logged search query."""
    queries = _searches(spark, folder).select(F.col("norm_query").alias("query")).where(
        F.col("query").isNotNull()).distinct()
    return search.ranked_search(product_documents(spark, folder), queries)


def zero_result_searches(spark: SparkSession, folder: str) -> DataFrame:
    """Search queries that find no allowed product by name."""
    return search.zero_result_queries(_searches(spark, folder), product_documents(spark, folder))


def recommendable(records: DataFrame, banned: DataFrame) -> DataFrame:
    """Allowed products with stock, from all their messages."""
    decoded = products.decode_products(records, fields=["product_id", "name", "category", "stock"],
                                       keep=("partition", "offset", "timestamp"))
    current = products.current_products(decoded)
    # One row per product, read three times by the recommender: written once.
    checkpoint_root(records.sparkSession)
    return recommend.recommendable_products(current, banned).checkpoint(eager=True)


def user_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Five in-stock allowed products per user asking for recommendations."""
    ok = requests.ok_requests(_decoded(spark, folder))
    return recommend.user_recommendations(ok, recommendable(
        read_table(spark, folder, PRODUCT_RECORDS), read_table(spark, folder, BANNED_PRODUCTS)))


def recommendation_backtest(spark: SparkSession, folder: str, cut: datetime | None = None) -> DataFrame:
    """Recommendations as of a past moment, checked against later searches.

    ``cut`` is that moment; by default the last day with requests begins there.
    """
    ok = requests.ok_requests(_decoded(spark, folder))
    if cut is None:
        cut = ok.agg(F.date_trunc("day", F.max("event_ts"))).first()[0]
    at = F.lit(cut).cast("timestamp")
    sent = read_table(spark, folder, PRODUCT_RECORDS).where(F.col("timestamp") < at)
    banned = moderation.banned_at(read_table(spark, folder, BAN_PERIODS), cut)
    return recommend.backtest(ok.where(F.col("event_ts") < at), ok.where(F.col("event_ts") >= at), recommendable(sent, banned))


def client_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Clients clustered into behaviour segments (k-means)."""
    return recommend.client_segments(requests.client_behaviour(_decoded(spark, folder)))


def recommendation_model(spark: SparkSession, folder: str) -> DataFrame:
    """Per-user product ranking learned with implicit-feedback ALS from the
    products each user's searches show (the ranked search's top ten)."""
    ok = requests.ok_requests(_decoded(spark, folder)).where(F.col("user_id").isNotNull())
    checkpoint_root(spark)
    results = product_ranked_search(spark, folder).select("query", "product_id").checkpoint(eager=True)
    return recommend.recommendation_model(ok, results)


def client_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each day's new clients that came back, by days since."""
    return requests.client_retention(_decoded(spark, folder))


def restock_priorities(spark: SparkSession, folder: str) -> DataFrame:
    """Allowed products without stock that clients still search for."""
    decoded = products.decode_products(read_table(spark, folder, PRODUCT_RECORDS),
                                       fields=["product_id", "name", "category", "stock", "store_id"],
                                       keep=("partition", "offset", "timestamp"))
    allowed = moderation.drop_banned(products.current_products(decoded), read_table(spark, folder, BANNED_PRODUCTS))
    return offers.wanted_products(allowed, _searches(spark, folder))


def next_searches(spark: SparkSession, folder: str) -> DataFrame:
    """What clients search for right after each query."""
    return requests.next_searches(_decoded(spark, folder))


def search_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """A correction for every searched word that no allowed product's name contains."""
    return corrections.search_corrections(_searches(spark, folder), product_documents(spark, folder))
