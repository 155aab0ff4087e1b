"""Client requests: decoding, envelopes and request-log analytics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfstream.functions.payloads import is_json_object
from shelfstream.functions.text import normalize_query
from shelfstream.functions.times import DAY_SECONDS, iso_utc_text, parse_iso_timestamp, utc_day
from shelfstream.operators.once import evaluate_once
from shelfstream.operators.ordered import with_previous

REQUEST_FIELDS = "type string, data struct<action: string, query: string, user_id: string>, timestamp string"


def request_status(value: Column) -> Column:
    """``null``, ``empty``, ``malformed`` (not a JSON object, invalid UTF-8
    and truncated text included) or ``ok``."""
    text = value.cast("string")
    return (F.when(value.isNull(), F.lit("null"))
            .when(F.octet_length(value) == 0, F.lit("empty"))
            .when(~F.is_valid_utf8(text) | ~is_json_object(text), F.lit("malformed"))
            .otherwise(F.lit("ok")))


def with_request_status(records: DataFrame) -> DataFrame:
    """Request messages with their status as a column, computed once."""
    return evaluate_once(records, list(records.columns), {"status": request_status(F.col("value"))})


def decode_requests(records: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """One row per request message: status, type, action, query, user_id,
    the raw and parsed event time, and the normalised query.

    Fields are text (a number becomes its text) and null unless status is
    ok.  ``type`` is not normalised; ``norm_query`` is the query without
    outer white space, lower-cased.
    """
    keep = list(keep)
    # Status and parse are computed once; fields are masked unless ok (a
    # non-object payload parses to nulls anyway).
    stage = evaluate_once(records, keep, {
        "status": request_status(F.col("value")),
        "_parsed": F.from_json(F.col("value").cast("string"), REQUEST_FIELDS)})
    stage = stage.withColumn("_r", F.when(F.col("status") == "ok", F.col("_parsed")))
    r = F.col("_r")
    return stage.select(
        *keep, "status",
        r["type"].alias("type"),
        r["data"]["action"].alias("action"),
        r["data"]["query"].alias("query"),
        r["data"]["user_id"].alias("user_id"),
        r["timestamp"].alias("raw_ts"),
        parse_iso_timestamp(r["timestamp"]).alias("event_ts"),
        normalize_query(r["data"]["query"]).alias("norm_query"),
    )


def ok_requests(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("status") == "ok")


def request_envelopes(requests: DataFrame, now: Column | None = None) -> DataFrame:
    """Search and recommendation request envelopes ``{type, data, timestamp}``.

    ``data`` holds action (equal to the type), the query for searches only,
    and the user; ``timestamp`` is ``now`` in UTC without zone, with a
    six-digit fraction only when it has microseconds.
    """
    now = now if now is not None else F.current_timestamp()
    shaped = requests.where(F.col("type").isin("search", "recommendations")
                            & F.col("user_id").isNotNull())
    data_search = F.struct(F.col("type").alias("action"), F.col("query").alias("query"),
                           F.col("user_id").alias("user_id"))
    data_rec = F.struct(F.col("type").alias("action"), F.col("user_id").alias("user_id"))
    stamp = iso_utc_text(now)
    # A search always carries its query, even when it is null or empty.
    value = F.when(F.col("type") == "search",
                   F.to_json(F.struct(F.col("type"), data_search.alias("data"), stamp.alias("timestamp")),
                             {"ignoreNullFields": "false"}))\
        .otherwise(F.to_json(F.struct(F.col("type"), data_rec.alias("data"), stamp.alias("timestamp"))))
    return shaped.select("partition", "offset", value.alias("value"))


def request_analytics(decoded: DataFrame) -> DataFrame:
    """Per UTC day, type and normalised query: requests and distinct users.

    Null day, type or query are groups of their own.  The exact distinct
    count shuffles on the group and user; use ``request_users_approx`` where
    that is too costly.
    """
    ok = ok_requests(decoded).select(
        utc_day(F.col("event_ts")).alias("day"), "type",
        F.col("norm_query").alias("query"), "user_id")
    return ok.groupBy("day", "type", "query").agg(
        F.count(F.lit(1)).alias("requests"),
        F.countDistinct("user_id").alias("users"))


def client_behaviour(decoded: DataFrame) -> DataFrame:
    """Per user: searches, recommendation requests, distinct non-empty
    queries searched, first and last event time.  Repeats count again."""
    ok = ok_requests(decoded).where(F.col("user_id").isNotNull())
    search = F.col("type") == "search"
    return ok.groupBy("user_id").agg(
        F.count_if(search).alias("searches"),
        F.count_if(F.col("type") == "recommendations").alias("recommendation_requests"),
        F.countDistinct(F.when(search & (F.col("norm_query") != ""), F.col("norm_query")))
        .alias("distinct_queries"),
        F.min("event_ts").alias("first_seen"),
        F.max("event_ts").alias("last_seen"))


def client_retention(decoded: DataFrame) -> DataFrame:
    """Per UTC day of the clients' first request and number of days since:
    how many of them were active again, and their share."""
    ok = ok_requests(decoded).where(F.col("user_id").isNotNull() & F.col("event_ts").isNotNull())
    days = ok.select("user_id", utc_day(F.col("event_ts")).alias("day")).distinct()
    # A client has one row per day, so these windows are bounded by the time span.
    first = days.withColumn("cohort_day", F.min("day").over(Window.partitionBy("user_id")))
    number = ((F.unix_seconds("day") - F.unix_seconds("cohort_day")) / DAY_SECONDS).cast("int")
    active = first.groupBy("cohort_day", number.alias("day_no")).agg(F.count(F.lit(1)).alias("clients"))
    size = F.max(F.when(F.col("day_no") == 0, F.col("clients"))).over(Window.partitionBy("cohort_day"))
    return active.withColumn("cohort_size", size).withColumn("retention", F.col("clients") / F.col("cohort_size"))


def next_searches(decoded: DataFrame, k: int = 5, within_seconds: int = 1800) -> DataFrame:
    """The ``k`` queries that most users searched for right after each query.

    A step leads from one search of a user to the next with another query, at
    most ``within_seconds`` later.  Equal numbers of users go by the number of
    steps, then by the text.  A user's searches are ordered day by day in parallel.
    """
    searches = ok_requests(decoded).where((F.col("type") == "search") & F.col("user_id").isNotNull()
                                          & F.col("event_ts").isNotNull() & (F.col("norm_query") != ""))
    steps = with_previous(
        searches.select("user_id", "event_ts", "partition", "offset", "norm_query"), ["user_id"],
        ["event_ts", "partition", "offset"], [utc_day(F.col("event_ts"))], ["norm_query", "event_ts"]).where(
        (F.col("norm_query") != F.col("prev_norm_query"))
        & (F.unix_micros("event_ts") - F.unix_micros("prev_event_ts") <= within_seconds * 1_000_000))
    by_user = steps.groupBy(F.col("prev_norm_query").alias("query"), F.col("norm_query").alias("next_query"), "user_id").agg(
        F.count(F.lit(1)).alias("n"))
    counts = by_user.groupBy("query", "next_query").agg(F.count(F.lit(1)).alias("users"), F.sum("n").alias("steps"))
    best = Window.partitionBy("query").orderBy(F.desc("users"), F.desc("steps"), "next_query")
    return counts.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query", "rank", "next_query", "users", "steps")


def client_sessions(decoded: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Cut each user's requests into sessions separated by more than ``gap``.

    Requests are first summarised per (user, time bucket of width ``gap``):
    two requests in one bucket are less than ``gap`` apart, so a bucket
    never splits.  Sessions are then cut over the bucket summaries, whose
    number per user is bounded by the time span, not by the request count,
    which keeps a user with a huge share of requests cheap.
    """
    ok = ok_requests(decoded).where(F.col("user_id").isNotNull() & F.col("event_ts").isNotNull())
    gap_us = gap_seconds * 1_000_000
    buckets = ok.groupBy("user_id", F.floor(F.unix_micros("event_ts") / gap_us).alias("_bucket")).agg(
        F.min("event_ts").alias("_first"), F.max("event_ts").alias("_last"),
        F.count(F.lit(1)).alias("_requests"), F.count_if(F.col("type") == "search").alias("_searches"))
    w = Window.partitionBy("user_id").orderBy("_bucket")
    prev_last = F.lag("_last").over(w)
    starts = buckets.withColumn(
        "_new", F.when(prev_last.isNull() | (F.unix_micros("_first") - F.unix_micros(prev_last) > gap_us), 1)
        .otherwise(0))
    numbered = starts.withColumn("_session", F.sum("_new").over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return numbered.groupBy("user_id", "_session").agg(
        F.min("_first").alias("session_start"), F.max("_last").alias("session_end"),
        F.sum("_requests").alias("requests"), F.sum("_searches").alias("searches")).drop("_session")


def top_search_queries(decoded: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most searched normalised queries of each UTC day (ties by
    query in code-point order), ranked 1 to ``k``."""
    searches = ok_requests(decoded).where(
        (F.col("type") == "search") & F.col("event_ts").isNotNull() & (F.col("norm_query") != ""))
    counts = searches.groupBy(utc_day(F.col("event_ts")).alias("day"),
                              F.col("norm_query").alias("query")).agg(
        F.count(F.lit(1)).alias("searches"))
    w = Window.partitionBy("day").orderBy(F.col("searches").desc(), F.col("query").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("day", F.col("rank").cast("int").alias("rank"), "query", "searches")


def request_counts_per_minute(decoded: DataFrame) -> DataFrame:
    """Requests per one-minute event-time window and type."""
    ok = ok_requests(decoded).where(F.col("event_ts").isNotNull())
    counts = ok.groupBy(F.window("event_ts", "1 minute"), "type").agg(
        F.count(F.lit(1)).alias("requests"))
    return counts.select(F.col("window.start").alias("window_start"),
                         F.col("window.end").alias("window_end"), "type", "requests")


def request_users_approx(decoded: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day and type: exact requests and an HyperLogLog++ estimate of
    distinct users (relative standard deviation ``rsd``).  The sketch merges
    map-side, so no user list is ever shuffled."""
    ok = ok_requests(decoded).where(F.col("event_ts").isNotNull())
    return ok.groupBy(utc_day(F.col("event_ts")).alias("day"), "type").agg(
        F.count(F.lit(1)).alias("requests"),
        F.approx_count_distinct("user_id", rsd).cast("double").alias("users_approx"))


def top_queries_share(decoded: DataFrame, share: float = 0.01) -> DataFrame:
    """Every normalised search query with at least ``share`` of all searches.

    Counts are exact: the count per query is aggregated map-side before the
    shuffle, so the exchange carries one row per distinct query and task,
    which is what a heavy-hitter sketch would also ship.  The total is a
    scalar subquery, not a join.
    """
    searches = ok_requests(decoded).where(
        (F.col("type") == "search") & F.col("norm_query").isNotNull() & (F.col("norm_query") != ""))
    total = searches.select(F.count(F.lit(1))).scalar()
    counts = searches.groupBy(F.col("norm_query").alias("query")).agg(
        F.count(F.lit(1)).alias("searches_approx"))
    return counts.where(F.col("searches_approx") >= F.lit(share) * total)
