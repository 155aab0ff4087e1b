"""Product messages: decoding, statistics, current state and price history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfstream.functions.payloads import STRICT_JSON, is_json_object, payload_status, utf8_text
from shelfstream.functions.times import utc_date, utc_day, utc_hour
from shelfstream.operators.once import evaluate_once
from shelfstream.operators.ordered import running_max_before, with_previous
from shelfstream.schemas import PRODUCT, PRODUCT_FIELDS

CORRUPT = "_corrupt_record"

# The three numeric fields whose wrong JSON type marks a message bad_field,
# read as text to tell "present but wrongly typed" from "absent or null".
NUMERIC_AS_TEXT = ("price struct<amount: string>, "
                   "stock struct<available: string, reserved: string>")

USABLE = ("ok", "bad_field")


def _schema(fields: list[str], corrupt: bool) -> T.StructType:
    chosen = [f for f in PRODUCT.fields if f.name in fields]
    if corrupt:
        chosen.append(T.StructField(CORRUPT, T.StringType()))
    return T.StructType(chosen)


def decode_products(records: DataFrame, fields: list[str] | None = None,
                    with_status: bool = True,
                    keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Decode product payloads into the analytic fields, with a status.

    status is ``null`` (no payload), ``empty`` (zero bytes), ``malformed``
    (not a JSON object), ``bad_field`` (an object whose ``price.amount`` is
    not a JSON number, or whose ``stock.available`` / ``stock.reserved`` is
    not a 32-bit JSON integer; only that field becomes null) or ``ok``.
    Unusable payloads have all fields null.  Text is kept exactly.

    ``fields`` limits the decoded fields (the JSON parser then skips the
    rest, which matters for 30 KB descriptions); ``with_status=False`` also
    skips the status, for aggregates that count every message alike;
    unusable payloads still have all fields null.
    """
    fields = list(fields or PRODUCT_FIELDS)
    parse_fields = list(fields)
    if with_status:
        parse_fields += [f for f in ("price", "stock") if f not in parse_fields]
    schema = _schema(parse_fields, corrupt=with_status)

    keep = list(keep)
    if not with_status:
        # The parser returns the fields before a break, so broken text is told apart first.
        texts = evaluate_once(records, keep, {"_text": utf8_text(F.col("value"))})
        stage = evaluate_once(texts, keep, {"_p": F.when(is_json_object(F.col("_text")), F.from_json(
            "_text", schema, STRICT_JSON | {"columnNameOfCorruptRecord": CORRUPT}))})
        return stage.select(*keep, *[F.col("_p")[f].alias(f) for f in fields])

    texts = evaluate_once(records, keep, {"_value": F.col("value"), "_text": utf8_text(F.col("value"))})
    text = F.col("_text")
    stage = evaluate_once(texts, keep, {
        "_head": payload_status(F.col("_value"), text), "_text": text,
        "_p": F.from_json(text, schema, STRICT_JSON | {"columnNameOfCorruptRecord": CORRUPT})})
    corrupt = F.col("_p")[CORRUPT]
    stage = evaluate_once(stage, [*keep, "_head", "_p"], {
        "_raw": F.when(F.col("_head").isNull() & corrupt.isNotNull(),
                       F.from_json("_text", NUMERIC_AS_TEXT))})
    raw, p = F.col("_raw"), F.col("_p")
    bad = ((raw["price"]["amount"].isNotNull() & p["price"]["amount"].isNull())
           | (raw["stock"]["available"].isNotNull() & p["stock"]["available"].isNull())
           | (raw["stock"]["reserved"].isNotNull() & p["stock"]["reserved"].isNull()))
    status = F.coalesce(F.col("_head"), F.when(corrupt.isNotNull() & bad, F.lit("bad_field")), F.lit("ok"))
    staged = stage.select(*keep, "_p", status.alias("status"))
    usable = F.col("status").isin(*USABLE)
    return staged.select(*keep, "status",
                         *[F.when(usable, F.col("_p")[f]).alias(f) for f in fields])


def category_stats(products: DataFrame, now: Column | None = None) -> DataFrame:
    """Per category: messages, mean price and total available stock.

    Every message counts (resends, late and undecodable ones included; the
    latter under a null category).  The mean is unweighted over non-null
    amounts, whatever the currency; reserved stock is not subtracted.
    Partial aggregation before the shuffle absorbs category skew.
    """
    stats = products.groupBy("category").agg(
        F.count(F.lit(1)).alias("product_count"),
        F.avg(F.col("price.amount")).alias("avg_price"),
        F.sum(F.col("stock.available")).cast("bigint").alias("total_available"),
    )
    return stats.withColumn("timestamp", now if now is not None else F.current_timestamp())


def stamp_processing_time(df: DataFrame, now: Column | None = None,
                          name: str = "timestamp") -> DataFrame:
    """Add the processing time of the run (or micro-batch) as a column.

    ``current_timestamp()`` is fixed once per query execution, so every row
    of a run shares it; pass ``now`` to pin the clock.
    """
    return df.withColumn(name, now if now is not None else F.current_timestamp())


def current_products(decoded: DataFrame, timestamp_col: str = "timestamp") -> DataFrame:
    """Current state per product_id: the usable message with the greatest
    (partition, offset), all fields taken whole (a null overwrites).

    Unusable messages change nothing.  ``max_by`` aggregates partially on
    the map side, so a product with a huge share of messages costs one
    buffer per task, not one task.
    """
    fields = [f for f in PRODUCT_FIELDS if f in decoded.columns]
    usable = decoded.where(F.col("status").isin(*USABLE) & F.col("product_id").isNotNull())
    position = F.struct(F.col("partition"), F.col("offset"))
    latest = usable.groupBy("product_id").agg(F.max_by(
        F.struct(*[F.col(f) for f in fields if f != "product_id"],
                 F.col("partition").alias("src_partition"),
                 F.col("offset").alias("src_offset"),
                 F.col(timestamp_col).alias("src_timestamp")),
        position).alias("_s"))
    return latest.select("product_id", "_s.*")


def merge_current(state: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge newer current-state rows over a current-state table.

    Both inputs have the columns of ``current_products``; per product the row
    with the greater (src_partition, src_offset) wins, so merging the same
    messages again leaves the table unchanged.
    """
    both = state.unionByName(updates)
    cols = [c for c in both.columns if c != "product_id"]
    merged = both.groupBy("product_id").agg(F.max_by(
        F.struct(*cols), F.struct("src_partition", "src_offset")).alias("_s"))
    return merged.select("product_id", "_s.*")


def category_stats_current(current: DataFrame) -> DataFrame:
    """Per category of the current state: products, mean price, stock."""
    return current.groupBy("category").agg(
        F.count(F.lit(1)).alias("products"),
        F.avg(F.col("price.amount")).alias("avg_price"),
        F.sum(F.col("stock.available")).cast("bigint").alias("total_available"),
    )


def store_catalog_stats(current: DataFrame) -> DataFrame:
    """Per shop of the current state: products, categories, stock and mean price."""
    return current.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("products"),
        F.countDistinct("category").alias("categories"),
        F.sum(F.col("stock.available")).cast("bigint").alias("total_available"),
        F.avg(F.col("price.amount")).alias("avg_price"),
    )


# Offsets per ordering segment of price_changes: one segment never holds
# more than this many messages of a topic partition.
OFFSET_SEGMENT = 1 << 20


def price_changes(decoded: DataFrame, timestamp_col: str = "timestamp") -> DataFrame:
    """Every change of a product's price amount, in (partition, offset) order.

    The first priced message of a product and repeats of the same amount give
    no row; the currency is reported but not compared.
    """
    priced = decoded.where(F.col("status").isin(*USABLE) & F.col("product_id").isNotNull()
                           & F.col("price.amount").isNotNull()).select(
        "product_id", "partition", "offset", F.col(timestamp_col).alias("timestamp"),
        F.col("price.amount").alias("amount"), F.col("price.currency").alias("currency"))
    with_prev = with_previous(
        priced, keys=["product_id"], order=["partition", "offset"],
        segment=[F.col("partition"), F.floor(F.col("offset") / OFFSET_SEGMENT)],
        values=["amount"])
    changed = with_prev.where(F.col("prev_amount").isNotNull()
                              & ~F.col("amount").eqNullSafe(F.col("prev_amount")))
    return changed.select("product_id", "partition", "offset", "timestamp",
                          F.col("prev_amount").alias("old_amount"),
                          F.col("amount").alias("new_amount"), "currency")


# What makes one version of a product differ from the next.
VERSION_FIELDS = {"name": "name", "category": "category", "brand": "brand", "store_id": "store_id",
                  "amount": "price.amount", "currency": "price.currency",
                  "available": "stock.available", "reserved": "stock.reserved"}


def product_versions(decoded: DataFrame, timestamp_col: str = "timestamp") -> DataFrame:
    """Every product's history as dated versions, in order of message time.

    A version is a run of messages that agree in all ``VERSION_FIELDS``.  It is
    valid from its first message until the next version (null for the last).
    Of messages with equal time the one with the greatest (partition, offset)
    counts, so the order of arrival matters for these alone.  A product's
    messages are ordered day by day in parallel.
    """
    usable = decoded.where(F.col("status").isin(*USABLE) & F.col("product_id").isNotNull())
    state = F.struct(*[F.col(path).alias(name) for name, path in VERSION_FIELDS.items()])
    states = usable.groupBy("product_id", F.col(timestamp_col).alias("valid_from")).agg(
        F.max_by(state, F.struct("partition", "offset")).alias("state"))
    day = F.floor(F.unix_seconds("valid_from") / 86_400)
    changes = with_previous(states, ["product_id"], ["valid_from"], [day], ["state"]).where(
        ~F.col("state").eqNullSafe(F.col("prev_state"))).drop("prev_state")
    # The next version is the previous one in reversed time.
    back = changes.withColumn("_back", -F.unix_micros("valid_from"))
    dated = with_previous(back, ["product_id"], ["_back"], [-day], ["valid_from"])
    return dated.select("product_id", "valid_from", F.col("prev_valid_from").alias("valid_to"), "state.*")


def drop_resends(records: DataFrame) -> DataFrame:
    """Keep one message of each group of exact copies (equal key and value
    bytes, null equal to null): the one with the least (partition, offset).
    """
    cols = records.columns
    kept = records.groupBy("key", "value").agg(F.min_by(
        F.struct(*[F.col(c) for c in cols]), F.struct("partition", "offset")).alias("_m"))
    return kept.select("_m.*")


def encode_category_stats(stats: DataFrame) -> DataFrame:
    """Each statistics row as one JSON message value; null fields left out,
    the timestamp written as ISO-8601 to the millisecond with its offset."""
    return stats.select("category", F.to_json(F.struct(
        "category", "product_count", "avg_price", "total_available", "timestamp")).alias("value"))


def publish_products(decoded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Turn usable decoded products into topic messages keyed by product_id.

    Returns ``(messages, rejects)``; rejects are usable rows without a
    product_id.  The value is UTF-8 JSON of the thirteen fields, null fields
    left out, non-ASCII text written as itself.
    """
    usable = decoded.where(F.col("status").isin(*USABLE))
    messages = usable.where(F.col("product_id").isNotNull()).select(
        "partition", "offset",
        F.encode(F.col("product_id"), "UTF-8").alias("key"),
        F.encode(F.to_json(F.struct(*PRODUCT_FIELDS)), "UTF-8").alias("value"))
    rejects = usable.where(F.col("product_id").isNull()).select("partition", "offset")
    return messages, rejects


def send_delays(records: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per shop and UTC hour of arrival: usable messages, those carrying a
    send stamp, and the delay from the producer's ``kafka_timestamp`` to the
    message time (median, 95th percentile and maximum, in milliseconds).

    Negative delays (clock skew) are kept; the quantile sketches merge
    map-side, so no list of delays is shuffled.
    """
    schema = "store_id string, kafka_timestamp long"
    stage = evaluate_once(records, ["timestamp"], {"_p": F.from_json(utf8_text(F.col("value")), schema),
                                                   "_obj": is_json_object(utf8_text(F.col("value")))})
    usable = stage.where(F.col("_obj"))
    delay = F.unix_millis("timestamp") - F.col("_p.kafka_timestamp")
    return usable.groupBy(F.col("_p.store_id").alias("store_id"),
                          utc_hour(F.col("timestamp")).alias("hour")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(delay).alias("stamped"),
        F.percentile_approx(delay, 0.5, accuracy).alias("p50_delay_ms"),
        F.percentile_approx(delay, 0.95, accuracy).alias("p95_delay_ms"),
        F.max(delay).alias("max_delay_ms"))


def stockout_report(current: DataFrame) -> DataFrame:
    """Per category of the current state: products, those out of stock
    (available 0), those whose reservations exceed what is available, and
    the out-of-stock share among products with a known stock."""
    available, reserved = F.col("stock.available"), F.col("stock.reserved")
    return current.groupBy("category").agg(
        F.count(F.lit(1)).alias("products"),
        F.count(available).alias("with_stock"),
        F.count_if(available == 0).alias("out_of_stock"),
        F.count_if(reserved > available).alias("over_reserved"),
    ).withColumn("out_of_stock_share", F.try_divide(F.col("out_of_stock"), F.col("with_stock")))


def late_arrivals(records: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per shop and UTC day of the message time: messages, late messages
    (timestamp older than the newest one at an earlier offset of the same
    partition) and how late they are (median and maximum, in seconds).

    The newest earlier timestamp is a running maximum along offsets, taken
    per partition and offset range in parallel and completed from one
    summary row per range, so no task reads a whole partition's history.
    """
    stage = decode_products(records, ["store_id"], with_status=False, keep=("partition", "offset", "timestamp"))
    newest = running_max_before(stage, ["partition"], ["offset"],
                                [F.floor(F.col("offset") / OFFSET_SEGMENT)], "timestamp", "_newest")
    lateness = (F.unix_micros("_newest") - F.unix_micros("timestamp")) / 1e6
    late = F.when(lateness > 0, lateness)
    return newest.groupBy("store_id", utc_day(F.col("timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(late).alias("late_messages"),
        F.percentile_approx(late, 0.5, accuracy).alias("p50_late_seconds"),
        F.max(late).alias("max_late_seconds"))


def category_daily_state(decoded: DataFrame, timestamp_col: str = "timestamp") -> DataFrame:
    """Per category and UTC day, from the category's first day to the last
    day of the messages: products, mean price and total available stock of
    the product state as of the end of that day (days without a change
    repeat the previous totals; categories left by every product drop out).

    A product's state as of a day is its usable message with the greatest
    (partition, offset) among those that arrived by then.  Each change of a
    product's state becomes signed deltas (leave the old category and price,
    join the new); running sums of the deltas per category over days give
    every day's totals, so no product-by-day grid is built.  Per-product and
    per-category windows run over days, bounded by the time span.  Price sums
    are floating-point running sums.
    """
    usable = decoded.where(F.col("status").isin(*USABLE) & F.col("product_id").isNotNull())
    daily = usable.groupBy("product_id", utc_date(F.col(timestamp_col)).alias("day")).agg(F.max(F.struct(
        F.struct("partition", "offset").alias("pos"), F.col("category"),
        F.col("price.amount").alias("amount"), F.col("stock.available").alias("available"))).alias("_s"))
    by_day = Window.partitionBy("product_id").orderBy("day")
    state = daily.withColumn("_now", F.max("_s").over(by_day.rowsBetween(Window.unboundedPreceding, 0))) \
        .withColumn("_before", F.lag("_now").over(by_day)) \
        .where(F.col("_before").isNull() | (F.col("_now")["pos"] != F.col("_before")["pos"]))

    def contribution(s: Column, sign: int) -> Column:
        def present(c: Column) -> Column:
            return F.when(c.isNotNull(), 1).otherwise(0)
        return F.struct(s["category"].alias("category"), F.lit(sign).alias("products"),
                        (F.lit(sign) * s["amount"]).alias("amount_sum"),
                        (F.lit(sign) * present(s["amount"])).alias("amounts"),
                        (F.lit(sign) * s["available"].cast("bigint")).alias("available_sum"),
                        (F.lit(sign) * present(s["available"])).alias("availables"))
    deltas = state.select("day", F.explode(F.array(
        contribution(F.col("_now"), 1),
        F.when(F.col("_before").isNotNull(), contribution(F.col("_before"), -1)))).alias("_d")) \
        .where(F.col("_d").isNotNull()).select("day", "_d.*")
    per_day = deltas.groupBy("category", "day").agg(
        *[F.sum(c).alias(c) for c in ("products", "amount_sum", "amounts", "available_sum", "availables")])

    last_day = usable.select(F.max(utc_date(F.col(timestamp_col)))).scalar()
    firsts = per_day.groupBy("category").agg(F.min("day").alias("_from"))
    grid = firsts.select("category", F.explode(F.sequence(F.col("_from"), last_day)).alias("day"))
    g, d = grid.alias("g"), per_day.alias("d")
    on = F.col("g.category").eqNullSafe(F.col("d.category")) & (F.col("g.day") == F.col("d.day"))
    full = g.join(d, on, "left").select(
        "g.category", "g.day", *[F.col(f"d.{c}").alias(c) for c in
                                 ("products", "amount_sum", "amounts", "available_sum", "availables")])
    running = Window.partitionBy("category").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    totals = full.select("category", "day", *[F.sum(F.coalesce(F.col(c), F.lit(0))).over(running).alias(c)
                                              for c in ("products", "amount_sum", "amounts",
                                                        "available_sum", "availables")])
    return totals.where(F.col("products") > 0).select(
        "category", "day", F.col("products").cast("bigint").alias("products"),
        F.when(F.col("amounts") > 0, F.col("amount_sum") / F.col("amounts")).alias("avg_price"),
        F.when(F.col("availables") > 0, F.col("available_sum")).cast("bigint").alias("total_available"))
