"""Comparing products by the words of their names: equal offers, and searches for what is out of stock.

Names are sets of distinct words here, and products with one set are handled
as one.  Sets are met by their rarest words, so neither all products nor all
searches are compared with each other.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfstream.functions.text import distinct_tokens
from shelfstream.operators.components import components
from shelfstream.operators.joins import broadcast_if_small
from shelfstream.sources.sinks import stored


def _named(products: DataFrame) -> DataFrame:
    """Products whose name has a word, with the set of its words in order."""
    return products.withColumn("words", F.array_sort(distinct_tokens(F.col("name")))).where(F.size("words") > 0)


def _frequencies(sets: DataFrame) -> DataFrame:
    """In how many sets of ``words`` each word is, broadcast if few enough."""
    return broadcast_if_small(sets.select(F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("df")))


def similar_sets(sets: DataFrame, share: float = 0.8) -> DataFrame:
    """All pairs of ``sets(node, words)`` that have at least ``share`` of their union in common: ``a, b``.

    Of two such sets with their words in one order, rarest first, the first few
    of each have a word in common.  Only sets that do are compared, if their
    sizes allow the share at all.
    """
    part = F.lit(Decimal(str(share)))
    size = F.size("words")
    ordered = sets.select("node", "words", F.explode("words").alias("word")).join(_frequencies(sets), "word").groupBy(
        "node", "words").agg(F.array_sort(F.collect_list(F.struct("df", "word"))).alias("ranked"))
    first = F.slice("ranked", F.lit(1), (size - F.ceil(part * size) + 1).cast("int"))
    keyed = ordered.select("node", "words", F.explode(first["word"]).alias("word"))
    left, right = (keyed.select("word", F.col("node").alias(n), F.col("words").alias(f"{n}_words")) for n in "ab")
    smaller, larger = F.size("a_words"), F.size("b_words")
    both = F.size(F.array_intersect("a_words", "b_words"))
    return left.join(right, "word").where(
        ((smaller < larger) | ((smaller == larger) & (F.col("a") < F.col("b")))) & (smaller >= part * larger)
        & (both >= part * (smaller + larger - both))).select("a", "b").distinct()


def compare_offers(products: DataFrame, share: float = 0.8) -> DataFrame:
    """Current products grouped by name across the shops, the cheapest in stock marked.

    Two offers are linked if their names' words agree in at least ``share`` of
    their union; a group is all that links connect, named by its least
    product_id.  ``cheapest`` marks every offer with stock and a price above
    zero that no such offer of the group undercuts in the same currency.
    """
    named = _named(products.select("product_id", "name", "store_id", "price.amount", "price.currency", "stock.available"))
    offers = stored(named, "offers")
    sets = stored(offers.groupBy("words").agg(F.min("product_id").alias("node")), "offer_names")
    roots = sets.join(components(similar_sets(sets, share)), "node", "left").select(
        "words", F.coalesce("root", "node").alias("group_id"))
    grouped = offers.join(roots, "words").withColumn(
        "price", F.when((F.col("available") > 0) & (F.col("amount") > 0), F.col("amount")))
    # Totals before the join, so that a large group is spread over the tasks.
    totals = grouped.groupBy("group_id", "currency").agg(F.count(F.lit(1)).alias("n"), F.min("price").alias("least"))
    totals = totals.withColumn("offers", F.sum("n").over(Window.partitionBy("group_id"))).select(
        F.col("group_id").alias("_group"), F.col("currency").alias("_currency"), "offers", "least")
    return grouped.join(totals, (F.col("group_id") == F.col("_group")) & F.col("currency").eqNullSafe(F.col("_currency"))).select(
        "product_id", "group_id", "offers", "store_id", "amount", "currency",
        F.coalesce(F.col("price") == F.col("least"), F.lit(False)).alias("cheapest"))


def wanted_products(products: DataFrame, searches: DataFrame) -> DataFrame:
    """Current products without stock that searches still ask for, with how often and when last.

    A search asks for a product if every word of its ``norm_query`` is in the
    product's name.  Unknown stock is no missing stock.  Each distinct set of
    words is looked up once, by its rarest word.
    """
    gone = stored(_named(products.where("stock.available <= 0").select("product_id", "name", "category", "store_id")), "missing")
    names = gone.select("words").distinct()
    asked = searches.select(F.array_sort(distinct_tokens(F.col("norm_query"))).alias("query"), "event_ts").where(
        F.size("query") > 0).groupBy("query").agg(F.count(F.lit(1)).alias("n"), F.max("event_ts").alias("latest"))
    # A query with a word that no name has finds nothing.
    rarest = asked.select("*", F.explode("query").alias("word")).join(_frequencies(names), "word").groupBy(
        "query", "n", "latest").agg(F.count(F.lit(1)).alias("known"), F.min(F.struct("df", "word"))["word"].alias("word")).where(
        F.col("known") == F.size("query"))
    found = names.select("words", F.explode("words").alias("word")).join(rarest, "word").where(
        F.size(F.array_except("query", "words")) == 0).groupBy("words").agg(
        F.sum("n").alias("searches"), F.max("latest").alias("last_searched"))
    return gone.join(found, "words").select("product_id", "name", "category", "store_id", "searches", "last_searched")
