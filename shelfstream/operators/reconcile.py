"""Catalog exports held against the product topic."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# What is compared of each field.  Parts stand for a struct, so that one of nulls equals none; maps have no order.
COMPARED = {
    "brand": ["brand"], "category": ["category"], "created_at": ["created_at"], "description": ["description"], "name": ["name"],
    "price": ["price.amount", "price.currency"], "sku": ["sku"], "specifications": ["specifications"],
    "stock": ["stock.available", "stock.reserved"], "store_id": ["store_id"], "tags": ["tags"], "updated_at": ["updated_at"],
}


def latest_exported(elements: DataFrame, files: DataFrame) -> DataFrame:
    """The last exported state of every product_id: from the newest file, and there the last place."""
    dated = elements.where("product_id is not null").join(files.select("file_name", "modified_at"), "file_name")
    fields = [c for c in elements.columns if c != "product_id"]
    return dated.groupBy("product_id").agg(F.max_by(
        F.struct(*fields), F.struct("modified_at", "file_name", "position")).alias("_s")).select("product_id", "_s.*")


def reconcile(exported: DataFrame, sent: DataFrame) -> DataFrame:
    """Each product_id's ``status``: ``not_sent``, ``not_exported``, ``differs`` or ``same``, and the fields that differ.

    Takes one row per product_id on each side, as ``latest_exported`` and
    ``current_products`` give them.
    """
    e, s = exported.alias("e"), sent.alias("s")

    def value(side: str, path: str) -> Column:
        column = F.col(f"{side}.{path}")
        return F.array_sort(F.map_entries(column)) if path == "specifications" else column

    def differs(paths: list[str]) -> Column:
        return ~reduce(and_, (value("e", p).eqNullSafe(value("s", p)) for p in paths))

    differing = F.array_compact(F.array(*(F.when(differs(paths), F.lit(name)) for name, paths in COMPARED.items())))
    one_sided = F.when(F.col("s.product_id").isNull(), F.lit("not_sent")).when(F.col("e.product_id").isNull(), F.lit("not_exported"))
    rows = e.join(s, F.col("e.product_id") == F.col("s.product_id"), "full").select(
        F.coalesce("e.product_id", "s.product_id").alias("product_id"), one_sided.alias("_side"),
        F.when(one_sided.isNull(), differing).alias("differing"), "e.file_name", "e.position", "s.src_partition", "s.src_offset")
    status = F.coalesce("_side", F.when(F.size("differing") > 0, F.lit("differs")).otherwise(F.lit("same")))
    return rows.select("product_id", status.alias("status"), "differing", "file_name", "position", "src_partition", "src_offset")
