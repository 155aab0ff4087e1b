"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstream.sources.sinks import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node that ``links(a, b)`` connect it with.

    Every node keeps the least node it knows of.  A step takes over what the
    neighbours know, then what that node knows itself, so the way ahead
    doubles each time.  Each step's table is written and no component is
    gathered anywhere.
    """
    both = stored(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    roots = both.groupBy("a").agg(F.min("b").alias("root")).select(F.col("a").alias("node"), F.least("a", "root").alias("root"))
    while True:
        near = both.join(roots, both["b"] == roots["node"]).groupBy(F.col("a").alias("node")).agg(F.min("root").alias("near"))
        known = roots.join(near, "node").select(
            "node", F.least("root", "near").alias("root"), (F.col("near") < F.col("root")).alias("moved"))
        ahead = known.select(F.col("node").alias("root"), F.col("root").alias("next"))
        step = stored(known.join(ahead, "root").select("node", F.col("next").alias("root"), "moved"), "components")
        roots = step.select("node", "root")
        if step.where("moved").isEmpty():
            return roots
