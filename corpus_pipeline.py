"""From raw documents to the shards of a training corpus.

Each stage takes (spark, docs, folder), where ``folder`` holds the stored
tables, and returns the documents that go on.  All but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstream.llm.contamination import decontaminated
from shelfstream.llm.key_filter import with_possible
from shelfstream.llm.mixing import fit_mixture, mixed
from shelfstream.llm.near_duplicates import near_duplicate_groups
from shelfstream.llm.quality_rules import PREFIX, STATISTICS, fit_quality_rules, with_statistics
from shelfstream.llm.queries import by_source
from shelfstream.llm.resharding import reshard
from shelfstream.llm.storage import documents, saved
from shelfstream.sources.tables import read_table

# Token shares of the finished corpus; no document is used less than once.
LANGUAGE_SHARES = {"en": 0.5, "de": 0.18, "es": 0.14, "fr": 0.18}


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules, learnt from all labels, don't reject."""
    score = fit_quality_rules(docs, read_table(spark, folder, "labels"))
    return with_statistics(docs).where(score >= 0.5).drop(*(PREFIX + s for s in STATISTICS))


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates: that with the smallest ``doc_id``.

    Of rows that repeat this ``doc_id`` one stays; rows without one stay only
    where their group has no other.  Null and empty texts are one group.
    Rows that surely stay are passed on without a shuffle.
    """
    rows = saved(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")), "corpus")
    place = F.struct(F.col("doc.doc_id").isNull(), F.col("doc.doc_id"), "row")
    groups = near_duplicate_groups(rows.select(place.alias("doc_id"), "doc.text"))
    copies = saved(groups.where("not kept").select("doc_id.row"), "corpus")
    rows = with_possible(rows, copies, "row")
    unsure = rows.where("possible").join(copies, "row", "left_anti")
    return rows.where("not possible").unionByName(unsure).select("doc.*")


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontaminated(docs, read_table(spark, folder, "benchmark"))


def mixed_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document once, and some again, so that the languages reach their shares."""
    return mixed(docs, fit_mixture(docs, "lang", LANGUAGE_SHARES, min_rate=1.0))


def equal_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents in 24 shards of equal size, written as files."""
    return reshard(docs, by_source(20), 20, 24)


STAGES = [
    ("quality", good_documents),
    ("near duplicates", one_of_each),
    ("decontamination", without_benchmark),
    ("mixing", mixed_languages),
    ("sharding", equal_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages in order; each one's result is written and read back."""
    docs = documents(spark, folder)
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, folder), "corpus")
    return docs
