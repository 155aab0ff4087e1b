"""Documents with further columns keep them, whatever their names; all rows are made up."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from shelfstream.llm.mixing import fit_mixture, mixed
from shelfstream.llm.resharding import reshard

NAMES = ["_file", "_first", "_old", "_block", "file", "first", "old", "block", "doc", "uses", "_uses", "_use", "col", "a.b"]


@pytest.fixture()
def docs(spark):
    rows = [(i, "one two three " * (i % 7) if i % 5 else None, "en" if i % 2 else "de", *[f"{n}{i}" for n in NAMES]) for i in range(60)]
    return spark.createDataFrame(rows, ["doc_id", "text", "lang", *NAMES])


def test_mixed_keeps_all_columns(docs):
    out = mixed(docs, fit_mixture(docs, "lang", {"en": 0.5, "de": 0.5}, min_rate=1.0))
    assert out.columns == docs.columns and set(out.collect()) == set(docs.collect())


def test_reshard_keeps_all_columns(docs):
    out = reshard(docs.withColumn("slot", F.lit("replaced")), F.col("doc_id") % 3, 3, 4)
    assert Counter(out.select(*(f"`{c}`" for c in docs.columns)).collect()) == Counter(docs.collect())
    sizes, slots = Counter(), {}
    for r in out.collect():
        assert r["size"] == len(r.text or "") + 8
        sizes[r.shard] += r["size"]
        slots.setdefault(r.shard, []).append(r.slot)
    assert max(sizes.values()) - min(sizes.values()) <= 14 * 6 + 8
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
