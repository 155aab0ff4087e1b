"""Stages of the corpus pipeline on small tables of made-up texts."""

from corpus_pipeline import one_of_each

TEXT = " ".join(f"word{i}" for i in range(80))


def test_one_row_of_each_group_stays(spark):
    rows = [(3, TEXT, "x"), (2, TEXT, "y"), (2, TEXT, "z"), (None, TEXT, "n"), (2, "another text", "a"), (None, "a third", "b"),
            (None, "a third", "c"), (None, "a fourth", "d"), (7, None, "e"), (5, "", "f")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string").repartition(3)
    kept = one_of_each(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(((r.text or "")[:9], r.doc_id) for r in kept.collect()) == [
        ("", 5), ("a fourth", None), ("a third", None), ("another t", 2), ("word0 wor", 2)]
    assert one_of_each(spark, docs.limit(0), "").isEmpty()
