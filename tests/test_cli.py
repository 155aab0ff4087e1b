"""The command line lists the jobs and runs one into a Parquet folder."""

from __future__ import annotations

from shelfstream import __main__ as cli


def test_list_and_run(spark, sf0001, scratch, capsys):
    assert cli.main(["list"]) == 0
    listed = capsys.readouterr().out
    assert "category_stats" in listed and "alert_digest" in listed
    assert cli.main(["run", "no_such_job", sf0001]) == 2
    assert cli.main(["run", "category_stats", sf0001, "--out", f"{scratch}/stats"]) == 0
    assert spark.read.parquet(f"{scratch}/stats").count() > 0
