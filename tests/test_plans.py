"""Physical plans: pruned scans, partial aggregation, checked broadcasts and
no Python in the batch paths."""

from __future__ import annotations

from shelfstream.plans import clients, monitoring, shop


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_category_stats_reads_one_column_and_aggregates_partially(spark, sf001):
    text = plan(shop.category_stats(spark, sf001))
    assert "ReadSchema: struct<value:binary>" in text
    assert "partial_count" in text and "partial_avg" in text
    assert "Python" not in text and "ArrowEval" not in text


def test_rule_join_is_broadcast(spark, sf001):
    text = plan(monitoring.metric_threshold(spark, sf001))
    assert "BroadcastHashJoin" in text


def test_metric_select_pushes_filters(spark, sf001):
    text = plan(monitoring.metric_select(spark, sf001))
    assert "PushedFilters: [IsNotNull(metric), IsNotNull(job), EqualTo(metric,up), EqualTo(job,kafka-brokers)]" in text


def test_no_python_in_batch_jobs(spark, sf001):
    for df in (shop.product_decode(spark, sf001), clients.request_analytics(spark, sf001),
               clients.client_sessions(spark, sf001), monitoring.metric_rate(spark, sf001),
               monitoring.alert_episodes(spark, sf001), shop.product_price_changes(spark, sf001)):
        text = plan(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "FlatMapGroupsInPandas" not in text


def test_ban_list_is_broadcast(spark, sf001):
    text = plan(shop.banned_product_filter(spark, sf001))
    assert "BroadcastHashJoin" in text and "LeftAnti" in text


def test_tables_are_spread_only_when_under_partitioned(spark, sf001, scratch):
    from shelfstream.sources.tables import read_table
    small = plan(read_table(spark, sf001, "product_records"))
    assert "RoundRobinPartitioning" in small
    cores = spark.sparkContext.defaultParallelism
    spark.read.parquet(f"{sf001}/product_records.parquet").repartition(cores * 2) \
        .write.parquet(f"{scratch}/product_records.parquet")
    wide = plan(read_table(spark, scratch, "product_records"))
    assert "RoundRobinPartitioning" not in wide


def test_previous_rows_come_from_one_shuffle_of_the_input(spark, sf001):
    for job in (monitoring.scrape_gaps, shop.product_price_changes):
        df = job(spark, sf001)
        df.collect()
        assert "ReusedExchange" in plan(df).split("== Initial Plan ==")[0]
