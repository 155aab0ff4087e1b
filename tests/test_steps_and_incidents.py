"""Searches after searches, and alerts joined into incidents, against plain Python."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

from helpers import assert_same_rows
from shelfstream.operators import alerts, requests
from shelfstream.plans import clients, monitoring
from shelfstream.schemas import METRIC_SAMPLE

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def plain_steps(rows, k=5):
    by_user, steps = defaultdict(list), Counter()
    for r in rows:
        if r.status == "ok" and r.type == "search" and r.user_id is not None and r.event_ts is not None and r.norm_query:
            by_user[r.user_id].append((r.event_ts, r.partition, r.offset, r.norm_query))
    for user, own in by_user.items():
        own.sort()
        for a, b in zip(own, own[1:]):
            if a[3] != b[3] and b[0] - a[0] <= dt.timedelta(minutes=30):
                steps[a[3], b[3], user] += 1
    users, total, out = Counter(), Counter(), []
    for (a, b, _), n in steps.items():
        users[a, b] += 1
        total[a, b] += n
    for query in {a for a, _ in users}:
        best = sorted((-users[p], -total[p], p[1]) for p in users if p[0] == query)[:k]
        out += [{"query": query, "rank": i, "next_query": b, "users": -u, "steps": -n} for i, (u, n, b) in enumerate(best, 1)]
    return out


def test_next_searches(spark, sf0001, odd):
    rng = random.Random(1)
    rows = [("ok", rng.choice(["search"] * 9 + ["recommendations"]), rng.choice(["u", "v", "w", None]), T0 + dt.timedelta(minutes=rng.choice([10, 30]) * i),
             0, i, rng.choice(["a", "b", "c", "d", "é", "f", "g", "", None])) for i in range(400)]
    decoded = spark.createDataFrame(rows, "status string, type string, user_id string, event_ts timestamp, partition int, offset long, norm_query string")
    expected = plain_steps(decoded.collect())
    assert_same_rows(requests.next_searches(decoded.repartition(5)).collect(), expected, list(expected[0]))
    for folder in (sf0001, odd):
        expected = plain_steps(clients.request_decode(spark, folder).collect())
        assert_same_rows(clients.next_searches(spark, folder).collect(), expected, ["query", "rank", "next_query", "users", "steps"])


def plain_incidents(eps, clusters):
    by_cluster, out = defaultdict(list), []
    for e in eps:
        by_cluster[clusters.get(e.instance) or e.instance].append(e)
    for cluster, own in by_cluster.items():
        groups = []
        for e in sorted(own, key=lambda e: e.started_at):
            end = e.resolved_at or dt.datetime.max
            if groups and e.started_at <= groups[-1][0]:
                groups[-1][0] = max(groups[-1][0], end)
                groups[-1][1].append(e)
            else:
                groups.append([end, [e]])
        for end, members in groups:
            start = members[0].started_at
            out.append({"cluster": cluster, "started_at": start, "ended_at": None if end == dt.datetime.max else end,
                        "began_with": sorted({(e.alertname, e.instance) for e in members if e.started_at == start}),
                        "alertnames": sorted({e.alertname for e in members}), "instances": sorted({e.instance for e in members}),
                        "episodes": len(members), "critical": any(e.severity == "critical" for e in members)})
    return out


def plain(rows):
    return [r.asDict() | {"began_with": [tuple(b) for b in r.began_with]} for r in rows]


def test_incidents(spark, sf0001, sf001):
    rng = random.Random(2)
    eps = [(rng.choice("AB"), rng.choice(["critical", "warning"]), f"b{rng.randrange(6)}", T0 + dt.timedelta(minutes=(a := rng.randrange(600))),
            None if rng.random() < 0.02 else T0 + dt.timedelta(minutes=a + rng.choice([1, 5, 20]))) for _ in range(80)]
    eps = spark.createDataFrame(eps, "alertname string, severity string, instance string, started_at timestamp, resolved_at timestamp")
    labels = [("b0", {"cluster": "x"}), ("b0", {"cluster": "w"}), ("b0", {}), ("b1", {"cluster": "w"}), ("b2", {}), ("b3", {"cluster": "b4"})]
    samples = spark.createDataFrame([("m", "j", i, x, T0, 1.0) for i, x in labels], METRIC_SAMPLE)
    expected = plain_incidents(eps.collect(), {"b0": "w", "b1": "w", "b3": "b4"})
    columns = list(expected[0])
    assert_same_rows(plain(alerts.incidents(eps, samples).collect()), expected, columns)
    for folder in (sf0001, sf001):
        clusters = {}
        for r in spark.read.parquet(f"{folder}/metric_samples.parquet").selectExpr("instance", "labels['cluster'] c").distinct().collect():
            if r.c is not None:
                clusters[r.instance] = min(r.c, clusters.get(r.instance, r.c))
        expected = plain_incidents(monitoring.alert_episodes(spark, folder).collect(), clusters)
        assert_same_rows(plain(monitoring.broker_incidents(spark, folder).collect()), expected, columns)
