"""Request decoding, envelopes and request-log analytics."""

from __future__ import annotations

import datetime as dt
import json
import random

from pyspark.sql import functions as F

from helpers import records
from shelfstream.operators import requests


def req(type_, user, query=None, ts="2026-03-02T10:00:00"):
    data = {"action": type_, "user_id": user}
    if query is not None:
        data["query"] = query
    return json.dumps({"type": type_, "data": data, "timestamp": ts}, ensure_ascii=False)


def test_decode_requests(spark):
    # Made-up requests, with deliberately broken payloads.
    rows = records(spark, [
        (0, 0, req("search", "u1", "  Смарт ЧАСЫ ")),
        (0, 1, json.dumps({"type": "Search", "data": {"user_id": 7, "query": 12}, "timestamp": "x"})),
        (0, 2, json.dumps({"type": "ping", "data": None})),
        (0, 3, b"{\"type\": \"se\xff"),
        (0, 4, ""),
        (0, 5, None),
        (0, 6, "[1]"),
    ])
    got = {r.offset: r for r in requests.decode_requests(rows).collect()}
    assert got[0].norm_query == "смарт часы" and got[0].event_ts == dt.datetime(2026, 3, 2, 10)
    assert (got[1].type, got[1].user_id, got[1].query, got[1].event_ts) == ("Search", "7", "12", None)
    assert got[2].status == "ok" and got[2].user_id is None
    assert [got[i].status for i in (3, 4, 5, 6)] == ["malformed", "empty", "null", "malformed"]


def test_envelopes(spark):
    rows = records(spark, [(0, 0, req("search", "u1", "")), (0, 1, req("recommendations", "u2")),
                           (0, 2, req("ping", "u3")), (0, 3, req("search", None, "q"))])
    decoded = requests.decode_requests(rows)
    now = F.lit("2026-03-02 10:00:00.000001").cast("timestamp")
    got = {r.offset: json.loads(r.value) for r in requests.request_envelopes(decoded, now).collect()}
    assert got == {
        0: {"type": "search", "data": {"action": "search", "query": "", "user_id": "u1"},
            "timestamp": "2026-03-02T10:00:00.000001"},
        1: {"type": "recommendations", "data": {"action": "recommendations", "user_id": "u2"},
            "timestamp": "2026-03-02T10:00:00.000001"},
    }


def brute_sessions(events, gap):
    out = []
    for user in sorted({u for u, _, _ in events}):
        mine = sorted((t, typ) for u, t, typ in events if u == user)
        cur = None
        for t, typ in mine:
            if cur is None or (t - cur[1]).total_seconds() > gap:
                if cur:
                    out.append((user, *cur))
                cur = [t, t, 0, 0]
            cur[1] = t
            cur[2] += 1
            cur[3] += typ == "search"
        out.append((user, *cur))
    return sorted(tuple(x) for x in out)


def test_sessions_match_brute_force(spark):
    rng = random.Random(11)
    base = dt.datetime(2026, 3, 2)
    events, rows = [], []
    for i in range(300):
        user = rng.choice(["hot", "hot", "hot", "u1", "u2"])
        t = base + dt.timedelta(seconds=rng.choice([0, 1799, 1800, 1801, 3600]) * rng.randint(0, 40)
                                + rng.randint(0, 5))
        typ = rng.choice(["search", "recommendations"])
        events.append((user, t, typ))
        rows.append((0, i, req(typ, user, "q", t.isoformat())))
    got = requests.client_sessions(requests.decode_requests(records(spark, rows)), 1800)
    got = sorted((r.user_id, r.session_start, r.session_end, r.requests, r.searches) for r in got.collect())
    assert got == brute_sessions(events, 1800)


def test_top_queries_and_shares(spark):
    rows = [(0, i, req("search", f"u{i % 3}", q, "2026-03-02T10:00:00"))
            for i, q in enumerate(["b"] * 3 + ["a"] * 3 + ["c"] * 2 + [" A "] + ["d"] * 91)]
    decoded = requests.decode_requests(records(spark, rows))
    top = [(r.rank, r.query, r.searches) for r in requests.top_search_queries(decoded, 3).orderBy("rank").collect()]
    assert top == [(1, "d", 91), (2, "a", 4), (3, "b", 3)]
    share = {r.query: r.searches_approx for r in requests.top_queries_share(decoded, 0.03).collect()}
    assert share == {"d": 91, "a": 4, "b": 3}
    users = requests.request_users_approx(decoded).first()
    assert users.requests == 100 and users.users_approx == 3.0


def test_days_and_texts_do_not_depend_on_session_time_zone(spark):
    rows = records(spark, [(0, i, req("search", f"u{i}", "q", ts)) for i, ts in enumerate(
        ["2026-03-02T23:30:00", "2026-03-03T00:30:00", "2026-03-02T20:00:00-05:00"])])

    def run():
        decoded = requests.decode_requests(rows)
        days = sorted(r.d for r in requests.request_analytics(decoded)
                      .select(F.unix_seconds("day").alias("d")).collect())
        env = [json.loads(r.value)["timestamp"] for r in requests.request_envelopes(
            decoded, F.lit(1772493000).cast("timestamp")).collect()]
        return days, env
    utc = run()
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        assert run() == utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert utc[0] == [1772409600, 1772496000] and utc[1][0] == "2026-03-02T23:10:00"
