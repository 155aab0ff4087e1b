"""Approximate jobs stay within their stated error bounds on stored tables."""

from __future__ import annotations

import bisect
from collections import Counter, defaultdict

from shelfstream.plans import clients, shop


def test_distinct_users_within_five_percent(spark, sf001):
    exact = defaultdict(set)
    for r in clients.request_decode(spark, sf001).collect():
        if r.status == "ok" and r.event_ts is not None:
            users = exact[(r.event_ts.replace(hour=0, minute=0, second=0, microsecond=0), r.type)]
            if r.user_id is not None:
                users.add(r.user_id)
    got = clients.request_users_approx(spark, sf001).collect()
    assert len(got) == len(exact)
    for r in got:
        e = len(exact[(r.day, r.type)])
        assert (abs(r.users_approx - e) <= 0.05 * e) if e else r.users_approx == 0


def test_quantile_ranks_within_one_percent(spark, sf001):
    amounts = defaultdict(list)
    for r in shop.product_decode(spark, sf001).collect():
        if r.price is not None and r.price.amount is not None:
            amounts[r.category].append(r.price.amount)
    for r in shop.category_price_quantiles(spark, sf001).collect():
        a = sorted(amounts.get(r.category, []))
        assert r.n == len(a)
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            if not a:
                assert v is None
                continue
            lo, hi = bisect.bisect_left(a, v), bisect.bisect_right(a, v)
            assert lo - 0.01 * len(a) <= q * len(a) <= hi + 0.01 * len(a)


def test_heavy_hitters_bounds(spark, sf001):
    counts = Counter(r.norm_query for r in clients.request_decode(spark, sf001).collect()
                     if r.status == "ok" and r.type == "search" and r.norm_query)
    n = sum(counts.values())
    got = {r.query: r.searches_approx for r in clients.top_queries_approx(spark, sf001).collect()}
    assert {q for q, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[q] >= 0.009 * n and abs(c - counts[q]) <= 0.001 * n for q, c in got.items())
