"""Jobs without reference SQL, checked against brute-force Python over the
stored tables."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import regex

from shelfstream.plans import clients, shop, streams

TOKEN = regex.compile(r"[\p{L}\p{Nd}]+")


def tokens(text):
    return [t.lower() for t in TOKEN.findall(text or "")]


def test_ranked_search_brute_force(spark, sf001):
    docs = [(r.src_partition, r.src_offset, r.product_id, tokens(r.name))
            for r in shop.product_documents(spark, sf001).collect()]
    docs = [d for d in docs if d[3]]
    queries = sorted({r.norm_query for r in clients._searches(spark, sf001).collect()
                      if r.norm_query is not None and tokens(r.norm_query)})
    n = len(docs)
    avgdl = sum(len(d[3]) for d in docs) / n
    df = Counter(t for d in docs for t in set(d[3]))
    postings = defaultdict(list)
    for i, d in enumerate(docs):
        for t, c in Counter(d[3]).items():
            postings[t].append((i, c))
    expected = {}
    for q in queries:
        scores = defaultdict(float)
        for t in set(tokens(q)):
            idf = math.log(1 + (n - df[t] + 0.5) / (df[t] + 0.5)) if t in df else 0.0
            for i, tf in postings.get(t, []):
                scores[i] += idf * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * len(docs[i][3]) / avgdl))
        best = sorted(((-round(s, 6), docs[i][0], docs[i][1]), i, s) for i, s in scores.items() if s > 0)[:10]
        for rank, (_, i, s) in enumerate(best, start=1):
            expected[(q, rank)] = (docs[i][0], docs[i][1], docs[i][2], s)
    got = {(r.query, r.rank): (r.src_partition, r.src_offset, r.product_id, r.score)
           for r in clients.product_ranked_search(spark, sf001).collect()}
    assert got.keys() == expected.keys()
    for k, e in expected.items():
        assert got[k][:3] == e[:3] and abs(got[k][3] - e[3]) < 1e-9, k


def test_user_recommendations_brute_force(spark, sf001):
    banned = {r.product_id for r in spark.read.parquet(f"{sf001}/banned_products.parquet").collect()}
    current = streams.product_current_upsert(spark, sf001).collect()
    products = [(r.product_id, set(tokens(r.name)), r.category, r.stock.available) for r in current
                if r.product_id not in banned and r.stock is not None
                and r.stock.available is not None and r.stock.available > 0]
    requests = [r for r in clients.request_decode(spark, sf001).collect() if r.status == "ok"]
    users = {r.user_id for r in requests if r.type == "recommendations" and r.user_id is not None}
    categories = {}
    score = defaultdict(Counter)
    for r in requests:
        if r.type == "search" and r.user_id is not None:
            if r.norm_query not in categories:
                q = set(tokens(r.norm_query))
                categories[r.norm_query] = {c for _, name, c, _ in products if c is not None and q & name}
            for c in categories[r.norm_query]:
                score[r.user_id][c] += 1
    by_stock = sorted(products, key=lambda p: (-p[3], p[0]))
    expected = {}
    for u in users:
        ranked = sorted((-score[u][c], -a, pid, c) for pid, _, c, a in products if c is not None and score[u][c] > 0)
        picks = [(pid, c, -s) for s, _, pid, c in ranked[:5]]
        listed = {p[0] for p in picks}
        for pid, _, c, _ in by_stock:
            if len(picks) == 5:
                break
            if pid not in listed:
                picks.append((pid, c, 0))
                listed.add(pid)
        for rank, p in enumerate(picks, start=1):
            expected[(u, rank)] = p
    got = {(r.user_id, r.rank): (r.product_id, r.category, r.score)
           for r in clients.user_recommendations(spark, sf001).collect()}
    assert got == expected


def test_category_price_trend_brute_force(spark, sf001):
    import datetime as dt
    rows = [r for r in shop.product_decode(spark, sf001).collect() if r.status in ("ok", "bad_field")
            and r.product_id is not None]
    stamps = {(r.partition, r.offset): r.timestamp
              for r in spark.read.parquet(f"{sf001}/product_records.parquet").collect()}
    msgs = [((r.partition, r.offset), stamps[(r.partition, r.offset)].date(), r) for r in rows]
    first, last = min(m[1] for m in msgs), max(m[1] for m in msgs)
    expected = {}
    day = first
    while day <= last:
        state = {}
        for pos, d, r in msgs:
            if d <= day and (r.product_id not in state or pos > state[r.product_id][0]):
                state[r.product_id] = (pos, r)
        groups = defaultdict(list)
        for _, r in state.values():
            groups[r.category].append(r)
        for cat, rs in groups.items():
            amounts = [r.price.amount for r in rs if r.price is not None and r.price.amount is not None]
            avail = [r.stock.available for r in rs if r.stock is not None and r.stock.available is not None]
            expected[(cat, day)] = (len(rs), sum(amounts) / len(amounts) if amounts else None,
                                    sum(avail) if avail else None)
        day += dt.timedelta(days=1)
    got = {(r.category, r.day): (r.products, r.avg_price, r.total_available)
           for r in shop.category_price_trend(spark, sf001).collect()}
    assert got.keys() == expected.keys()
    for k, (n, avg, total) in expected.items():
        g = got[k]
        assert g[0] == n and g[2] == total, k
        assert (g[1] is None and avg is None) or abs(g[1] - avg) <= 1e-6 * max(1.0, abs(avg)), k
