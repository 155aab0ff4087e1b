"""Moving a sharded table to new shards while moving as few bytes as possible.

Rows are dealt into small blocks within their old shard.  A minimum-cost flow
from old shard sizes to new capacities says how many bytes go where, blocks
are picked to fill these flows, and the shards' files are written.
"""

from __future__ import annotations

import heapq
from collections import defaultdict

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfstream.session import run_folder

BLOCKS = 512  # per old shard
FILE_BYTES = 128 << 20


def reshard(docs: DataFrame, old_shard: Column, old_shards: int, shards: int) -> DataFrame:
    """``docs`` rewritten to shards 0 to ``shards`` - 1 of nearly equal bytes.

    ``old_shard`` gives each row's present shard, 0 to ``old_shards`` - 1; a
    row stays in the shard of that number unless bytes have to move.  Adds
    ``size`` (UTF-8 bytes of the text plus 8; null counts as empty), ``shard``
    and ``slot``, the row's place in its shard, gapless from 0; columns of
    these names are replaced.  Each shard is a folder ``shard=N`` of files in
    the shared folder, and the result is read from them.  Rows stay whole, so
    sizes can differ by as much as a row.  Equal texts aren't kept together.
    """
    # The documents' own columns stay together, so that their names can't clash with others.
    own = F.struct(*(docs[f"`{c}`"] for c in docs.columns if c.lower() not in ("size", "shard", "slot")))
    rows = docs.select(
        own.alias("doc"), (F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 8).alias("size"), old_shard.cast("int").alias("old"),
        F.pmod(F.xxhash64("doc_id", F.octet_length("text"), F.substring("text", 1, 100)), F.lit(BLOCKS)).cast("int").alias("block"))
    sizes = rows.groupBy("old", "block").agg(F.sum("size"), F.count(F.lit(1))).collect()  # old_shards * BLOCKS at most
    placed = place_blocks({(r[0], r[1]): r[2] for r in sizes}, old_shards, shards)
    spark = docs.sparkSession

    files: dict[int, list[list[int]]] = defaultdict(list)  # per shard: bytes and rows of each file
    where = []
    for old, block, size, count in sorted(map(tuple, sizes)):
        own = files[placed[old, block]]
        if not own or own[-1][0] + size > FILE_BYTES:
            own.append([0, 0])
        own[-1][0] += size
        own[-1][1] += count
        where.append((old, block, placed[old, block], len(own) - 1))
    first = {(s, k): sum(f[1] for f in own[:k]) for s, own in files.items() for k in range(len(own))}
    plan = spark.createDataFrame([(*w, first[w[2:]]) for w in where],
                                 "old int, block int, shard int, file int, first long")
    order = Window.partitionBy("shard", "file").orderBy("doc.doc_id", "size")
    moved = rows.join(F.broadcast(plan), ["old", "block"]).select(
        "doc.*", "size", "shard", (F.col("first") + F.row_number().over(order) - 1).alias("slot"))
    path = run_folder(spark, "shards")
    moved.write.partitionBy("shard").parquet(path)
    return spark.read.schema(moved.schema).parquet(path)


def place_blocks(sizes: dict[tuple[int, int], int], old_shards: int, shards: int) -> dict[tuple[int, int], int]:
    """The new shard of every block (old shard, number), given the blocks' bytes."""
    total = sum(sizes.values())
    supply = [sum(n for (old, _), n in sizes.items() if old == i) for i in range(old_shards)]
    capacity = [total * (j + 1) // shards - total * j // shards for j in range(shards)]
    left = least_moves(supply, capacity)
    placed, load = {}, [0] * shards
    for (old, block), size in sorted(sizes.items(), key=lambda x: (-x[1], x[0])):
        to = max(range(shards), key=lambda j: (left[old][j], capacity[j] - load[j]))
        left[old][to] -= size
        load[to] += size
        placed[old, block] = to
    return _levelled(sizes, placed, load)


def _levelled(sizes: dict, placed: dict, load: list[int]) -> dict:
    """Even out what whole blocks left over: move or swap a block between the fullest and the emptiest shard."""
    held = defaultdict(set)
    for block, shard in placed.items():
        held[shard].add(block)
    for _ in range(200 * len(load)):
        full, low = max(range(len(load)), key=load.__getitem__), min(range(len(load)), key=load.__getitem__)
        gap = load[full] - load[low]
        ours = sorted((sizes[b], b) for b in held[full])
        theirs = [(0, None), *sorted((sizes[b], b) for b in held[low])]
        best, k = (gap, None, None), 0
        for size, block in ours:  # both lists ascend: one pass finds the swap that comes closest to half the gap
            while k + 1 < len(theirs) and size - theirs[k + 1][0] >= gap / 2:
                k += 1
            for other, back in theirs[k:k + 2]:
                best = min(best, (abs(gap - 2 * (size - other)), block, back), key=lambda x: x[0])
        rest, block, back = best
        if block is None or rest >= gap:
            break
        for b, a, z in ((block, full, low), (back, low, full)):
            if b is not None:
                held[a].remove(b)
                held[z].add(b)
                load[a] -= sizes[b]
                load[z] += sizes[b]
                placed[b] = z
    return placed


def least_moves(supply: list[int], capacity: list[int]) -> list[list[int]]:
    """Bytes from each old to each new shard that fill all capacities at the least cost.

    A byte costs 1 if it changes its shard and 0 if it stays.  Each round
    sends as much as possible along the cheapest path (successive shortest
    paths; potentials keep all costs at 0 or more).
    """
    m, n = len(supply), len(capacity)
    flow = [[0] * n for _ in range(m)]
    supply, room = list(supply), list(capacity)
    rise = [0] * (m + n)
    while any(supply):
        cost, via = [float("inf")] * (m + n), [-1] * (m + n)
        queue = [(0, i) for i in range(m) if supply[i]]
        for _, i in queue:
            cost[i] = 0
        while queue:
            d, v = heapq.heappop(queue)
            if d > cost[v]:
                continue
            if v < m:
                steps = [(m + j, int(v != j)) for j in range(n)]
            else:
                steps = [(i, -int(i != v - m)) for i in range(m) if flow[i][v - m]]
            for w, price in steps:
                if d + price + rise[v] - rise[w] < cost[w]:
                    cost[w], via[w] = d + price + rise[v] - rise[w], v
                    heapq.heappush(queue, (cost[w], w))
        end = min((j for j in range(n) if room[j]), key=lambda j: cost[m + j] + rise[m + j])
        path = [m + end]
        while via[path[-1]] >= 0:
            path.append(via[path[-1]])
        path.reverse()
        amount = min([supply[path[0]], room[end], *(flow[b][a - m] for a, b in zip(path, path[1:]) if a >= m)])
        for a, b in zip(path, path[1:]):
            if a < m:
                flow[a][b - m] += amount
            else:
                flow[b][a - m] -= amount
        supply[path[0]] -= amount
        room[end] -= amount
        top = max(c for c in cost if c < float("inf"))
        rise = [r + min(c, top) for r, c in zip(rise, cost)]
    return flow
