"""Companions and runs against plain counting, with one very large basket and one long sequence."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import groupby, permutations

from tillroll.operators.companions import USUAL_BASKET, top_companions
from tillroll.operators.runs import equal_runs


def test_companions_with_a_customer_who_bought_everything(spark):
    draw = random.Random(2)
    everything = range(1, USUAL_BASKET + 120)
    rows = [("all", p) for p in everything] + [("most", p) for p in everything if p % 7]
    rows += [(str(draw.randint(0, 150)), draw.choice(everything)) for _ in range(900)]
    rows += [(None, 3), ("x", None), ("alone", 9999), *rows[:50]]
    baskets = defaultdict(set)
    for basket, item in rows:
        if basket and item:
            baskets[basket].add(item)
    together = Counter(pair for items in baskets.values() for pair in permutations(items, 2))
    held = Counter(item for items in baskets.values() for item in items)
    best = defaultdict(list)
    for (a, b), n in together.items():
        best[a].append((-n, b))
    want = {(a, i + 1, b, -n, held[a]) for a, found in best.items() for i, (n, b) in enumerate(sorted(found)[:5])}
    table = spark.createDataFrame(rows, "customer string, product int")
    assert {tuple(r) for r in top_companions(table, "customer", "product", 5).collect()} == want


def test_companions_of_an_empty_table(spark):
    assert top_companions(spark.createDataFrame([], "b int, i int"), "b", "i", 3).count() == 0


def test_runs_across_partitions(spark):
    draw = random.Random(3)
    # One sequence holds most rows; some of its runs are longer than a partition.
    rows = [(1, at, 5 if 300 < at < 1500 else draw.randint(1, 2)) for at in range(2000)]
    rows += [(s, draw.randint(0, 20), draw.randint(1, 3)) for s in range(2, 40) for _ in range(9)] + rows[700:720]
    want = []
    for seq, points in groupby(sorted(rows), lambda r: r[0]):
        runs = [list(run) for _, run in groupby(points, lambda r: r[2])]
        for i, run in enumerate(runs):
            want.append((seq, run[0][2], run[0][1], runs[i + 1][0][1] if i + 1 < len(runs) else None,
                         runs[i - 1][0][2] if i else None, len(run)))
    table = spark.createDataFrame(rows, "product int, at int, price int").repartition(3)
    for parts in (1, 7, 40):
        got = equal_runs(table, "product", "at", "price", parts)
        assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)
