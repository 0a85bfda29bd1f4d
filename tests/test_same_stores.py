"""Stores described in several ways, against comparing every store with every other."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tillroll import catalog
from tillroll.operators.groups import linked_groups
from tillroll.plans.stores import SPELLED, alike_stores
from tillroll.schema import STORE_ATTRS


def near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return len(b) - len(a) < 2 and a[at + (len(a) == len(b)):] == b[at + 1:]


def groups_of(stores: list[dict]) -> dict[int, int]:
    plain = [{c: (r[c] or "").strip().lower() for c in STORE_ATTRS} for r in stores]
    group = {r["store_id"]: r["store_id"] for r in stores}
    for i, a in enumerate(plain):
        for j, b in enumerate(plain[:i]):
            same = sum(bool(a[c] and b[c]) and (a[c] == b[c] or c in SPELLED and near(a[c], b[c])) for c in STORE_ATTRS)
            if same >= 4:
                one, two = group[stores[i]["store_id"]], group[stores[j]["store_id"]]
                group = {k: min(one, two) if v in (one, two) else v for k, v in group.items()}
    return group


def test_links_equal_comparing_all_pairs(spark):
    """Invented stores over few values, many of them misspelled, blank or missing."""
    draw = random.Random(9)

    def value(column):
        word = f"{column[6:9]} {draw.choice('abcdefgh')}{draw.choice('xy')}"
        at = draw.randrange(len(word))
        return draw.choice([word, word, word, f" {word.upper()} ", word[:at] + word[at + 1:], word[:at] + "q" + word[at:],
                            None, "  "])

    stores = [{"store_id": i, **{c: value(c) for c in STORE_ATTRS}} for i in range(1, 260)]
    table = spark.createDataFrame([tuple(r.values()) for r in stores], f"store_id int, {', '.join(c + ' string' for c in STORE_ATTRS)}")
    want = groups_of(stores)
    found = {r["node"]: r["group"] for r in linked_groups(alike_stores(table)).collect()}
    assert {s: found.get(s, s) for s in want} == want
    assert 3 < len(set(want.values())) < len(want)


def test_long_chains_form_one_group(spark):
    links = spark.range(1, 400).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert [tuple(r) for r in linked_groups(links).groupBy("group").count().collect()] == [(1, 400)]


def test_group_revenue_adds_up(spark, odd):
    got = catalog.likely_same_stores(spark, odd)
    stores = catalog.dim_stores(spark, odd).collect()
    assert {r["store_id"]: r["group_id"] for r in got.collect()} == groups_of([r.asDict() for r in stores])
    once = got.select("group_id", "group_revenue").distinct().agg(F.sum("group_revenue")).first()[0]
    assert once == catalog.staging(spark, odd).agg(F.sum("sale_total_price")).first()[0]
