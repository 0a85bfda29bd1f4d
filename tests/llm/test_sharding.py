"""Shards: nearly equal bytes, whole groups, gapless places."""

from __future__ import annotations

import random
from collections import defaultdict

from tillroll.llm.sharding import assign_shards

SCHEMA = "doc_id long, text string, size int, shard string"


def test_balance_groups_and_slots(spark):
    draw = random.Random(1)
    texts = ["x " * draw.randint(0, 200) + str(i) for i in range(3000)]
    rows = [(i, draw.choice(texts)) for i in range(6000)] + [(10_000 + i, "hot text") for i in range(3000)]
    rows += [(None, None), (None, None), (20_005, "twice"), (20_005, "twice"), (20_006, "")]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA).repartition(6)
    got = assign_shards(docs, 8, rows_per_part=100).collect()
    assert len(got) == len(rows)
    size, count, slots = defaultdict(int), defaultdict(int), defaultdict(list)
    for r in got:
        size[r.shard] += r.size
        count[r.shard] += 1
        slots[r.shard].append(r.slot)
    assert set(size) == set(range(8))
    assert max(size.values()) < 1.03 * min(size.values()) and max(count.values()) < 1.25 * min(count.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    text_of, homes = dict(rows), defaultdict(set)
    for r in got:
        homes[text_of[r.id]].add(r.shard)
    assert all(len(h) == 1 for text, h in homes.items() if text != "hot text")


def test_a_group_that_fits_in_a_shard_stays_whole(spark):
    rows = [(i, f"text number {i}") for i in range(4000)]
    rows += [(5000 + i, f"copy number {i % 3}") for i in range(3 * 600)]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA)
    got = assign_shards(docs, 6).collect()
    homes, size = defaultdict(set), defaultdict(int)
    for r in got:
        homes[r.id % 3 if r.id >= 5000 else None].add(r.shard)
        size[r.shard] += r.size
    assert all(len(homes[(5000 + i) % 3]) == 1 for i in range(3))
    assert max(size.values()) < 1.05 * min(size.values())


def test_empty_table(spark):
    assert assign_shards(spark.createDataFrame([], SCHEMA), 4).count() == 0
