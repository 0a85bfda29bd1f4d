"""SimHash groups against a plain reading, and components of long chains."""

from __future__ import annotations

import random
import re

import xxhash

from tillroll.llm.components import smallest_reachable
from tillroll.llm.near_duplicates import keep_first_of_groups, near_duplicate_groups

SCHEMA = "doc_id long, text string, bits string, `a.b` int"


def plain_print(text: str | None) -> int:
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    runs = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def made_rows() -> list[tuple]:
    """Invented texts with close and exact copies and odd rows."""
    draw = random.Random(3)
    rows, doc = [], 0
    for _ in range(25):
        words = [draw.choice(["Aa", "b", "ça", "dd", "EE", "f", "gg", "h"]) + str(draw.randint(0, 9))
                 for _ in range(draw.choice([1, 2, 3, 40, 700]))]
        for _ in range(draw.randint(1, 5)):
            copy = list(words)
            if draw.random() < 0.6:
                copy[draw.randrange(len(copy))] = "new"
            rows.append((doc, "  ".join(copy)))
            doc += 1
    draw.shuffle(rows)
    return rows + [(None, rows[3][1]), (None, None), (900, ""), (901, "\n"), (7, rows[9][1]), (rows[0])]


def test_equals_plain_reading(spark):
    rows = made_rows()
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(4)
    prints = [plain_print(text) for _, text in rows]
    low = {p: min((2 ** 63 if d is None else d) for (d, _), q in zip(rows, prints) if p == q) for p in prints}
    changed = True
    while changed:
        new = {p: min(low[q] for q in low if (p ^ q).bit_count() <= 2) for p in low}
        changed, low = new != low, new
    want = sorted(((d, p, low[p]) for (d, _), p in zip(rows, prints)), key=str)
    got = near_duplicate_groups(docs).collect()
    assert sorted(((r.id, r.bits % 2 ** 64, r.component_id) for r in got), key=str) == want
    kept = keep_first_of_groups(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(low.values()))


def test_groups_without_an_id_of_their_own(spark):
    """The texts are made up for the test."""
    rows = [(None, "red apples fall early"), (None, "the night train was late"), (None, "the night train was late"),
            (5, "a quiet harbour town"), (5, "seven long green ladders")]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(3)
    kept = [(r.doc_id, r.text) for r in keep_first_of_groups(docs).collect()]
    assert sorted(kept, key=str) == sorted(set(rows), key=str)


def test_empty_table(spark):
    assert near_duplicate_groups(spark.createDataFrame([], SCHEMA)).count() == 0


def test_long_chain_and_hub(spark):
    chain = [(i, i + 1) for i in range(100, 400)]
    hub = [(5000, 5000 + i) for i in range(1, 300)] + [(7, 7)]
    edges = spark.createDataFrame(chain + hub, "a long, b long").repartition(6)
    got = {r.node: r.root for r in smallest_reachable(edges).collect()}
    assert got == {**{i: 100 for i in range(100, 401)}, **{5000 + i: 5000 for i in range(300)}}
