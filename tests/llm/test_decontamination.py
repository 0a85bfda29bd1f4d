"""Benchmark passages against a plain reading of the rule."""

from __future__ import annotations

import random
import re

from tillroll.llm.decontamination import remove_benchmark_passages

SCHEMA = "doc_id long, text string, items string, row string, cleaned int"
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def cut(text: str | None) -> list[str]:
    return re.findall(WORD, "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def test_equals_plain_reading(spark):
    draw = random.Random(8)
    names = ["aa", "B", "çé", "d1", "e-f", "日本", "g", "H"]
    say = lambda n: [draw.choice(names) for _ in range(n)]
    items = [(i, " ".join(say(draw.choice([2, 5, 9, 10, 11, 40])))) for i in range(25)]
    items += [(30, None), (31, "--"), (None, "aa B"), (3, "other text for an id"), (32, items[4][1])]
    rows = []
    for doc in range(120):
        seq = []
        for _ in range(draw.randint(0, 5)):
            part = cut(draw.choice(items)[1])
            seq += part[draw.randint(0, 3):] if draw.random() < 0.5 else say(draw.randint(1, 12)) + ["zz"]
        rows.append((doc, draw.choice([" ", ", ", "\n"]).join(seq).title()))
    rows += [(None, rows[1][1]), (None, None), (5, rows[7][1]), (5, rows[5][1]), (200, " . ")]
    docs = spark.createDataFrame([(*r, "x", "y", 1) for r in rows], SCHEMA).repartition(4)
    bench = spark.createDataFrame(items, "item_id int, text string")
    for least in (0, 9):
        listed = [(i, t) for i, t in items if len(cut(t)) > least]
        windows: dict[tuple, set] = {}
        for item, text in listed:
            seq = cut(text)
            for at in range(max(1, len(seq) - 9)):
                if seq and item is not None:
                    windows.setdefault(tuple(seq[at:at + 10]), set()).add(str(item))
        want = []
        for doc, text in rows:
            seq, hit, found = cut(text), set(), set()
            for at in range(len(seq)):
                for size in range(1, 11):
                    key = tuple(seq[at:at + size])
                    if len(key) == size and key in windows:
                        hit |= set(range(at, at + size))
                        found |= windows[key]
            want.append((doc, len(seq), len(hit), ",".join(sorted(found)), [w for i, w in enumerate(seq) if i not in hit]))
        for size in (1 << 20, 400):
            got = remove_benchmark_passages(docs, bench.where(f"item_id in ({','.join(str(i) for i, _ in listed if i is not None)})"),
                                            bytes_per_automaton=size)
            got = [(r.row.doc_id, r.cleaned.n_words, r.cleaned.n_hit, ",".join(r["items"]), cut(r.cleaned.text)) for r in got.collect()]
            assert sorted(got, key=str) == sorted(want, key=str)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    bench = spark.createDataFrame([], "item_id int, text string")
    assert remove_benchmark_passages(docs, bench).count() == 0
    one = spark.createDataFrame([(1, "a b", "", "", 1)], SCHEMA)
    assert remove_benchmark_passages(one, bench).first().cleaned.text == "a b"
