"""Byte removal against a plain reading of the rule."""

from __future__ import annotations

import random

from tillroll.llm.byte_dedup import remove_repeated_bytes

SCHEMA = "doc_id long, text string, starts string"


def plain(rows: list[tuple], window: int) -> list[tuple]:
    order = lambda doc: 2 ** 63 if doc is None else doc
    texts = [(order(doc), (text or "").encode()) for doc, text in rows]
    first: dict[bytes, tuple] = {}
    for doc, data in texts:
        for i in range(len(data) - window + 1):
            key = data[i:i + window]
            first[key] = min(first.get(key, (doc, i)), (doc, i))
    out = []
    for (given, _), (doc, data) in zip(rows, texts):
        gone = [False] * (len(data) + 1)
        for i in range(len(data) - window + 1):
            if first[data[i:i + window]] < (doc, i):
                gone[i:i + window] = [True] * window
        gone = gone[:len(data)]
        spans = sum(g and (i == 0 or not gone[i - 1]) for i, g in enumerate(gone))
        out.append((given, len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g)))
    return sorted(out, key=str)


def made_rows(seed: int) -> list[tuple]:
    """Invented texts that share passages, with odd rows between them."""
    draw = random.Random(seed)
    passages = ["".join(draw.choice("abc dé\n") for _ in range(draw.randint(20, 300))) for _ in range(8)]
    rows = [(doc, "".join(draw.choice(passages)[draw.randint(0, 9):] for _ in range(draw.randint(0, 4))))
            for doc in range(50)]
    return rows + [(None, rows[3][1]), (None, None), (7, rows[9][1]), (8, rows[8][1]), (70, ""),
                   (71, "x" * 3000), (72, "xy" * 1500), (73, passages[1] * 50)]


def test_equals_plain_reading(spark):
    for seed in (1, 2):
        rows = made_rows(seed)
        docs = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA).repartition(5)
        for window, anchor, size in ((100, 40, 4 << 20), (12, 5, 500)):
            got = remove_repeated_bytes(docs, window=window, seed=anchor, bytes_per_bucket=size)
            got = [(r.id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got.collect()]
            assert sorted(got, key=str) == plain(rows, window)


def test_empty_table(spark):
    assert remove_repeated_bytes(spark.createDataFrame([], SCHEMA)).count() == 0
