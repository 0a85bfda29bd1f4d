"""Passage removal against a plain reading of the rule."""

from __future__ import annotations

import random
import re
from collections import Counter

import pyarrow as pa

from tillroll.llm.repeats import CONTENTS_SENT, Windows, stretch_scan
from tillroll.llm.substring_dedup import remove_repeated_passages

SCHEMA = "doc_id long, text string, bucket string, doc string"


def plain(rows: list[tuple], window: int) -> list[tuple]:
    big = 2 ** 63
    words = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text in rows]
    first: dict[tuple, int] = {}
    for (doc, _), seq in zip(rows, words):
        for i in range(len(seq) - window + 1):
            key = tuple(seq[i:i + window])
            first[key] = min(first.get(key, big), big if doc is None else doc)
    out = []
    for (doc, _), seq in zip(rows, words):
        gone = [False] * len(seq)
        for i in range(len(seq) - window + 1):
            if first[tuple(seq[i:i + window])] < (big if doc is None else doc):
                gone[i:i + window] = [True] * window
        out.append((doc, len(seq), sum(gone), " ".join(w for w, g in zip(seq, gone) if not g)))
    return sorted(out, key=str)


def made_rows(seed: int) -> list[tuple]:
    """Invented texts that share passages, with odd rows between them."""
    draw = random.Random(seed)
    vocabulary = ["a", "bé", "c c", "dd", "e.", "日本"]
    passages = [[draw.choice(vocabulary) for _ in range(draw.randint(3, 60))] for _ in range(8)]
    rows = []
    for doc in range(60):
        seq = []
        for _ in range(draw.randint(0, 5)):
            seq += draw.choice(passages) if draw.random() < 0.6 else [draw.choice(vocabulary) for _ in range(9)]
        rows.append((doc, draw.choice([" ", "\n", " \t "]).join(seq)))
    long_text = " ".join(passages[0] * 400)
    return rows + [(None, rows[3][1]), (None, None), (7, rows[9][1]), (8, rows[8][1]), (70, ""), (71, "  "),
                   (72, long_text), (73, long_text)]


def test_equals_plain_reading(spark):
    for seed in (1, 2):
        rows = made_rows(seed)
        docs = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA).repartition(5)
        for window, seed_words, size in ((13, 5, 4 << 20), (4, 2, 300)):
            got = remove_repeated_passages(docs, window=window, seed=seed_words, bytes_per_bucket=size)
            got = [(r.id, r.n_words, r.n_removed, r.kept_text) for r in got.collect()]
            assert sorted(got, key=str) == plain(rows, window)


def shared_passage(docs: int) -> list[tuple]:
    """Invented texts that hold one passage, each between other words; every tenth is a copy of the one before."""
    draw = random.Random(3)
    passage = " ".join(f"p{i}" for i in range(40))
    texts = []
    for doc in range(docs):
        before, after = (" ".join(f"w{draw.randrange(10 ** 6)}" for _ in range(draw.randint(1, 12))) for _ in range(2))
        texts.append(texts[-1] if doc % 10 == 9 else f"{before} {passage} {after}")
    return list(enumerate(texts))


def test_passage_of_all_documents(spark):
    rows = shared_passage(600)
    docs = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA).repartition(3)
    got = [(r.id, r.n_words, r.n_removed, r.kept_text) for r in remove_repeated_passages(docs).collect()]
    assert sorted(got, key=str) == plain(rows, 13)


def test_few_rows_of_a_shared_passage_meet_in_one_task():
    ids, texts = zip(*shared_passage(3000))
    batch = pa.RecordBatch.from_arrays([pa.array(ids), pa.array([0] * len(ids)), pa.array(texts)],
                                       names=["doc", "twin", "text"])
    met = Counter()
    for part in stretch_scan(Windows("word", 13, 5, within=False), 64)(iter([batch])):
        for row in part.to_pylist():
            if not row["settled"]:
                met.update(row["anchors"])
    assert 1 < max(met.values()) <= CONTENTS_SENT


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0
