"""Collocations against a plain count of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from tillroll.llm import collocations
from tillroll.llm.collocations import closeness, find_collocations

SCHEMA = "doc_id long, text string, lang string, phrase string, n long"


def plain(rows: list[tuple], longest: int, fewest: int, absorbed: int, best: int) -> set[tuple]:
    counts: dict[str, Counter] = defaultdict(Counter)
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    for _, text, lang in rows:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(lower)):
            words = re.findall("[^ \t]+", piece)
            for size in range(1, longest + 1):
                for i in range(len(words) - size + 1):
                    counts[lang or "und"][tuple(words[i:i + size])] += 1
    out = set()
    for lang, found in counts.items():
        usual = {p: a for p, a in found.items() if len(p) > 1 and a >= fewest}
        kept = []
        for p, a in usual.items():
            around = [b for q, b in usual.items() if len(q) > len(p)
                      and any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1))]
            if any(100 * b >= absorbed * a for b in around):
                continue
            score, cut = min((10 ** 6 * a * a // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p)))
            kept.append((-score, -a, " ".join(p).encode(), found[p[:cut]], found[p[cut:]]))
        total = sum(a for p, a in found.items() if len(p) == 1)
        for rank, (score, a, phrase, l, r) in enumerate(sorted(kept)[:best], 1):
            out.add((lang, rank, phrase.decode(), -a, l, r, total, -score))
    return out


def made_rows() -> list[tuple]:
    draw = random.Random(8)
    words = ["New", "york", "city", "the", "of", "é", "日本", "a", "a", "a", "x\x01", "\x01", "ÀB", "ice", "cream"]
    gaps = [" "] * 12 + ["  ", "\t", ". ", ",", "\n", "\r\n", " ; ", " "]
    text = lambda size: "".join(draw.choice(words) + draw.choice(gaps) for _ in range(size))
    rows = [(i, text(draw.choice([0, 1, 3, 40, 200])), draw.choice(["en", "fr", None, "und"])) for i in range(300)]
    return rows + [(None, None, "en"), (5, "", "xx"), (6, "ice cream van " * 9000, "en"), *[(7, "rare pair", "de")] * 12]


def test_equals_plain_count(spark, monkeypatch):
    rows = made_rows()
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(5)
    for longest, best in ((3, 2000), (4, 7), (2, 50)):
        got = {tuple(r) for r in find_collocations(docs, longest=longest, best=best).collect()}
        assert got == plain(rows, longest, 10, 50, best)
    # With a tiny table of bits nearly every phrase is taken for frequent; the result is the same.
    monkeypatch.setattr(collocations, "TABLE_BITS", 6)
    assert {tuple(r) for r in find_collocations(docs).collect()} == plain(rows, 3, 10, 50, 2000)


def test_products_beyond_64_bits(spark):
    rows = [(3 * 10 ** 14, 4 * 10 ** 14, 9 * 10 ** 14 - 1), (10 ** 10 + 1, 10 ** 10 + 3, 10 ** 12 + 7), (7, 7, 7)]
    got = spark.createDataFrame(rows, "a long, l long, r long").select(closeness("a", "l", "r")).collect()
    assert [r[0] for r in got] == [10 ** 6 * a * a // (l * r) for a, l, r in rows]


def test_empty_table(spark):
    assert find_collocations(spark.createDataFrame([], SCHEMA)).count() == 0
