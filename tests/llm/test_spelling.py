"""Spelling variants against comparing every word with every other."""

from __future__ import annotations

import random
from collections import Counter

from tillroll.llm import spelling
from tillroll.llm.spelling import letter_runs, spelling_variants


def near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    if len(a) == len(b):
        return a != b and a[start + 1:] == b[start + 1:]
    return len(a) + 1 == len(b) and a[start:] == b[start + 1:]


def plain(words: list[str], shortest: int, fewest: int, times: int) -> set[tuple]:
    n = {w: c for w, c in Counter(w for w in words if w).items() if len(w) >= shortest and c >= fewest}
    form, count = {}, {}
    for w in n:
        around = [v for v in n if near(w, v)]
        count[w] = len(around)
        best = min(around, key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= times * n[w] else None
    out = set()
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        out.add((w, form[w], root, n[w], count[w], n.get(form[w])))
    return out


def test_equals_comparing_all_pairs(spark, monkeypatch):
    """Invented words over few letters, with some spelled in many ways."""
    draw = random.Random(4)
    words = ["".join(draw.choice("abé") for _ in range(draw.randint(1, 8))) for _ in range(6000)]
    for word in ("necessary", "strasse", "x" * 400, "ÀÿÀÿÀÿ"):
        words += [word] * 40
        for _ in range(60):
            at = draw.randrange(len(word))
            words += [word[:at] + draw.choice(["", "q", "qs", word[at] * 2]) + word[at + 1:]] * draw.choice([1, 3, 5, 12])
    table = spark.createDataFrame([(w, 1) for w in [*words, None, ""]], "word string, n int").repartition(4)
    assert {tuple(r) for r in spelling_variants(table).collect()} == plain(words, 5, 3, 2)
    # Lists longer than this are split over tasks.
    monkeypatch.setattr(spelling, "LISTED_AT_ONCE", 20)
    assert {tuple(r) for r in spelling_variants(table, shortest=2, fewest=2, times=3).collect()} == plain(words, 2, 2, 3)


def test_letter_runs(spark):
    rows = [(1, "It's ÉTÉ, Straße_x2y", "a"), (None, "b", "c"), (3, None, "d"), (4, "×÷ 12", "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, word string")
    got = [tuple(r) for r in letter_runs(docs).collect()]
    assert got == [(1, "it"), (1, "s"), (1, "ÉtÉ"), (1, "straße"), (1, "x"), (1, "y"), (None, "b"), (4, "×÷")]


def test_empty_table(spark):
    assert spelling_variants(spark.createDataFrame([], "word string")).count() == 0
