"""Fingerprints: equal for equal texts, lower for edits and moves; neighbours by id."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from tillroll.llm.order_minhash import edit_report, likeness, with_fingerprint

SCHEMA = "doc_id long, text string, signature string, home int"


def test_edits_and_moves_lower_the_likeness(spark):
    draw = random.Random(2)
    base = [f"w{draw.randint(0, 500)}" for _ in range(600)]
    few = list(base)
    for i in range(0, 600, 60):
        few[i] = "new"
    halves = base[300:] + base[:300]
    other = [f"v{i}" for i in range(600)]
    rows = [(" ".join(base), " ".join(x)) for x in (base, few, halves, other)] + [("", ""), ("a", "a"), ("a a a", "a a")]
    df = with_fingerprint(with_fingerprint(spark.createDataFrame(rows, "a string, b string"), "a", "x"), "b", "y")
    assert df.where(F.size("x") != 64).count() == 0
    same, edited, moved, unlike, empty, one, repeats = (r[0] for r in df.select(likeness("x", "y")).collect())
    assert same == empty == one == 1
    assert 1 > edited > 0.3 and 0.8 > moved > 0.2 and unlike < 0.1 and repeats < 1


def test_next_document_and_edited_text(spark, tmp_path):
    draw = random.Random(3)
    rows = [(doc * 7, "é" * draw.randint(0, 5) + " ".join(draw.choice("abcdef") for _ in range(draw.randint(0, 40))))
            for doc in range(40)] + [(1000, None), (1001, "word " * 30000)]
    draw.shuffle(rows)
    folder = str(tmp_path / "made")
    spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    ordered = sorted(rows, reverse=True)
    want = {}
    for (doc, text), (_, after) in zip(ordered, ordered[1:] + ordered[:1]):
        text, after = text or "", after or ""
        half = len(text) // 2
        want[doc] = (len(text), hashlib.sha256((text[:len(text) - half] + after[:half]).encode()).hexdigest())
    got = edit_report(spark, folder).collect()
    assert {r.doc_id: (r.n_chars, r.edited_sha256) for r in got} == want and len(got) == len(rows)
    assert all(0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1 for r in got)


def test_ranges_meet_at_their_edges(spark):
    from tillroll.llm.order_minhash import dealt_by_range, with_next

    rows = spark.range(1000).selectExpr("id * id as doc", "id as twin", "cast(id as string) as text")
    got = with_next(dealt_by_range(rows, 13), ["text"]).collect()
    assert {int(r.text): int(r.next_text) for r in got} == {i: (i - 1) % 1000 for i in range(1000)}
    assert with_next(dealt_by_range(rows.where("false"), 13), ["text"]).count() == 0
