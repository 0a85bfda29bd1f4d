"""Line removal against a plain reading of the rule."""

from __future__ import annotations

import random

from tillroll.llm.line_dedup import remove_repeated_lines, with_text

SCHEMA = "doc_id long, text string, n_chars long, cleaned string, row string, doc int"


def plain(rows: list[tuple], window: int) -> list[tuple]:
    order = lambda doc: 2 ** 63 if doc is None else doc
    first: dict[tuple, tuple] = {}
    cut = [[(i, x) for i, x in enumerate((text or "").split("\n")) if x] for _, text in rows]
    for (doc, _), lines in zip(rows, cut):
        for i in range(len(lines) - window + 1):
            key = tuple(x for _, x in lines[i:i + window])
            first[key] = min(first.get(key, (order(doc), i)), (order(doc), i))
    out = []
    for (doc, text), lines in zip(rows, cut):
        gone = set()
        for i in range(len(lines) - window + 1):
            if first[tuple(x for _, x in lines[i:i + window])] < (order(doc), i):
                gone |= {place for place, _ in lines[i:i + window]}
        pieces = (text or "").splitlines(keepends=True)
        out.append((doc, len(lines), len(gone), "".join(x for i, x in enumerate(pieces) if i not in gone)))
    return sorted(out, key=str)


def test_equals_plain_reading(spark):
    draw = random.Random(5)
    blocks = [[draw.choice(["same", "é", "", "menu", "one two", "x"]) for _ in range(draw.randint(1, 7))]
              for _ in range(12)]
    rows = [(doc, "\n".join(sum((draw.choice(blocks) for _ in range(draw.randint(0, 4))), []))) for doc in range(60)]
    rows += [(None, rows[3][1]), (None, None), (7, rows[9][1]), (8, rows[8][1]), (70, "\n\n"), (71, "a\nb\nc\n" * 900)]
    docs = spark.createDataFrame([(*r, 5, "x", "y", 3) for r in rows], SCHEMA).repartition(4)
    for window in (3, 2):
        cleaned = remove_repeated_lines(docs, window=window)
        got = cleaned.select("row.doc_id", "cleaned.n_lines", "cleaned.n_removed", "cleaned.text").collect()
        assert sorted(map(tuple, got), key=str) == plain(rows, window)
    again = with_text(cleaned, docs.columns, "text", "cleaned.text", "n_chars")
    assert again.columns == docs.columns
    assert again.where("n_chars <> length(text) or cleaned <> 'x' or doc <> 3").count() == 0


def test_empty_table(spark):
    assert remove_repeated_lines(spark.createDataFrame([], SCHEMA)).count() == 0
