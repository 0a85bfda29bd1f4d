"""Packing: exact token ids, whole documents, gapless sequences, few of them."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from tillroll.llm.packing import VOCABULARY, best_fit, pack_documents

SCHEMA = "doc_id long, text string, length int, members string"


def made_rows() -> list[tuple]:
    """Invented texts, among them white space and marks of many kinds."""
    draw = random.Random(4)
    parts = ["word", " ", "  ", "\n", "é", "à b", "x y", " ", "日本 語", "it's", "'s", "12", "! ", "<|endoftext|>",
             "\t", " \n ", "🙂", "\u0085", "q\x1fz", "Ä", " '", "a", "b c d", "　k"]
    rows = [(i, "".join(draw.choice(parts) for _ in range(draw.choice([1, 5, 60, 300, 2500])))) for i in range(150)]
    # Short texts that fit beside the longer ones.
    rows += [(1000 + i, "".join(draw.choice(parts) for _ in range(draw.randint(1, 120)))) for i in range(400)]
    return rows + [(None, None), (None, "ab"), (3, "twice"), (3, "twice"), (900, ""), (901, "long text " * 9000),
                   *((902 + i, text) for i, text in enumerate(["ab<|endoftext|>cd", "a  <|endoftext|> b<|endoftext", "|>x"]))]


def test_pieces_and_sequences(spark):
    rows = made_rows()
    encoder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    want = []
    for doc, text in rows:
        ids = encoder.encode(text or "", add_special_tokens=False).ids + [2]
        start, end = 0, len(ids) % 1024 or min(len(ids), 1024)
        piece = 0
        while start < len(ids):
            want.append((doc, piece, start, end - start, zlib.crc32(np.array(ids[start:end], "<u4").tobytes())))
            start, end, piece = end, end + 1024, piece + 1
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA).repartition(5)
    for limit in (100_000, 40):
        got = pack_documents(docs, bins_per_task=limit).collect()
        assert sorted((tuple(r)[:5] for r in got), key=str) == sorted(want, key=str)
        sequences = defaultdict(list)
        for r in got:
            sequences[r.sequence_id].append((r.offset, r.length))
        for places in sequences.values():
            at = 0
            for offset, length in sorted(places):
                assert offset == at
                at += length
            assert at <= 1024
        if limit > len(rows):
            assert len(sequences) <= sum(w[3] for w in want) // 1024 + 2


def test_best_fit_fills_exactly():
    chosen = best_fit(np.array([6, 4, 7, 3, 5, 5]), 10)
    assert sorted(np.bincount(chosen, weights=[6, 4, 7, 3, 5, 5])) == [10, 10, 10]


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], SCHEMA)).count() == 0
