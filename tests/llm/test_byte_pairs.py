"""Byte-pair encoding equals the tokenizers library, and decoding gives the text back."""

from __future__ import annotations

import os
import random
from hashlib import sha256

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillroll.llm import byte_pairs
from tillroll.llm.byte_pairs import VOCABULARY, BytePairs, decoded, encode_documents

SCHEMA = "doc_id long, text string, id int, token_ids string"
PATH = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def made_texts() -> list[str]:
    """Invented texts: marks, many scripts, all kinds of white space, long runs, a special token."""
    draw = random.Random(6)
    parts = ["a" * n for n in range(1, 9)] + list("abcdeinrst' \n\t  é日本🙂\u0085\x1f\xa0　ñ12½²Ⅷ一_-!.𝒳𝟙")
    parts += ["<|endoftext|>", "'s", "'LL", "  ", "the", "ing", "́", "​", "\x00"]
    texts = ["".join(draw.choice(parts) for _ in range(draw.randint(0, 30))) for _ in range(4000)]
    texts += ["".join(draw.choice("ab" if n % 2 else "aeinrst") for _ in range(n % 60)) for n in range(4000)]
    return texts + ["x" * 100_000, "many words in a row " * 20_000, "", " ", "<|endoftext|>"]


def test_equals_the_library():
    pairs, library = BytePairs(PATH), Tokenizer.from_file(PATH)
    for text in made_texts():
        want = library.encode(text, add_special_tokens=False).ids
        ids = pairs.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == want, text[:50]
        assert pairs.decode(ids) == library.decode(want, skip_special_tokens=False) == text


def test_long_texts_are_cut_only_between_pieces(monkeypatch):
    pairs, text = BytePairs(PATH), "some words, 12 of  them. Don't cut 'em here\n or there " * 40
    want = pairs.encode(text)
    monkeypatch.setattr(byte_pairs, "PART_CHARS", 7)
    assert pairs.encode(text) == want


def test_broken_characters_are_replaced():
    pairs, library = BytePairs(PATH), Tokenizer.from_file(PATH)
    ids = np.frombuffer(pairs.encode("é🙂"), "<u4")
    for part in (ids[:-1], ids[1:], ids[::-1]):
        assert pairs.decode(part.tobytes()) == library.decode(part.tolist(), skip_special_tokens=False)


def test_documents(spark):
    rows = [(1, "Some text"), (1, "Some text"), (None, "other"), (2, None), (3, ""), (4, "é <|endoftext|> 🙂")]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA)
    tokens = encode_documents(docs)
    got = tokens.select("id", F.octet_length("token_ids"), decoded(F.col("token_ids"))).collect()
    library = Tokenizer.from_file(PATH)
    want = [(i, 4 * len(library.encode(t or "", add_special_tokens=False).ids), t or "") for i, t in rows]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    assert encode_documents(docs.limit(0)).count() == 0


def test_report(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()
    library = Tokenizer.from_file(PATH)
    want = set()
    for doc, text in docs:
        ids = np.array(library.encode(text or "", add_special_tokens=False).ids, "<u4")
        want.add((doc, len(ids), sha256(ids.tobytes()).hexdigest(), sha256((text or "").encode()).hexdigest()))
    assert {tuple(r) for r in byte_pairs.round_trip_report(spark, sf0001).collect()} == want
