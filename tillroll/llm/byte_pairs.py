"""Exact byte-pair encoding in linear time, and decoding, for byte-level vocabularies.

Merging pairs by rank, as byte-pair encoding is defined, visits a piece of text again and again.
But its result is the only way to cut the piece into tokens of which every two neighbours are
compatible: merging the two together gives back just these two.  So the encoder goes from left
to right, takes the longest token that an Aho-Corasick automaton found there, tries shorter ones
while the pair with the token before is not compatible, and steps back where none fits.
"""

from __future__ import annotations

import json
import math
import os
import re
import struct
import sys
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.corpus import quoted, read_table
from tillroll.llm.textscan import releasing

VOCABULARY = "byte_bpe_50k.json"
KEPT_PIECES = 400_000
KEPT_PAIRS = 1 << 20
PART_CHARS = 1 << 20
# A space between ASCII letters always starts a new piece, so a long text may be cut there.
SAFE_CUT = re.compile("(?<=[A-Za-z]) (?=[A-Za-z])")
# Characters beyond 16 bits are rare, and patterns that know them are slow.
BEYOND = re.compile("[\U00010000-\U0010ffff]")


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary.

    Visible characters of Latin-1 stand for themselves, the other bytes for characters from 256.
    """
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def piece_pattern(last: int) -> re.Pattern:
    """Pieces that are encoded each for itself: words, numbers, marks and white space.

    Letters and numbers are listed up to the code point ``last``.
    """
    kinds: dict[str, list[int]] = {"L": [], "N": []}
    for code in range(last + 1):
        kind = unicodedata.category(chr(code))[0]
        if kind in kinds:
            kinds[kind].append(code)

    def ranges(codes: list[int]) -> str:
        breaks = [i for i in range(1, len(codes)) if codes[i] != codes[i - 1] + 1]
        return "".join(f"\\U{codes[a]:08x}-\\U{codes[b - 1]:08x}" for a, b in zip([0, *breaks], [*breaks, len(codes)]))

    letter, number = ranges(kinds["L"]), ranges(kinds["N"])
    space = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
    return re.compile(f"'s|'t|'re|'ve|'m|'ll|'d| ?[{letter}]+| ?[{number}]+| ?[^{space}{letter}{number}]+"
                      f"|[{space}]+(?![^{space}])|[{space}]+")


class BytePairs(dict):
    """Encoder and decoder of one vocabulary; as a dict, the packed ids of pieces seen so far.

    Early pieces are mostly common ones, so the first ``KEPT_PIECES`` stay and the others are
    encoded each time.
    """

    def __init__(self, path: str):
        super().__init__()
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        byte = byte_characters()
        # Bytes as Latin-1 characters, since the automaton matches text.
        plain = lambda token: "".join(chr(byte[c]) for c in token)
        vocabulary = {plain(token): number for token, number in spec["model"]["vocab"].items()}
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special = {text: np.uint32(number).tobytes() for text, number in special.items()}
        self.cut_special = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None
        self.patterns = [piece_pattern(0xFFFF), piece_pattern(sys.maxunicode)]

        size = max([*vocabulary.values(), *special.values()]) + 1
        self.length = [0] * size
        self.automaton = ahocorasick.Automaton()
        for text, number in vocabulary.items():
            self.length[number] = len(text)
            self.automaton.add_word(text, number)
        self.automaton.make_automaton()
        self.shorter = [next((vocabulary[text[:end]] for end in range(len(text) - 1, 0, -1) if text[:end] in vocabulary), None)
                        for text in sorted(vocabulary, key=vocabulary.get)]
        self.rank: dict[tuple[int, int], int] = {}
        self.made_of: dict[int, tuple[int, int, int]] = {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = map(plain, pair if isinstance(pair, list) else pair.split(" "))
            a, b = vocabulary[left], vocabulary[right]
            self.rank[a, b] = rank
            self.made_of[vocabulary[left + right]] = (rank, a, b)
        self.compatible = lru_cache(KEPT_PAIRS)(self._compatible)

        texts = {number: text.encode("latin-1") for text, number in vocabulary.items()}
        texts |= {number: text.encode() for text, number in special.items()}
        ordered = [texts.get(number, b"") for number in range(size)]
        self.bytes = np.frombuffer(b"".join(ordered), np.uint8)
        self.offsets = np.concatenate([[0], np.cumsum([len(t) for t in ordered])])

    def _edge(self, token: int, side: int) -> Iterator[tuple[int, float]]:
        """Tokens that stood at one end of a token while it was merged, and the rank that ended each."""
        until = math.inf
        while True:
            yield token, until
            if token not in self.made_of:
                return
            until, *parts = self.made_of[token]
            token = parts[side]

    def _compatible(self, left: int, right: int) -> bool:
        """Whether no merge reaches over the border between two tokens while both are made.

        Of equal merges the leftmost comes first: one inside the left token comes before one over
        the border, and one inside the right token after it.
        """
        begins = list(self._edge(right, 0))
        for a, a_until in self._edge(left, 1):
            for b, b_until in begins:
                rank = self.rank.get((a, b))
                if rank is not None and rank < a_until and rank <= b_until:
                    return False
        return True

    def encode_piece(self, piece: str) -> list[int]:
        text = piece.encode().decode("latin-1")
        greedy = [token for _, token in self.automaton.iter_long(text)]
        if all(map(self.compatible, greedy, greedy[1:])):
            return greedy
        return self.encode_stepwise(text)

    def encode_stepwise(self, text: str) -> list[int]:
        """Choose tokens one by one and step back where none goes with the one before."""
        length, shorter, compatible = self.length, self.shorter, self.compatible
        size = len(text)
        longest: list[int | None] = [None] * (size + 1)
        for end, token in self.automaton.iter(text):
            longest[end + 1 - length[token]] = token
        found: list[int] = []
        useless = set()  # places from which the rest can't be encoded
        at, token = 0, longest[0]
        while at < size:
            while token is not None and (found and not compatible(found[-1], token) or at + length[token] in useless):
                token = shorter[token]
            if token is None:
                useless.add(at)
                token = found.pop()
                at -= length[token]
                token = shorter[token]
            else:
                found.append(token)
                at += length[token]
                token = longest[at]
        return found

    def __missing__(self, piece: str) -> bytes:
        packed = struct.pack(f"<{len(ids := self.encode_piece(piece))}I", *ids)
        if len(self) < KEPT_PIECES:
            self[piece] = packed
        return packed

    def pieces(self, text: str) -> Iterator[list[str]]:
        begin = 0
        while begin < len(text):
            cut = SAFE_CUT.search(text, begin + PART_CHARS)
            end = cut.start() if cut else len(text)
            part = text[begin:end]
            yield self.patterns[bool(BEYOND.search(part))].findall(part)
            begin = end

    def encode(self, text: str) -> bytes:
        """Token ids of a text as little-endian unsigned 32-bit integers."""
        out = []
        for part in self.cut_special.split(text) if self.cut_special else [text]:
            if part in self.special:
                out.append(self.special[part])
            else:
                for pieces in self.pieces(part):
                    out.extend(map(self.__getitem__, pieces))
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        """Text of packed token ids; bytes that are no UTF-8 become replacement characters."""
        tokens = np.frombuffer(ids, "<u4")
        start = self.offsets[tokens]
        size = self.offsets[tokens + 1] - start
        place = np.arange(size.sum()) + np.repeat(start - np.cumsum(size) + size, size)
        return self.bytes[place].tobytes().decode(errors="replace")


_loaded: dict[str, BytePairs] = {}


def _vocabulary(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def _each(path: str, kind: str, convert: Callable) -> Callable:
    """Column function that applies ``convert`` (vocabulary, value) to every value."""

    @F.arrow_udf(kind)
    @releasing
    def run(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pairs = _loaded.get(path) or _loaded.setdefault(path, BytePairs(path))
        for values in parts:
            yield pa.array([convert(pairs, v.as_py()) for v in values], pa.binary() if kind == "binary" else pa.string())

    return run


def encoded(text: Column, tokenizer: str | None = None) -> Column:
    """Token ids of a text, packed as little-endian unsigned 32-bit integers.

    ``tokenizer`` is the path of a byte-level vocabulary in the JSON form of the tokenizers library;
    by default that in the folder which ``TOKENIZER_DIR`` names.  The ids are those that this library
    gives without adding special tokens; where a text spells one out, it gets that token's id.  A
    NULL or empty text has no ids.
    """
    return _each(_vocabulary(tokenizer), "binary", BytePairs.encode)(F.coalesce(text.cast("string"), F.lit("")))


def decoded(ids: Column, tokenizer: str | None = None) -> Column:
    """Text of packed token ids, special tokens included; NULL is an empty text."""
    return _each(_vocabulary(tokenizer), "string", BytePairs.decode)(F.coalesce(ids, F.lit(b"")))


def encode_documents(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                     tokenizer: str | None = None) -> DataFrame:
    """``id`` and ``token_ids`` (see ``encoded``) of every row.

    Repeated rows are encoded each for itself, a NULL id stays NULL, and other columns are not used.
    """
    return docs.select(F.col(quoted(id_col)).alias("id"), encoded(F.col(quoted(text_col)), tokenizer).alias("token_ids"))


def round_trip_report(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    tokens = encode_documents(read_table(spark, folder, "documents"))
    return tokens.select(
        F.col("id").alias("doc_id"), (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(decoded(F.col("token_ids")), 256).alias("decoded_sha256"))
