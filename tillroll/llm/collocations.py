"""Phrases whose words stand together far more often than their parts would suggest.

Counting every phrase of a large corpus would shuffle most of its text.  A phrase can only be
frequent if its parts are, so lengths are counted one after another, and each pass leaves out
phrases with a part that is rare.  These passes sort and merge short keys instead of phrases, and
keep what is frequent as a table of bits of fixed size.  In it, a rare phrase may be taken for a
frequent one but never the other way round.  The last pass counts what is left exactly.

The counts are then laid out twice: by the beginning of each phrase and by its end.  A sort-merge
join reads either layout in step with the counts of the parts, which gives the counts on the left, on the
right, and of the longer phrases around each.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.corpus import bucket_count, quoted, read_table, stored
from tillroll.llm.textscan import U64, RangeHash, byte_table, find_words, releasing, text_slices

BREAKS = byte_table(b".,;:!?\n\v\f\r")
WORD_BYTES = ~(BREAKS | byte_table(b" \t"))
UNKNOWN = "und"
TABLE_BITS = 26
SLICE_BYTES = 1 << 20
KEYS_AT_ONCE = 4_000_000
BUCKET_BYTES = 16 << 20
PACKED = "bucket bigint, keys binary, counts binary"
PHRASES = "lang string, phrase string, words int, key bigint, n bigint"


class PhraseText:
    """The words of some texts in lower case, one space apart, with hashes of any phrase."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        starts, ends, first = find_words(data, offsets, WORD_BYTES)
        self.text = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
        size = ends - starts
        letters = data[WORD_BYTES[data]]
        letters = letters + np.uint8(32) * ((letters >= 65) & (letters <= 90))
        self.data = np.full(len(letters) + len(starts), 32, np.uint8)
        self.data[np.arange(len(letters)) + np.repeat(np.arange(len(starts)), size)] = letters
        self.start = np.cumsum(size + 1) - size - 1
        self.end = self.start + size
        piece = np.cumsum(BREAKS[data])[starts] if len(starts) else starts
        # Number of words from each one to the end of its piece of text.
        last = np.ones(len(starts), bool)
        last[:-1] = (np.diff(piece) != 0) | (np.diff(self.text) != 0)
        place = np.arange(len(starts))
        self.left = np.flatnonzero(last)[np.cumsum(last) - last] - place + 1 if len(starts) else starts
        self.hash = RangeHash(self.data + U64(1))

    def keys(self, begin: np.ndarray, words: int, salt: np.ndarray) -> np.ndarray:
        return self.hash(self.start[begin], self.end[begin + words - 1]) ^ salt[self.text[begin]]

    def phrases(self, begin: np.ndarray, words: int) -> pa.Array:
        start, size = self.start[begin], self.end[begin + words - 1] - self.start[begin]
        offsets = np.concatenate([[0], np.cumsum(size)])
        place = np.arange(offsets[-1]) + np.repeat(start - offsets[:-1], size)
        return pa.LargeStringArray.from_buffers(len(begin), pa.py_buffer(offsets), pa.py_buffer(self.data[place])).cast(pa.string())


def listed(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether the bit of each key is set."""
    slot = keys & U64(64 * len(table) - 1)
    return (table[slot >> U64(6)] >> (slot & U64(63))) & U64(1) == 1


def promising(text: PhraseText, words: int, salt: np.ndarray, frequent: dict[int, Broadcast]) -> np.ndarray:
    """First words of all phrases of so many words that may be frequent, by what is known."""
    begin = np.flatnonzero(text.left >= words)
    if words in frequent:
        return begin[listed(frequent[words].value, text.keys(begin, words, salt))]
    if words - 1 in frequent:
        table = frequent[words - 1].value
        begin = begin[listed(table, text.keys(begin, words - 1, salt))]
        begin = begin[listed(table, text.keys(begin + 1, words - 1, salt))]
    return begin


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, int, PhraseText, np.ndarray]]:
    for batch in batches:
        salts = batch.column("salt").to_numpy().view(U64)
        for row, data, offsets in text_slices(batch.column("text"), SLICE_BYTES):
            yield batch, row, PhraseText(data, offsets), salts[row:row + len(offsets) - 1]


def merged(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort keys and add up the counts of equal ones."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    begin = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    return keys[begin], np.add.reduceat(counts[order], begin) if len(begin) else counts


def key_scan(words: int, frequent: dict[int, Broadcast], buckets: int) -> Callable:
    """Task: keys of all promising phrases of so many words, sorted and packed by bucket."""

    def packed(parts: list[np.ndarray]) -> pa.RecordBatch:
        keys = np.concatenate(parts)
        keys, counts = merged(keys, np.ones(len(keys), np.uint32))
        bucket = (keys >> U64(32)) * U64(buckets) >> U64(32)
        begin = np.flatnonzero(np.diff(bucket, prepend=U64(buckets)))
        ends = np.append(begin[1:], len(keys))
        pack = lambda values: pa.array([values[a:b].tobytes() for a, b in zip(begin.tolist(), ends.tolist())], pa.binary())
        return pa.RecordBatch.from_arrays(
            [pa.array(bucket[begin].astype(np.int64)), pack(keys.astype("<u4")), pack(counts.astype("<u4"))],
            names=["bucket", "keys", "counts"])

    @releasing
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for _, _, text, salt in slices(batches):
            parts.append(text.keys(promising(text, words, salt, frequent), words, salt))
            held += len(parts[-1])
            if held >= KEYS_AT_ONCE:
                yield packed(parts)
                parts, held = [], 0
        if held:
            yield packed(parts)

    return scan


def frequent_keys(fewest: int) -> Callable:
    """Task: merge the sorted keys of a bucket and keep those that are frequent."""

    def merge(table: pa.Table) -> pa.Table:
        joined = lambda name: np.frombuffer(b"".join(table[name].to_pylist()), "<u4")
        keys, counts = merged(joined("keys"), joined("counts").astype(np.int64))
        return pa.table([keys[counts >= fewest].astype(np.int64)], names=["key"])

    return merge


def spelled_scan(lengths: range, frequent: dict[int, Broadcast]) -> Callable:
    """Task: the promising phrases of ``lengths`` words themselves, counted slice by slice."""

    @releasing
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, row, text, salt in slices(batches):
            for words in lengths:
                begin = promising(text, words, salt, frequent)
                keys, place, n = np.unique(text.keys(begin, words, salt), return_index=True, return_counts=True)
                begin = begin[place]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("lang").take(pa.array(row + text.text[begin])), text.phrases(begin, words),
                     pa.array(np.full(len(begin), words, np.int32)), pa.array(keys.view(np.int64)), pa.array(n)],
                    names=["lang", "phrase", "words", "key", "n"])

    return scan


def bit_table(keys: DataFrame) -> Broadcast:
    """Table of ``2 ** TABLE_BITS`` bits, with those of all given keys set."""
    slot = F.col("key").bitwiseAND(F.lit((1 << TABLE_BITS) - 1))
    cells = (keys.groupBy(F.shiftright(slot, 6).alias("cell"))
             .agg(F.expr("bit_or(shiftleft(1L, cast(key & 63 as int)))").alias("bits"))).toArrow()
    table = np.zeros(1 << (TABLE_BITS - 6), U64)
    table[cells["cell"].to_numpy()] = cells["bits"].to_numpy().view(U64)
    return keys.sparkSession.sparkContext.broadcast(table)


def phrase_counts(docs: DataFrame, *, text_col: str = "text", language_col: str = "lang", longest: int = 3,
                  fewest: int = 10) -> tuple[DataFrame, DataFrame]:
    """All words, and all phrases of up to ``longest`` words that occur ``fewest`` times.

    Both tables have ``lang``, ``phrase``, ``words`` (their number) and ``n``, counted in each
    language for itself.
    """
    language = F.coalesce(F.col(quoted(language_col)).cast("string"), F.lit(UNKNOWN))
    texts = docs.select(F.col(quoted(text_col)).cast("string").alias("text"), language.alias("lang"),
                        F.xxhash64(language).alias("salt")).where("text <> ''")

    def spelled(lengths: range, frequent: dict[int, Broadcast], *more: Column) -> DataFrame:
        return texts.mapInArrow(spelled_scan(lengths, frequent), PHRASES).groupBy("lang", "phrase", "words").agg(
            F.sum("n").alias("n"), *more)

    words = stored(spelled(range(1, 2), {}, F.first("key").alias("key")))
    frequent = {1: bit_table(words.where(F.col("n") >= fewest))}
    buckets = bucket_count(docs, text_col, BUCKET_BYTES)
    for length in range(2, longest + 1):
        packed = texts.mapInArrow(key_scan(length, frequent, buckets), PACKED)
        frequent[length] = bit_table(packed.groupBy("bucket").applyInArrow(frequent_keys(fewest), "key bigint"))
    phrases = stored(spelled(range(2, longest + 1), frequent).where(F.col("n") >= fewest))
    return words.drop("key"), phrases


def closeness(a: str, l: str, r: str) -> Column:
    """A million times ``a * a / (l * r)``, rounded down; exact for products beyond 64 bits."""
    wide = lambda column: f"cast({column} as decimal(15,0))"
    return F.expr(f"(1000000BD * {wide(a)} * {wide(a)}) div ({wide(l)} * {wide(r)})")


def find_collocations(docs: DataFrame, *, text_col: str = "text", language_col: str = "lang", longest: int = 3,
                      fewest: int = 10, absorbed: int = 50, best: int = 2000) -> DataFrame:
    """The ``best`` phrases of each language, by how closely their parts belong together.

    Texts are split at punctuation and line breaks; words stand between spaces and tabs, with A-Z
    in lower case.  A phrase has 2 to ``longest`` words and occurs ``a >= fewest`` times.  Cut in
    two, its parts occur ``l`` and ``r`` times, overlaps included; ``score`` is a million times
    ``a * a / (l * r)``, rounded down, for the cut with the lowest score (the first of equal
    ones).  A phrase is left out if a longer one around it has ``absorbed`` per cent of its count.

    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (words in the language) and
    ``score``.  Equal scores are ordered by count, then by the bytes of the phrase.  A NULL
    language is ``und``; a NULL text has no words; repeated rows count each time.
    """
    words, phrases = phrase_counts(docs, text_col=text_col, language_col=language_col, longest=longest, fewest=fewest)
    parts = words.where(F.col("n") >= fewest).unionByName(phrases)

    # By beginning and by end: each phrase beside the parts that each cut gives.
    split = F.split("phrase", " ")
    cuts = phrases.select("lang", "phrase", F.col("n").alias("a"), split.alias("s"),
                          F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut"))
    cuts = cuts.select("lang", "phrase", "a", "cut", F.array_join(F.slice("s", F.lit(1), F.col("cut")), " ").alias("head"),
                       F.array_join(F.slice("s", F.col("cut") + 1, F.size("s")), " ").alias("tail"))
    side = lambda part, count: parts.select("lang", F.col("phrase").alias(part), F.col("n").alias(count)).hint("merge")
    cuts = cuts.join(side("head", "l"), ["lang", "head"]).join(side("tail", "r"), ["lang", "tail"])
    scored = cuts.groupBy("lang", "phrase", "a").agg(
        F.min(F.struct(closeness("a", "l", "r").alias("score"), "cut", "l", "r")).alias("lowest"))

    # The highest count among the longer phrases that begin or end with each one.
    inside = phrases.where("words > 2").select("lang", "words", F.col("n").alias("around"), split.alias("s"))
    shorter = F.explode(F.flatten(F.transform(F.sequence(F.lit(2), F.col("words") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.col("words") - size + 1), lambda at: F.array_join(F.slice("s", at, size), " ")))))
    around = inside.select("lang", "around", shorter.alias("phrase")).groupBy("lang", "phrase").agg(
        F.max("around").alias("around"))
    kept = (scored.join(around.hint("merge"), ["lang", "phrase"], "left")
            .where(F.coalesce(100 * F.col("around") < absorbed * F.col("a"), F.lit(True))))

    order = Window.partitionBy("lang").orderBy(F.desc("lowest.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "lowest.l", "lowest.r", "n", "lowest.score")


def collocation_report(spark: SparkSession, folder: str) -> DataFrame:
    """The closest phrases of each language in the documents."""
    return find_collocations(read_table(spark, folder, "documents"))
