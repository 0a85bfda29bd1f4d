"""Near-duplicate documents by SimHash fingerprints within a few bits of one another."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.components import smallest_reachable
from tillroll.llm.corpus import KEY, keyed_texts, quoted, read_table, stored
from tillroll.llm.textscan import U64, WHITE_SPACE, byte_table, find_words, releasing, text_slices

SEED = 42
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
LANES = U64(0x0101010101010101)


def majority_bits(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each group of hashes, the bits that are set in over half of them.

    ``first`` holds each group's first index and one closing entry.  The eight bits of equal
    place in each byte are counted at once; blocks of at most 255 keep the bytes from
    overflowing.
    """
    size = np.diff(first)
    blocks = -(-size // 255)
    group = np.repeat(np.arange(len(size)), blocks)
    inner = np.arange(len(group)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    cuts = first[group] + 255 * inner
    out = np.zeros(len(size), U64)
    some = size > 0
    if not len(cuts):
        return out
    heads = np.searchsorted(group, np.flatnonzero(some))
    for shift in range(8):
        counts = np.add.reduceat((hashes >> U64(shift)) & LANES, cuts).view(np.uint8).reshape(-1, 8)
        over = np.add.reduceat(counts.astype(np.int64), heads, axis=0) * 2 > size[some, None]
        lanes = np.ascontiguousarray(over.astype(np.uint8)).view("<u8").reshape(-1)
        out[some] |= lanes << U64(shift)
    return out


def fingerprint_texts(shingle: int):
    """Task: SimHash of the word shingles of each text."""

    @releasing
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = xxhash.xxh64_intdigest
        for batch in batches:
            prints = [np.zeros(0, U64)]
            for _, data, offsets in text_slices(batch.column("text")):
                starts, ends, first = find_words(data, offsets, ~byte_table(WHITE_SPACE))
                begin = np.concatenate([[0], np.cumsum(ends - starts + 1)])
                source = np.repeat(starts - begin[:-1], ends - starts + 1) + np.arange(begin[-1])
                source[begin[1:] - 1] = len(data)
                spaced = np.append(LOWER[data], np.uint8(32))[source].tobytes()
                words = np.diff(first)
                count = np.where(words > 0, np.maximum(words - shingle + 1, 1), 0)
                group = np.concatenate([[0], np.cumsum(count)])
                head = np.arange(group[-1]) + np.repeat(first[:-1] - group[:-1], count)
                tail = np.minimum(head + shingle, np.repeat(first[1:], count))
                hashes = np.fromiter((digest(spaced[a:b], SEED) for a, b in
                                      zip(begin[head].tolist(), (begin[tail] - 1).tolist())), U64, len(head))
                prints.append(majority_bits(hashes, group))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *(batch.column(k) for k in KEY),
                 pa.array(np.concatenate(prints).view(np.int64))],
                names=["id", *KEY, "bits"])

    return scan


def ball(bits: int) -> list[int]:
    """Masks that flip up to ``bits`` of 64 bits, as signed integers."""
    masks = [sum(1 << i for i in places) for n in range(bits + 1) for places in combinations(range(64), n)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def close_pairs(prints: DataFrame, max_bits: int) -> DataFrame:
    """Pairs ``a``, ``b`` that connect all distinct ``bits`` within ``max_bits`` of one another.

    Every fingerprint is sent to all variants with up to half the bits flipped.  Two are
    close exactly when they meet at some variant, and all that meet there are close.  A
    variant is met by no more fingerprints than it has variants itself, so its group is
    small whatever the data; linking its members to the smallest one keeps them connected.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even: both sides of a pair flip half of it")
    masks = F.array(*map(F.lit, ball(max_bits // 2)))
    met = (prints.select("bits", F.explode(masks).alias("mask"))
           .select("bits", F.col("bits").bitwiseXOR(F.col("mask")).alias("variant"))
           .groupBy("variant").agg(F.collect_list("bits").alias("members")).where(F.size("members") > 1))
    return (met.select(F.array_min("members").alias("a"), F.explode("members").alias("b"))
            .where("a <> b").distinct()
            .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits))


def near_duplicate_groups(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                          shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``max_bits`` bits.

    The fingerprint is the SimHash of all runs of ``shingle`` words, with A-Z in lower case
    and repeats counted; a shorter text is one run.  Texts without a word (NULL included)
    have fingerprint zero and are linked like any other.

    Returns one row for each input row: ``id``, ``doc``, ``twin``, ``bits`` (bigint), ``root``
    (one fingerprint of the group, by which groups are told apart) and ``component_id``, the
    smallest id that is linked, itself included.  NULL ids are passed over there unless the
    group has no other, so groups can share a ``component_id`` if ids are missing or repeated.
    """
    prints = stored(keyed_texts(docs, id_col, text_col)
                    .mapInArrow(fingerprint_texts(shingle), "id bigint, doc bigint, twin bigint, bits bigint"))
    distinct = prints.groupBy("bits").agg(F.min("id").alias("low"))
    linked = smallest_reachable(close_pairs(distinct, max_bits)).withColumnRenamed("node", "bits")
    rooted = stored(distinct.join(linked, "bits", "left").select("bits", "low", F.coalesce("root", "bits").alias("root")))
    lowest = rooted.groupBy("root").agg(F.min("low").alias("component_id"))
    return prints.join(rooted.join(lowest, "root").select("bits", "root", "component_id"), "bits")


def keep_first_of_groups(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                         shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """The input with one document of each near-duplicate group: that of the smallest id.

    Of a group's rows that share this id, one stays.  Groups without an id keep one row each.
    """
    groups = near_duplicate_groups(docs, id_col=id_col, text_col=text_col, shingle=shingle, max_bits=max_bits)
    chosen = groups.groupBy("root").agg(F.min(F.struct(*KEY)).alias("first")).select("first.*")
    rows = keyed_texts(docs, id_col, text_col, F.struct("*").alias("row"))
    kept = rows.join(chosen, KEY).select(*KEY, "row").dropDuplicates(KEY)
    return kept.select(*(F.col(f"row.{quoted(c)}").alias(c) for c in docs.columns))


def fingerprint_report(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.select(F.col("id").alias("doc_id"),
                         F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")
