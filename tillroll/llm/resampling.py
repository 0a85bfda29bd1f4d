"""Choose training documents that resemble good ones, by importance resampling."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.corpus import KEY, keyed_texts, quoted, read_table, stored
from tillroll.llm.near_duplicates import LOWER
from tillroll.llm.textscan import U64, WHITE_SPACE, RangeHash, byte_table, find_words, text_slices
from tillroll.operators.numbering import number_rows

SLOTS_LOG2 = 16


def word_slots(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash slots of each text's words and word pairs, and the index of its first one."""
    starts, ends, first = find_words(LOWER[data], offsets, ~byte_table(WHITE_SPACE))
    words = RangeHash(LOWER[data] + U64(1))(starts, ends)
    pairs = np.append(U64(0), words[:-1]) * U64(3) + words
    pairs[first[:-1][np.diff(first) > 0]] = U64(1)  # a text's first word has no pair
    grams = np.stack([words, pairs], axis=1).reshape(-1)
    return ((grams * U64(0x9E3779B97F4A7C15)) >> U64(64 - SLOTS_LOG2)).astype(np.int64), 2 * first


def count_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task: n-gram counts of a partition, over all texts and over the target's."""
    counts = np.zeros((2, 1 << SLOTS_LOG2), np.int64)
    for batch in batches:
        target = batch.column("target").to_numpy(zero_copy_only=False).astype(np.int64)
        for row, data, offsets in text_slices(batch.column("text")):
            slots, first = word_slots(data, offsets)
            each = np.repeat(target[row:row + len(offsets) - 1], np.diff(first)) << SLOTS_LOG2 | slots
            found = np.bincount(each, minlength=2 << SLOTS_LOG2).reshape(2, -1)
            counts += [found.sum(axis=0), found[1]]
    used = np.flatnonzero(counts[0])
    yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(counts[0][used]), pa.array(counts[1][used])],
                                     names=["slot", "raw", "target"])


def score_texts(ratio) -> Callable:
    """Task: log probability of each text under the target model less that under the raw one."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = [np.zeros(0)]
            for _, data, offsets in text_slices(batch.column("text")):
                slots, first = word_slots(data, offsets)
                sums.append(np.diff(np.concatenate([[0], np.cumsum(ratio.value[slots])])[first]))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("id", *KEY)), pa.array(np.concatenate(sums))],
                                             names=["id", *KEY, "log_weight"])

    return score


def resample(docs: DataFrame, target_ids: DataFrame, share: float, *, id_col: str = "doc_id", text_col: str = "text",
             seed: int = 0, most_targets: int = 50_000) -> DataFrame:
    """Draw ``share`` of the documents without replacement, by how much they look like a target.

    Two models of hashed words and word pairs are counted: one over all texts, one over those
    in ``target_ids`` (one column of ids, of which ``most_targets`` are used at most, chosen by
    hash).  The ratio of a text's probabilities under the two is its weight.  Gumbel noise from a
    hash of the row is added to the log weight, and the rows with the highest sums are drawn.

    Returns ``id``, ``log_weight`` and ``draw`` (1 for the highest sum).  Equal rows have equal
    sums and follow one another.  A NULL text is empty and has log weight 0.
    """
    spark = docs.sparkSession
    key = target_ids.columns[0]
    targets = (target_ids.select(F.col(quoted(key)).cast("long").alias("id")).dropna().distinct()
               .orderBy(F.xxhash64("id")).limit(most_targets).withColumn("target", F.lit(True)))
    texts = keyed_texts(docs, id_col, text_col)
    counts = (texts.join(F.broadcast(targets), "id", "left")
              .select("text", F.coalesce("target", F.lit(False)).alias("target"))
              .mapInArrow(count_slots, "slot int, raw bigint, target bigint")
              .groupBy("slot").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")).toArrow())
    models = np.full((2, 1 << SLOTS_LOG2), 0.5)
    models[:, counts["slot"].to_numpy()] += [counts["target"].to_numpy(), counts["raw"].to_numpy()]
    ratio = spark.sparkContext.broadcast(np.log(models[0] / models[0].sum()) - np.log(models[1] / models[1].sum()))
    scored = texts.select("id", *KEY, "text").mapInArrow(score_texts(ratio), "id bigint, doc bigint, twin bigint, log_weight double")
    even = (F.shiftrightunsigned(F.xxhash64(*KEY, F.lit(seed)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    scored = stored(scored.withColumn("sum", F.col("log_weight") - F.log(-F.log(even))))
    ranked, rows, _ = number_rows(scored, [F.desc("sum"), F.asc("doc"), F.asc("twin")], "draw")
    return ranked.where(F.col("draw") <= round(share * rows)).select("id", "log_weight", "draw")


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """The documents drawn to resemble those labelled good and not toxic.

    As large a part is drawn as such documents have among the labelled ones.
    """
    labels = read_table(spark, folder, "labels")
    good = (F.col("quality") == 1) & (F.col("toxic") == 0)
    share = labels.agg(F.avg(F.coalesce(good, F.lit(False)).cast("int"))).first()[0] or 0.0
    drawn = resample(read_table(spark, folder, "documents"), labels.where(good).select("doc_id"), share)
    return drawn.withColumnRenamed("id", "doc_id")
