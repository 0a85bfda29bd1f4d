"""Language of a text by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.corpus import quoted, read_table
from tillroll.llm.textscan import releasing, text_slices

SLOTS_LOG2 = 15
ORDERS = (1, 2, 3)
UNDETERMINED = "und"
# Lengths in characters at which the fit of known texts is measured.
SIZES = (1, 4, 16, 64, 256, 1024)
# ASCII letters in lower case; every other ASCII character counts as a space.
FOLDED = np.arange(128, dtype=np.uint32)
FOLDED[65:91] += 32
FOLDED[[i for i in range(128) if not chr(i).isalpha()]] = 32


@dataclass(frozen=True)
class LanguageModel:
    """``weights[slot, language]``: log probability of an n-gram; ``prior``: of a language."""

    languages: list[str]
    weights: np.ndarray
    prior: np.ndarray


def gram_slots(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram order: hash slots of all n-grams, and each text's first one."""
    letters = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    first = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
    letters = np.where(letters < 128, FOLDED[np.minimum(letters, 127)], letters)
    size = np.diff(first)
    key = np.zeros(len(letters), np.uint32)
    for order in ORDERS:
        # The n-gram that ends at each character; those that reach over a text's start are cut off.
        key = key * np.uint32(0x01000193) + letters if order == 1 else (
            np.append(np.uint32(0), key[:-1]) * np.uint32(0x01000193) + letters + np.uint32(order))
        slots = (key * np.uint32(0x9E3779B1)) >> np.uint32(32 - SLOTS_LOG2)
        if order == 1:
            yield slots, first
            continue
        keep = np.ones(len(letters), bool)
        for skip in range(order - 1):
            keep[first[:-1][size > skip] + skip] = False
        yield slots[keep], np.concatenate([[0], np.cumsum(np.maximum(size - order + 1, 0))])


@releasing
def count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task: n-gram counts of each language over a whole partition."""
    counts: dict[str, np.ndarray] = {}
    texts: dict[str, int] = {}
    for batch in batches:
        names, code = np.unique(batch.column("language").to_numpy(zero_copy_only=False).astype(str), return_inverse=True)
        for row, data, offsets in text_slices(batch.column("text")):
            mine = code[row:row + len(offsets) - 1]
            for slots, first in gram_slots(data, offsets):
                each = np.repeat(mine, np.diff(first)) << SLOTS_LOG2 | slots
                found = np.bincount(each, minlength=len(names) << SLOTS_LOG2).reshape(len(names), -1)
                for i, name in enumerate(names):
                    counts[name] = counts.get(name, 0) + found[i]
        for i, name in enumerate(names):
            texts[name] = texts.get(name, 0) + int((code == i).sum())
    for name, found in counts.items():
        slots = np.append(np.flatnonzero(found), 1 << SLOTS_LOG2)  # the last slot counts texts
        yield pa.RecordBatch.from_arrays(
            [pa.array([name] * len(slots), pa.string()), pa.array(slots.astype(np.int32)),
             pa.array(np.append(found[slots[:-1]], texts[name]).astype(np.int64))], names=["language", "slot", "n"])


def fit_language_model(docs: DataFrame, *, text_col: str = "text", language_col: str = "lang",
                       most_languages: int = 500) -> LanguageModel:
    """Learn n-gram probabilities from all rows that have a text and a language.

    The model has a fixed number of slots for each language, whatever the input's size; more
    than ``most_languages`` distinct values are refused, as they can't be languages.
    """
    known = docs.select(F.col(quoted(language_col)).cast("string").alias("language"),
                        F.col(quoted(text_col)).cast("string").alias("text")).dropna()
    names = [r[0] for r in known.select("language").distinct().limit(most_languages + 1).collect()]
    if len(names) > most_languages:
        raise ValueError(f"column {language_col} has more than {most_languages} distinct values")
    counts = known.mapInArrow(count_grams, "language string, slot int, n bigint")
    table = counts.groupBy("language", "slot").agg(F.sum("n").alias("n")).toArrow()
    names = sorted(names)
    column = {name: i for i, name in enumerate(names)}
    found = np.zeros(((1 << SLOTS_LOG2) + 1, len(names)))
    rows = np.array([column[x] for x in table["language"].to_pylist()], np.int64)
    found[table["slot"].to_numpy(), rows] = table["n"].to_numpy()
    grams, texts = found[:-1] + 0.5, found[-1]
    return LanguageModel(names, np.log(grams / grams.sum(axis=0)).astype(np.float32),
                         np.log(texts / texts.sum()) if names else texts)


def language_of(spark: SparkSession, model: LanguageModel) -> Callable[[Column], Column]:
    """Column function: text to ``struct<language, score, fit>``.

    ``score`` is the model's probability of the language, between 0 and 1, given that the text
    is in one of those it knows.  ``fit`` tells whether it is: the mean log probability of an
    n-gram in the language that has it most often, so that mixed texts fit too.  A NULL text or one without a letter is
    ``und`` with score 0 and no fit, and so is every text if the model knows no language.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("struct<language: string, score: double, fit: double>")
    @releasing
    def predict(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = shared.value
        highest = model.weights.max(axis=1)
        for texts in parts:
            best, score, fit = [np.zeros(0, np.int64)], [np.zeros(0)], [np.zeros(0)]
            for _, data, offsets in text_slices(texts):
                total = np.tile(model.prior, (len(offsets) - 1, 1))
                grams, likely = np.zeros(len(offsets) - 1, np.int64), np.zeros(len(offsets) - 1)
                for slots, first in gram_slots(data, offsets):
                    some = np.diff(first) > 0
                    grams += np.diff(first)
                    if some.any():
                        likely[some] += np.add.reduceat(highest[slots], first[:-1][some], dtype=np.float64)
                        for i in range(len(model.languages)):
                            total[some, i] += np.add.reduceat(model.weights[:, i][slots], first[:-1][some], dtype=np.float64)
                chance = np.exp(total - total.max(axis=1, keepdims=True))
                best.append(total.argmax(axis=1))
                fit.append(likely / np.maximum(grams, 1))
                score.append(1 / chance.sum(axis=1))
            names = pa.array(model.languages, pa.string()).take(pa.array(np.concatenate(best)))
            yield pa.StructArray.from_arrays([names, pa.array(np.concatenate(score)), pa.array(np.concatenate(fit))],
                                             names=["language", "score", "fit"])

    def column(text: Column) -> Column:
        none = F.struct(F.lit(UNDETERMINED).alias("language"), F.lit(0.0).alias("score"),
                        F.lit(None).cast("double").alias("fit"))
        if not model.languages:
            return none
        has_letter = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
        return F.when(has_letter, predict(text)).otherwise(none)

    return column


def size_class(text: Column) -> Column:
    """The largest of ``SIZES`` that a text reaches."""
    return F.greatest(*(F.when(F.length(text) >= size, size) for size in SIZES), F.lit(0))


def lowest_fits(spark: SparkSession, docs: DataFrame, *, text_col: str = "text",
                language_col: str = "lang", fewest: int = 20) -> Callable[[Column, Column], Column]:
    """Column function: language and text to the lowest ``fit`` to expect of such a text.

    A third of the labelled texts is held out of learning, and the fit of their beginnings is
    measured at each of ``SIZES``, as short texts vary more.  The limit lies ten times as far
    below the median as the lowest tenth does: far enough for texts full of numbers or
    capitals, while other languages mostly lie lower still.  It is minus infinity where
    fewer than ``fewest`` texts were measured.
    """
    text = F.col(quoted(text_col)).cast("string")
    known = docs.select(text.alias("text"), F.col(quoted(language_col)).cast("string").alias("label"),
                        (F.pmod(F.xxhash64(text), F.lit(3)) == 0).alias("held_out")).dropna()
    predict = language_of(spark, fit_language_model(known.where("not held_out"), language_col="label"))
    begun = (known.where("held_out").select("label", F.substring("text", 1, SIZES[-1]).alias("text"))
             .select("*", F.explode(F.array(*map(F.lit, SIZES))).alias("size")).where("length(text) >= size"))
    found = predict(F.col("text").substr(F.lit(1), F.col("size")))
    spread = (begun.select("label", "size", F.when(found.language == F.col("label"), found.fit).alias("fit"))
              .groupBy("label", "size")
              .agg(F.count("fit").alias("n"), F.percentile_approx("fit", [0.1, 0.5], 10000).alias("fits")))
    measured = spread.where(F.col("n") >= fewest).select("label", "size", "fits").collect()  # a few for each language
    limits = {f"{size} {label}": 10 * low - 9 * middle for label, size, (low, middle) in measured}
    table = F.create_map(*(F.lit(x) for pair in {"": float("-inf"), **limits}.items() for x in pair))
    return lambda language, text: F.coalesce(
        F.try_element_at(table, F.concat_ws(" ", size_class(text), language)), F.lit(float("-inf")))


def language_report(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document.

    One third of the documents, chosen by a hash of the id, is held out of learning, so that
    the predictions for them show how well the model does.
    """
    docs = read_table(spark, folder, "documents").withColumn(
        "held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False)))
    model = fit_language_model(docs.where("not held_out and doc_id is not null"))
    found = docs.select("doc_id", "held_out", language_of(spark, model)(F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score")
