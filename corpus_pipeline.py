"""From raw documents to packed training sequences, in five stages.

Every stage takes (spark, docs, folder) and returns a DataFrame: all but the last the columns
of ``documents``, the last one row for each packed piece.  ``run`` writes each stage as
Parquet under the session's checkpoint folder and reads it back for the next.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import decontamination, language, line_dedup, near_duplicates, packing
from tillroll.llm.corpus import read_table, stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a letter and those that are unlike every known language.

    The model learns from the documents' own language labels.  A document goes if it fits them
    far worse than labelled texts of its most likely language and about its length do.  Where
    there are too few of those to tell, it stays.
    """
    predict = language.language_of(spark, language.fit_language_model(docs))
    lowest = language.lowest_fits(spark, docs)
    found = docs.select(F.struct("*").alias("row"), "text", predict(F.col("text")).alias("found"))
    kept = found.where((F.col("found.language") != language.UNDETERMINED)
                       & (F.col("found.fit") >= lowest(F.col("found.language"), F.col("text"))))
    return kept.select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut groups of three lines that stood earlier; drop documents of which nothing is left."""
    cleaned = line_dedup.remove_repeated_lines(docs)
    left = cleaned.where(r"cleaned.text rlike '\\S'")
    return line_dedup.with_text(left, docs.columns, "text", "cleaned.text", "n_chars")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.keep_first_of_groups(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of benchmark items; drop documents that mostly consist of them."""
    cleaned = decontamination.remove_benchmark_passages(docs, read_table(spark, folder, "benchmark"))
    left = cleaned.where(r"not contaminated and cleaned.text rlike '\\S'")
    return line_dedup.with_text(left, docs.columns, "text", "cleaned.text", "n_chars")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place what is left in sequences of 1024 tokens."""
    return packing.pack_documents(docs).withColumnRenamed("id", "doc_id")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", keep_known_languages),
    ("lines", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder))
    return docs
