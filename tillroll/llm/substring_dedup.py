"""Remove passages of documents that stand in an earlier document, by seed and extend."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.corpus import KEY, bucket_count, read_table, texts_by_id
from tillroll.llm.repeats import Windows, covered_units, repeated_windows
from tillroll.llm.textscan import WHITE_SPACE, byte_table, find_words, text_slices

CLEANED = "id bigint, n_words bigint, n_removed bigint, n_spans bigint, kept_text string"


def kept_words(window: int):
    """Task: drop the covered words of each text and join the others by one space."""

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, spans = batch.column("id"), batch.column("spans")
            for row, data, offsets in text_slices(batch.column("text")):
                starts, ends, first = find_words(data, offsets, ~byte_table(WHITE_SPACE))
                gone = covered_units(spans, row, first, window)
                runs = gone.copy()
                runs[1:] &= ~gone[:-1]
                heads = first[:-1][np.diff(first) > 0]
                runs[heads] = gone[heads]
                texts = len(first) - 1
                removed, n_spans = (np.add.reduceat(np.append(x, False).astype(np.int64), first[:-1])
                                    * (np.diff(first) > 0) for x in (gone, runs))
                # Copy each kept word and one space after it.
                length = np.where(gone, 0, ends - starts + 1)
                begin = np.concatenate([[0], np.cumsum(length)])
                source = np.repeat(starts - begin[:-1], length) + np.arange(begin[-1])
                source[begin[1:][~gone] - 1] = len(data)
                joined = np.append(data, np.uint8(32))[source]
                total = begin[first]
                joined = joined.tobytes()
                kept = [joined[a:b - 1] if b > a else b"" for a, b in zip(total[:-1].tolist(), total[1:].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(row, texts), pa.array(np.diff(first).astype(np.int64)), pa.array(removed),
                     pa.array(n_spans), pa.array(kept, pa.binary()).cast(pa.string())],
                    names=["id", "n_words", "n_removed", "n_spans", "kept_text"])

    return clean


def remove_repeated_passages(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                             window: int = 13, seed: int = 5,
                             bytes_per_bucket: int = 4 << 20) -> DataFrame:
    """Drop every word that lies in ``window`` words which start in a document of smaller id.

    Windows are judged on the given texts, so the result does not depend on any order of
    removal.  Returns one row for each input row: ``id``, ``n_words``, ``n_removed``,
    ``n_spans`` (maximal removed passages) and ``kept_text`` (kept words, one space apart).
    Only ASCII white space parts words.

    A NULL or empty text has no words.  A NULL id counts as larger than any other.  Rows
    that share an id are not earlier than one another.  Other columns are not used.
    """
    texts = texts_by_id(docs, id_col, text_col)
    spans = repeated_windows(texts, Windows("word", window, seed, within=False),
                             bucket_count(docs, text_col, bytes_per_bucket))
    empty = F.expr("cast(array() as array<struct<start: int, count: int>>)")
    return (texts.join(spans, KEY, "left").select("id", "text", F.coalesce("spans", empty).alias("spans"))
            .mapInArrow(kept_words(window), CLEANED))


def passage_report(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats earlier documents, with a digest of what is kept."""
    cleaned = remove_repeated_passages(read_table(spark, folder, "documents"))
    return cleaned.select(F.col("id").alias("doc_id"), "n_words", "n_removed", "n_spans",
                          F.sha2("kept_text", 256).alias("kept_sha256"))
