"""Remove long byte strings that occurred earlier in the corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.corpus import KEY, bucket_count, read_table, texts_by_id
from tillroll.llm.repeats import Windows, covered_units, repeated_windows
from tillroll.llm.textscan import text_slices

CLEANED = "id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"


def kept_bytes(window: int):
    """Task: drop the covered bytes of each text."""

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, spans = batch.column("id"), batch.column("spans")
            for row, data, offsets in text_slices(batch.column("text")):
                gone = covered_units(spans, row, offsets, window)
                heads = gone.copy()
                heads[1:] &= ~gone[:-1]
                starts = offsets[:-1][np.diff(offsets) > 0]
                heads[starts] = gone[starts]
                removed, n_spans = (np.concatenate([[0], np.cumsum(x)])[offsets] for x in (gone, heads))
                kept = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), len(offsets) - 1,
                    [None, pa.py_buffer(offsets - removed), pa.py_buffer(data[~gone])])
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(row, len(offsets) - 1), pa.array(np.diff(offsets)), pa.array(np.diff(removed)),
                     pa.array(np.diff(n_spans)), kept.cast(pa.binary())],
                    names=["id", "n_bytes", "n_removed", "n_spans", "kept"])

    return clean


def remove_repeated_bytes(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                          window: int = 100, seed: int = 40,
                          bytes_per_bucket: int = 4 << 20) -> DataFrame:
    """Drop every byte that lies in a string of ``window`` bytes which also starts earlier.

    Earlier means in a document of smaller id, or before in the same document.  Matches do
    not cross documents and are judged on the given texts.  Returns one row for each input
    row: ``id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and ``kept``
    (the remaining bytes; a cut may fall inside a character).

    A NULL text is empty.  A NULL id counts as larger than any other.  Rows that share an id
    are read side by side: the smaller start is the earlier one, equal starts are not.
    Other columns are not used.
    """
    texts = texts_by_id(docs, id_col, text_col)
    spans = repeated_windows(texts, Windows("byte", window, seed, within=True),
                             bucket_count(docs, text_col, bytes_per_bucket))
    empty = F.expr("cast(array() as array<struct<start: int, count: int>>)")
    return (texts.join(spans, KEY, "left").select("id", "text", F.coalesce("spans", empty).alias("spans"))
            .mapInArrow(kept_bytes(window), CLEANED))


def byte_report(spark: SparkSession, folder: str) -> DataFrame:
    """How many bytes of each document occurred earlier, with a digest of what is kept."""
    cleaned = remove_repeated_bytes(read_table(spark, folder, "documents"))
    return cleaned.select(F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans",
                          F.sha2("kept", 256).alias("kept_sha256"))
