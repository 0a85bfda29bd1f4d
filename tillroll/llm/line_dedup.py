"""Remove groups of lines that stood earlier in the corpus, such as notices and menus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.corpus import KEY, bucket_count, quoted, read_table, texts_by_id
from tillroll.llm.repeats import Windows, covered_units, repeated_windows
from tillroll.llm.textscan import byte_table, find_words, releasing, text_slices

LINE_BREAK = ~byte_table(b"\n")


def kept_lines(window: int):
    """Column function: (text, repeated windows) to line counts and the text that is left."""

    @F.arrow_udf("struct<n_lines: bigint, n_removed: bigint, text: string>")
    @releasing
    def clean(parts: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, spans in parts:
            out = []
            for row, data, offsets in text_slices(texts):
                starts, ends, first = find_words(data, offsets, LINE_BREAK)
                gone = covered_units(spans, row, first, window)
                # A removed line takes along the line break after it.
                text_end = np.repeat(offsets[1:], np.diff(first))
                edge = np.zeros(len(data) + 1, np.int64)
                edge[starts[gone]] += 1
                np.subtract.at(edge, np.minimum(ends + 1, text_end)[gone], 1)
                keep = np.cumsum(edge[:-1]) == 0
                size = np.concatenate([[0], np.cumsum(keep)])[offsets]
                removed = np.concatenate([[0], np.cumsum(gone)])[first]
                text = pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(size), pa.py_buffer(data[keep]))
                out.append(pa.StructArray.from_arrays(
                    [pa.array(np.diff(first).astype(np.int64)), pa.array(np.diff(removed)), text.cast(pa.string())],
                    names=["n_lines", "n_removed", "text"]))
            yield pa.concat_arrays(out) if out else pa.array([], pa.struct(
                [("n_lines", pa.int64()), ("n_removed", pa.int64()), ("text", pa.string())]))

    return clean


def remove_repeated_lines(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                          window: int = 3, bytes_per_bucket: int = 4 << 20) -> DataFrame:
    """Drop the lines of every group of ``window`` lines that stood earlier.

    Groups overlap: each line that is not blank starts one with the lines after it.  Of all
    equal groups the first stays, by document id and then by place in the text; the lines
    which the others cover go, with the line break after each.  Groups are judged on the
    given texts.

    Returns one row for each input row: ``row`` (all input columns as a struct) and
    ``cleaned`` (``n_lines``, ``n_removed`` and ``text``).  A text of fewer lines than
    ``window`` stays as it is.  A NULL text has no lines and becomes empty.  A NULL id
    counts as the largest; equal rows are not earlier than one another.
    """
    texts = texts_by_id(docs, id_col, text_col, F.struct("*").alias("row"))
    spans = repeated_windows(texts, Windows("line", window, window, within=True),
                             bucket_count(docs, text_col, bytes_per_bucket))
    empty = F.expr("cast(array() as array<struct<start: int, count: int>>)")
    return (texts.join(spans, KEY, "left")
            .select("row", kept_lines(window)("text", F.coalesce("spans", empty)).alias("cleaned")))


def line_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the groups of lines that stood earlier."""
    cleaned = remove_repeated_lines(read_table(spark, folder, "documents"))
    return cleaned.select("row.doc_id", "cleaned.n_lines", "cleaned.n_removed", "cleaned.text")


def with_text(cleaned: DataFrame, columns: list[str], text_col: str, new_text: str,
              length_col: str | None = None) -> DataFrame:
    """The input columns of ``row`` again, with the text and its length in characters renewed."""
    renewed = {text_col: F.col(new_text)}
    if length_col:
        renewed[length_col] = F.length(new_text).cast("long")
    return cleaned.select(*(renewed.get(c, F.col(f"row.{quoted(c)}")).alias(c) for c in columns))
