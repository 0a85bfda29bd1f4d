"""Running aggregates over an ordered sequence that may be arbitrarily long.

A window ``partitionBy(seq).orderBy(pos)`` places a whole sequence (say, every line of
one landed file) in one task.  Here each sequence is cut into chunks of at most
``chunk`` positions.  The running value inside a chunk is a window over that chunk
only, and the carry from earlier chunks comes from a table with one row per chunk,
which is ``chunk`` times smaller than the input.  Memory per task is bounded by the
chunk size, whatever the length of the sequence.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_CHUNK = 1 << 16


def chunk_of(pos_col: str, chunk: int = DEFAULT_CHUNK):
    return F.floor((F.col(pos_col) - 1) / F.lit(chunk)).cast("long")


def chunked_running(df: DataFrame, seq_cols: Sequence[str], pos_col: str, value_col: str,
                    out_col: str, agg: str = "sum", inclusive: bool = True,
                    chunk: int = DEFAULT_CHUNK, chunk_col: str = "__chunk") -> DataFrame:
    """Add ``out_col``: running ``sum`` or ``max`` of ``value_col`` along ``pos_col``.

    The running value covers positions up to and including the row when
    ``inclusive``, else strictly before it.  Positions are 1-based and unique within a
    sequence.  ``df`` must already carry ``chunk_col`` (see :func:`chunk_of`); it is
    kept so that consecutive scans reuse the same partitioning.
    """
    fn = {"sum": F.sum, "max": F.max}[agg]
    seq = list(seq_cols)
    # Carry: aggregate of all earlier chunks of the same sequence.
    per_chunk = df.groupBy(*seq, chunk_col).agg(fn(value_col).alias("__chunk_value"))
    earlier = Window.partitionBy(*seq).orderBy(chunk_col).rowsBetween(
        Window.unboundedPreceding, -1)
    carry = per_chunk.select(*seq, chunk_col,
                             fn("__chunk_value").over(earlier).alias("__carry"))
    within = Window.partitionBy(*seq, chunk_col).orderBy(pos_col).rowsBetween(
        Window.unboundedPreceding, 0 if inclusive else -1)
    local = df.withColumn("__local", fn(value_col).over(within))
    joined = local.join(carry, [*seq, chunk_col], "left")
    if agg == "sum":
        value = F.coalesce(F.col("__carry"), F.lit(0)) + F.coalesce(F.col("__local"), F.lit(0))
    else:
        value = F.greatest(F.col("__carry"), F.col("__local"))
    return joined.withColumn(out_col, value).drop("__local", "__carry")
