"""Dense, repeatable numbering 1..N of a table's rows in a total order, without one task.

``row_number().over(Window.orderBy(...))`` moves every row into a single partition.
Here the rows are range-partitioned on the order columns and sorted within each
partition, then checkpointed so that the sampled range bounds are fixed.  Each row's
number is its position inside its partition plus the sizes of all earlier
partitions; the per-partition sizes form a table with one row per partition, which is
tiny and broadcast.  The result does not depend on partitioning or on the run as
long as the order columns form a total order (distinct rows ordered by all of their
columns do).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.joins import row_bytes
from tillroll.session import ensure_checkpoint_dir

_PID = "__numbering_part"
_POS = "__numbering_pos"


def _target_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def number_rows(df: DataFrame, order: Sequence[Column | str], id_col: str,
                partitions: int | None = None) -> tuple[DataFrame, int, int]:
    """Add ``id_col`` (bigint, 1..N, no gaps) in ``order``; returns (df, rows, bytes).

    ``order`` holds column names, which sort ascending with NULL first (strings by
    binary order), or ready sort orders such as ``F.col("x").desc()``.  The
    row count and an upper estimate of the table's bytes come from the same pass that
    sizes the partitions, so callers can decide on broadcasting without another job.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    sort_order = [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order]
    n = partitions or _target_partitions(df)
    ranged = df.repartitionByRange(n, *sort_order).sortWithinPartitions(*sort_order)
    # Reliable checkpoint: fixes the range bounds and survives executor loss.
    ranged = ranged.checkpoint(eager=True)

    width = row_bytes(df)
    positioned = ranged.select(
        "*",
        F.spark_partition_id().alias(_PID),
        (F.monotonically_increasing_id()
         - F.shiftleft(F.spark_partition_id().cast("long"), 33)).alias(_POS),
    )
    sizes = positioned.groupBy(_PID).agg(F.count(F.lit(1)).alias("n"),
                                         F.sum(width).alias("bytes"))
    prior = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        _PID, F.coalesce(F.sum("n").over(prior), F.lit(0)).alias("__numbering_offset"),
        "n", "bytes")
    stats = offsets.agg(F.sum("n"), F.sum("bytes")).collect()[0]
    rows, nbytes = int(stats[0] or 0), int(stats[1] or 0)

    numbered = (positioned.join(F.broadcast(offsets.select(_PID, "__numbering_offset")), _PID)
                .withColumn(id_col, F.col("__numbering_offset") + F.col(_POS) + 1)
                .drop(_PID, _POS, "__numbering_offset"))
    return numbered, rows, nbytes
