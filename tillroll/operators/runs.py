"""Runs of equal values in ordered sequences of any length.

A window over a whole sequence would hold it in one task.  Here the rows are ranged over the
partitions in order, so a long sequence is cut into chunks.  Runs are found inside each chunk.
Only the first and the last run of a chunk can go on in another one, and these few are joined
afterwards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import ensure_checkpoint_dir


def equal_runs(df: DataFrame, sequence: str, order: str, value: str,
               partitions: int | None = None) -> DataFrame:
    """The longest runs of equal ``value`` in each ``sequence``, ordered by ``order`` and ``value``.

    Returns one row for each run: ``sequence`` and ``value`` under their own names, ``first`` (the
    ``order`` of its first row), ``next_first`` (that of the next run, NULL for the last), ``before``
    (the value of the run before, NULL for the first) and ``rows``.  None of the three columns
    may hold a NULL; repeated rows count.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Equal rows become one, so that a crowd of them cannot fill a partition.
    points = df.groupBy(F.col(sequence).alias("seq"), F.col(order).alias("at"), F.col(value).alias("value")).agg(
        F.count(F.lit(1)).alias("rows"))
    # The checkpoint fixes the sampled range bounds, should a task run again.
    points = (points.repartitionByRange(parts, "seq", "at", "value").checkpoint()
              .withColumn("chunk", F.spark_partition_id()))

    chunk = Window.partitionBy("seq", "chunk").orderBy("at", "value")
    runs = (points.withColumn("new", (~F.col("value").eqNullSafe(F.lag("value").over(chunk))).cast("int"))
            .withColumn("run", F.sum("new").over(chunk.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("seq", "chunk", "run")
            .agg(F.first("value").alias("value"), F.min("at").alias("first"), F.sum("rows").alias("rows")))
    place = Window.partitionBy("seq", "chunk").orderBy("run")
    runs = runs.select("*", F.lead("first").over(place).alias("next_first"),
                       F.lag("value").over(place).alias("before"))

    # At most two rows for each chunk of a sequence.
    edges = runs.where("next_first is null or before is null")
    along = Window.partitionBy("seq").orderBy("chunk", "run")
    goes_on = (F.lag("chunk").over(along) < F.col("chunk")) & (F.lag("value").over(along) == F.col("value"))
    joined = (edges.withColumn("new", (~F.coalesce(goes_on, F.lit(False))).cast("int"))
              .withColumn("whole", F.sum("new").over(along.rowsBetween(Window.unboundedPreceding, 0)))
              .groupBy("seq", "whole")
              .agg(F.first("value").alias("value"), F.min("first").alias("first"), F.sum("rows").alias("rows"),
                   F.max_by("next_first", F.struct("chunk", "run")).alias("next_first"),
                   F.min_by("before", F.struct("chunk", "run")).alias("before")))
    wholes = Window.partitionBy("seq").orderBy("whole")
    joined = (joined.withColumn("next_first", F.coalesce("next_first", F.lead("first").over(wholes)))
              .withColumn("before", F.coalesce("before", F.lag("value").over(wholes))))
    names = ["seq", "value", "first", "next_first", "before", "rows"]
    inner = runs.where("next_first is not null and before is not null")
    return (inner.select(*names).unionByName(joined.select(*names))
            .withColumnsRenamed({"seq": sequence, "value": value}))
