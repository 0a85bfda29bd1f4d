"""Which items occur together in the same baskets most often.

A basket of ``k`` items holds ``k * k`` pairs.  For usual baskets they are written out, and Spark
adds them up before the shuffle.  A few baskets may hold nearly every item.  Those are cut into
slices of one block of items each, and two slices at a time are counted in a matrix of fixed size.
No task sees a whole large basket, and its pairs never become rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.joins import SizedTable, join_sized
from tillroll.operators.numbering import number_rows

LARGEST_BLOCK = 2048
USUAL_BASKET = 200
FOUND = "item bigint, companion bigint, common bigint"


def count_block(block: int, k: int) -> Callable:
    """Task: the ``k`` best companions from one block of items, for each item of another."""

    def count(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        home, other = (part.as_py() for part in key)
        together = np.zeros((block, block), np.int64)
        for batch in batches:
            ours, theirs = batch.column("ours"), batch.column("theirs")
            single = batch.column("baskets").to_numpy(zero_copy_only=False)
            counted = np.flatnonzero(single > 0)
            np.add.at(together, (ours.take(pa.array(counted)).flatten().to_numpy(),
                                 theirs.take(pa.array(counted)).flatten().to_numpy()), single[counted])
            for row in np.flatnonzero(single == 0).tolist():
                together[np.ix_(ours[row].values.to_numpy(), theirs[row].values.to_numpy())] += 1
        if home == other:
            np.fill_diagonal(together, 0)
        # Highest count first, then the item that comes first.
        order = together * block + np.arange(block - 1, -1, -1)
        kept = min(k, block)
        best = np.argpartition(-order, kept - 1, axis=1)[:, :kept]
        item = np.repeat(np.arange(block), kept)
        best = best.ravel()
        common = together[item, best]
        found = common > 0
        yield pa.RecordBatch.from_arrays(
            [pa.array(item[found] + home * block), pa.array(best[found] + other * block), pa.array(common[found])],
            names=["item", "companion", "common"])

    return count


def top_companions(baskets: DataFrame, basket: str, item: str, k: int) -> DataFrame:
    """For each item, the ``k`` other items that share the most baskets with it.

    ``baskets`` has one row for each item in a basket; repeats count once and rows with a NULL
    are left out.  Returns ``item``, ``position`` (from 1), ``companion``, ``common`` (baskets with
    both) and ``baskets`` (those with the item).  Equal counts are ordered by the companion,
    ascending.  Items without any companion are absent.
    """
    spark = baskets.sparkSession
    pairs = baskets.select(F.col(basket).alias("basket"), F.col(item).alias("item")).dropna().distinct()
    items = pairs.groupBy("item").agg(F.count(F.lit(1)).alias("baskets"))
    numbered, rows, size = number_rows(items, ["item"], "number")
    items = SizedTable(numbered.withColumn("number", F.col("number") - 1), rows, size)

    # Enough blocks to keep all tasks busy, and small enough for a matrix of two in memory.
    least = math.isqrt(int(spark.conf.get("spark.sql.shuffle.partitions"))) + 1
    block = max(1, min(LARGEST_BLOCK, -(-rows // least)))
    blocks = -(-rows // block)
    slices = (join_sized(pairs, items, ["item"], null_safe=False)
              .groupBy("basket", F.floor(F.col("number") / block).alias("block"))
              .agg(F.collect_list(F.col("number").cast("int")).alias("items"))
              .withColumn("held", F.sum(F.size("items")).over(Window.partitionBy("basket"))))
    slices = slices.checkpoint()

    usual = slices.where(F.col("held") <= USUAL_BASKET).groupBy("basket").agg(
        F.flatten(F.collect_list("items")).alias("items"))
    counted = (usual.select("items", F.explode("items").alias("a")).select("a", F.explode("items").alias("b"))
               .where("a < b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("baskets")))
    both_ways = F.explode(F.array(F.struct(F.col("a"), F.col("b")), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
    counted = counted.select(both_ways.alias("pair"), "baskets").select(
        F.floor(F.col("pair.a") / block).alias("home"), F.floor(F.col("pair.b") / block).alias("other"),
        F.array(F.col("pair.a") % block).alias("ours"), F.array(F.col("pair.b") % block).alias("theirs"), "baskets")

    # Each slice of a large basket meets the others of that basket two by two, in tasks of their own.
    large = (slices.where(F.col("held") > USUAL_BASKET).repartition("basket", "block")
             .select("basket", "block", F.transform("items", lambda n: n % block).alias("items"),
                     F.explode(F.expr(f"sequence(0L, {max(blocks - 1, 0)}L)")).alias("partner")))
    nothing = F.lit(None).cast("array<int>")
    halves = large.select("basket", F.col("block").alias("home"), F.col("partner").alias("other"),
                          F.col("items").alias("ours"), nothing.alias("theirs")).unionByName(
        large.select("basket", F.col("partner").alias("home"), F.col("block").alias("other"),
                     nothing.alias("ours"), F.col("items").alias("theirs")))
    met = (halves.groupBy("basket", "home", "other")
           .agg(F.first("ours", True).alias("ours"), F.first("theirs", True).alias("theirs"))
           .where("ours is not null and theirs is not null")
           .select("home", "other", "ours", "theirs", F.lit(0).cast("long").alias("baskets")))

    found = counted.unionByName(met).groupBy("home", "other").applyInArrow(count_block(block, k), FOUND)
    order = Window.partitionBy("item").orderBy(F.desc("common"), "companion")
    best = found.withColumn("position", F.row_number().over(order)).where(F.col("position") <= k)
    named = lambda number, *columns: SizedTable(
        items.df.select(F.col("number").alias(number), *columns), rows, size)
    best = join_sized(best.withColumnsRenamed({"item": "a", "companion": "b"}),
                      named("a", "item", "baskets"), ["a"], null_safe=False)
    best = join_sized(best, named("b", F.col("item").alias("companion")), ["b"], null_safe=False)
    return best.select("item", "position", "companion", "common", "baskets")
