"""Groups of rows that are linked directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import ensure_checkpoint_dir


def linked_groups(links: DataFrame) -> DataFrame:
    """For each linked node, the smallest one that it reaches: ``node`` and ``group``.

    ``links`` has two columns ``a`` and ``b`` of one type; direction and repeats do not matter.  In every
    round each node takes the smallest group among its neighbours and then the group of that
    group's first node, so that long chains need few rounds.
    """
    ensure_checkpoint_dir(links.sparkSession)
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = both.distinct().checkpoint()
    groups = both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("group"))
    while True:
        around = (both.join(groups, F.col("b") == F.col("node")).groupBy(F.col("a").alias("node"))
                  .agg(F.min("group").alias("near")))
        nearer = groups.join(around, "node").select("node", "group", F.least("group", "near").alias("near"))
        jump = groups.select(F.col("node").alias("near"), F.col("group").alias("far"))
        moved = nearer.join(jump, "near").select(
            "node", F.least("near", "far").alias("group"), (F.least("near", "far") < F.col("group")).alias("moved")).checkpoint()
        groups = moved.select("node", "group")
        if moved.where("moved").isEmpty():
            return groups
