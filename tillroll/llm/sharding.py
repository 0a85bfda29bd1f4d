"""Deal documents over shards that are alike in bytes, tokens and rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.corpus import quoted, read_table, stored

DIMENSIONS = ["size", "tokens", "rows"]


def place_parcels(weights: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each parcel, heaviest first.

    ``weights`` has a row for each parcel and a column for each dimension.  A parcel goes where
    the dot product of its weights with what the shard still lacks is highest.
    """
    weights = weights / np.maximum(weights.sum(axis=0), 1) * shards
    lacking = np.ones((shards, weights.shape[1]))
    out = np.zeros(len(weights), np.int64)
    for parcel in np.argsort(-weights.max(axis=1), kind="stable"):
        out[parcel] = chosen = int(np.argmax(lacking @ weights[parcel]))
        lacking[chosen] -= weights[parcel]
    return out


def assign_shards(docs: DataFrame, shards: int, *, id_col: str = "doc_id", text_col: str = "text",
                  overhead: int = 16, parcels_per_shard: int = 256, rows_per_part: int = 50_000) -> DataFrame:
    """Give every row a shard from 0 to ``shards - 1`` and a place there.

    Rows with equal texts form a group and share a shard, unless the group alone outweighs
    a whole shard; then it is cut by a hash of the id.  Groups of over half a parcel's fair
    weight are placed each for itself and the others in hashed parcels.  However large the
    input, about seven times ``shards * parcels_per_shard`` parcels are placed at most.

    Returns ``id``, ``size`` (UTF-8 bytes of the text and ``overhead``), ``text_crc32``,
    ``shard`` and ``slot`` (without gaps from 0 in each shard).  A NULL text has no bytes.
    Other columns are not used.
    """
    text = F.coalesce(F.col(quoted(text_col)).cast("string"), F.lit(""))
    rows = stored(docs.select(
        F.col(quoted(id_col)).cast("long").alias("id"),
        (F.octet_length(text).cast("long") + overhead).alias("size"), F.crc32(text).alias("text_crc32"),
        F.size(F.split(text, r"\s+")).cast("long").alias("tokens"), F.xxhash64(text).alias("group")))
    total = rows.agg(F.sum("size"), F.sum("tokens"), F.count(F.lit(1))).first()
    if not total[2]:
        return rows.select("id", "size", "text_crc32", F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot"))
    parcels = shards * parcels_per_shard
    groups = rows.groupBy("group").agg(F.sum("size").alias("size"), F.sum("tokens").alias("tokens"),
                                       F.count(F.lit(1)).alias("rows"))
    weight = F.greatest(*(F.col(d) / float(t) for d, t in zip(DIMENSIONS, total)))
    # No more than 6 * parcels groups can pass this bound, so their list may be broadcast.
    large = (groups.where(weight > 0.5 / parcels)
             .select("group", F.when(weight > 1 / shards, F.ceil(weight * 2 * shards)).otherwise(1).alias("cuts")))
    placed = rows.join(F.broadcast(large), "group", "left").select(
        "id", "size", "text_crc32", "tokens", F.col("cuts").isNotNull().alias("alone"),
        F.when(F.col("cuts").isNull(), F.pmod("group", F.lit(parcels))).otherwise(F.col("group")).alias("parcel"),
        F.coalesce(F.pmod(F.xxhash64("id"), F.col("cuts")), F.lit(0)).alias("cut"))
    keys = ["alone", "parcel", "cut"]
    found = (placed.groupBy(*keys).agg(F.sum("size").alias("size"), F.sum("tokens").alias("tokens"),
                                       F.count(F.lit(1)).alias("rows")).orderBy(*keys).toPandas())
    found["shard"] = place_parcels(found[DIMENSIONS].to_numpy(float), shards)
    homes = docs.sparkSession.createDataFrame(found[[*keys, "shard"]], "alone boolean, parcel long, cut long, shard int")
    # Rows are numbered in many small parts of each shard, which follow one another.
    parts = int(total[2]) // (shards * rows_per_part) + 1
    dealt = (placed.join(F.broadcast(homes), keys)
             .withColumn("part", F.pmod(F.xxhash64("id", "text_crc32"), F.lit(parts))))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    begins = (dealt.groupBy("shard", "part").agg(F.count(F.lit(1)).alias("n"))
              .select("shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("begin")))
    place = F.row_number().over(Window.partitionBy("shard", "part").orderBy("id", "text_crc32"))
    return (dealt.withColumn("place", place).join(begins, ["shard", "part"])
            .select("id", "size", "text_crc32", "shard", (F.col("begin") + F.col("place") - 1).alias("slot")))


def shard_report(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and place of every document, for forty shards of nearly equal bytes."""
    placed = assign_shards(read_table(spark, folder, "documents"), 40)
    return placed.select(F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         "slot", F.lit(None).cast("int").alias("grown_shard"))
