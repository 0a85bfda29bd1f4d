"""What the corpus operators share: row keys, stored intermediate tables, bucket counts.

A row of a document table is known by ``doc`` (its id; a NULL id counts as the largest)
and ``twin`` (a hash of its text).  Rows that repeat an id with another text thus stay
apart, and rows that repeat both get the same result each.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import ensure_checkpoint_dir

NO_ID = 2 ** 63 - 1
KEY = ["doc", "twin"]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def quoted(name: str) -> str:
    """A column name that may hold dots or spaces, for use in ``F.col``."""
    return "`" + name.replace("`", "``") + "`"


def keyed_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                *more: Column) -> DataFrame:
    """Columns ``id`` (as given), ``doc``, ``twin`` and ``text`` (NULL: empty), then ``more``."""
    text = F.coalesce(F.col(quoted(text_col)).cast("string"), F.lit(""))
    doc = F.col(quoted(id_col)).cast("long")
    return docs.select(doc.alias("id"), F.coalesce(doc, F.lit(NO_ID)).alias("doc"),
                       F.xxhash64(text).alias("twin"), text.alias("text"), *more)


def texts_by_id(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *more: Column) -> DataFrame:
    """Like ``keyed_texts``, but ``twin`` is 0 throughout if no two rows share an id.

    Ids alone then tell rows apart, and zeros take next to no room in a shuffle.  Finding out
    shuffles the ids only.
    """
    texts = keyed_texts(docs, id_col, text_col, *more)
    if texts.groupBy("doc").count().where("count > 1").isEmpty():
        texts = texts.withColumn("twin", F.lit(0).cast("long"))
    return texts


def stored(df: DataFrame) -> DataFrame:
    """Write a table to the session's checkpoint folder and read it back.

    The folder is shared by all executors, so later steps neither repeat the work nor
    lose it with an executor.
    """
    spark = df.sparkSession
    path = posixpath.join(ensure_checkpoint_dir(spark), f"table-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def bucket_count(docs: DataFrame, text_col: str, bytes_per_bucket: int) -> int:
    """Number of hash buckets so that each holds the entries of so many text bytes."""
    total = docs.agg(F.sum(F.octet_length(F.col(quoted(text_col))).cast("long"))).first()[0]
    return int(total or 0) // bytes_per_bucket + 1
