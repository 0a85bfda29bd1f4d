"""Job output that is replaced as a whole: a folder for each version and a log of complete ones.

A job writes all its tables into a new folder and, when they are complete, adds one entry to
the log.  Readers open the version of the last entry.  A run that fails adds none, so the version
before stays current, and whoever still reads an older version can finish.

Superseded versions are listed, never deleted here: only the owner of the storage knows when
nobody reads them any more.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Callable
from typing import TypeVar

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOG_SCHEMA = "number bigint, version string, completed_at timestamp"
Result = TypeVar("Result")


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A Parquet table, or no rows if its folder does not exist yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def complete_versions(spark: SparkSession, place: str) -> DataFrame:
    """The log of complete versions at ``place``; the highest ``number`` is current."""
    return read_or_empty(spark, posixpath.join(place, "versions"), LOG_SCHEMA)


def current_version(spark: SparkSession, place: str) -> str | None:
    """Folder of the current version at ``place``, or None before the first complete run."""
    last = complete_versions(spark, place).orderBy(F.desc("number"), F.desc("version")).first()
    return posixpath.join(place, last["version"]) if last else None


def superseded_versions(spark: SparkSession, place: str) -> DataFrame:
    """Folders that newer versions have replaced, and since when: ``path``, ``superseded_at``."""
    log = complete_versions(spark, place)
    newer = log.alias("newer")
    older = log.alias("older").join(newer, F.expr(
        "struct(newer.number, newer.version) > struct(older.number, older.version)"))
    return older.groupBy("older.version").agg(F.min("newer.completed_at").alias("superseded_at")).select(
        F.concat(F.lit(place.rstrip("/") + "/"), "version").alias("path"), "superseded_at")


def replace_version(spark: SparkSession, place: str, build: Callable[[str], Result]) -> Result:
    """Let ``build`` write a new version into the folder it is given, then make it current."""
    version = f"version-{uuid.uuid4().hex}"
    result = build(posixpath.join(place, version))
    number = complete_versions(spark, place).agg(F.coalesce(F.max("number"), F.lit(0))).scalar()
    entry = spark.range(1).select((number + 1).alias("number"), F.lit(version).alias("version"),
                                  F.current_timestamp().alias("completed_at"))
    entry.coalesce(1).write.mode("append").parquet(posixpath.join(place, "versions"))
    return result
