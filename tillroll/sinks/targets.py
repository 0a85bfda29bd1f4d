"""Report targets and the writers that replace one table, collection, label or prefix.

A :class:`Target` is a Spark data source format with its options.  Database targets
name their connector format (JDBC, Cassandra, MongoDB, Neo4j, Redis); the connector
jars come with the cluster.  A target with a ``folder`` writes files instead, one
sub-folder per published name, which is how results survive without any database.
Every write replaces what was there before (overwrite mode).
"""

from __future__ import annotations

import posixpath
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Target:
    """A write destination: data source ``format`` and ``options``, or files under ``folder``.

    ``name_option`` is the option that carries the published name for a database
    format (``dbtable`` for JDBC, ``table`` for Cassandra, ``collection`` for MongoDB,
    ``labels`` for Neo4j, ``table`` for Redis).
    """

    format: str
    options: dict[str, str] = field(default_factory=dict)
    folder: str | None = None
    name_option: str = "dbtable"
    name_template: str = "{name}"

    def is_files(self) -> bool:
        return self.folder is not None

    def location(self, name: str) -> str:
        if self.folder is None:
            raise ValueError("not a file target")
        return posixpath.join(self.folder, name)


def file_target(folder: str, fmt: str = "parquet") -> Target:
    """Files of ``fmt`` under ``folder``; one sub-folder per published name."""
    return Target(format=fmt, folder=folder)


def write(df: DataFrame, target: Target, name: str, extra: dict[str, str] | None = None) -> None:
    """Replace ``name`` at ``target`` with the rows of ``df``."""
    writer = df.write.mode("overwrite").format(target.format).options(**target.options)
    if extra:
        writer = writer.options(**extra)
    if target.is_files():
        writer.save(target.location(name))
    else:
        writer.option(target.name_option, target.name_template.format(name=name)).save()


def read_back(spark: SparkSession, target: Target, name: str) -> DataFrame:
    """Read a published name back (file targets, or any format that can be read)."""
    reader = spark.read.format(target.format).options(**target.options)
    if target.is_files():
        return reader.load(target.location(name))
    return reader.option(target.name_option, target.name_template.format(name=name)).load()
