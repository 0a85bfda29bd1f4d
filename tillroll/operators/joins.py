"""Joins whose broadcast side has a measured size.

A dimension is broadcast only when its row count and byte estimate are known and
under the session's limit; otherwise the join is left to a shuffle, where adaptive
execution can still split skewed keys.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.session import broadcast_limit


@dataclass(frozen=True)
class SizedTable:
    """A DataFrame together with a measured row count and byte estimate."""

    df: DataFrame
    rows: int
    bytes: int

    def fits_broadcast(self) -> bool:
        limit = broadcast_limit(self.df.sparkSession)
        return limit > 0 and self.bytes <= limit


def row_bytes(df: DataFrame) -> Column:
    """Upper estimate of a row's bytes: string lengths, array contents, 8 bytes per value."""
    width = F.lit(0)
    for field in df.schema.fields:
        kind = field.dataType.simpleString()
        col = F.col(field.name)
        if kind == "string":
            part = F.coalesce(F.octet_length(col), F.lit(0)) + 8
        elif kind.startswith("array<"):
            text = F.array_join(col.cast("array<string>"), "")
            part = F.coalesce(F.octet_length(text) + F.size(col) * 8, F.lit(0)) + 8
        else:
            part = F.lit(8)
        width = width + part
    return width.cast("long")


def measure(df: DataFrame) -> SizedTable:
    """Count a small table and estimate its bytes in one pass."""
    row = df.agg(F.count(F.lit(1)), F.sum(row_bytes(df))).collect()[0]
    return SizedTable(df, int(row[0] or 0), int(row[1] or 0))


def null_safe_condition(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> Column:
    cond = None
    for c in cols:
        part = left[c].eqNullSafe(right[c])
        cond = part if cond is None else cond & part
    return cond


def join_sized(big: DataFrame, small: SizedTable, on: Sequence[str], *,
               null_safe: bool = True, how: str = "inner") -> DataFrame:
    """Join ``big`` to a measured table on ``on``; NULL matches NULL when ``null_safe``.

    The measured side is broadcast when it fits; the key columns appear once in the
    output, taken from ``big``.
    """
    right = small.df
    if small.fits_broadcast():
        right = F.broadcast(right)
    renamed = right
    for c in on:
        renamed = renamed.withColumnRenamed(c, f"__r_{c}")
    cond = None
    for c in on:
        lhs, rhs = big[c], renamed[f"__r_{c}"]
        part = lhs.eqNullSafe(rhs) if null_safe else (lhs == rhs)
        cond = part if cond is None else cond & part
    joined = big.join(renamed, cond, how)
    return joined.drop(*[f"__r_{c}" for c in on])
