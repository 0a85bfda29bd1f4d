"""Key and JSON value of a key-value record, as column expressions (no Python per row)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def record_key(prefix: str, key_cols: Sequence[str]) -> Column:
    """``prefix:value`` (several key columns are joined by ``:``); NULL when a key part is NULL.

    Integer keys print as plain decimal digits.
    """
    parts = [F.col(c).cast("string") for c in key_cols]
    key = F.concat(F.lit(prefix + ":"), *_interleave(parts, F.lit(":")))
    return key


def _interleave(parts: list[Column], sep: Column) -> list[Column]:
    out: list[Column] = []
    for i, p in enumerate(parts):
        if i:
            out.append(sep)
        out.append(p)
    return out


def json_value(columns: Sequence[str]) -> Column:
    """The row as a JSON object with NULL fields kept as ``null`` and decimals as numbers."""
    return F.to_json(F.struct(*[F.col(c) for c in columns]),
                     {"ignoreNullFields": "false"})
