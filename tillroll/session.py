"""Session-level settings the library reads: checkpoint folder and broadcast limits.

The caller owns the ``SparkSession``.  The library never changes its configuration,
except to point ``SparkContext`` at the checkpoint folder that the session names in
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import SparkSession

# Largest estimated size of a broadcast table where the session names no size in bytes.
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the reliable checkpoint folder, wiring it into SparkContext if needed.

    Uses the folder SparkContext already has, else ``spark.checkpoint.dir`` from the
    session, else a ``_checkpoints`` folder under the SQL warehouse, which a cluster
    keeps on shared storage.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = posixpath.join(warehouse, "_checkpoints")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def broadcast_limit(spark: SparkSession) -> int:
    """Bytes under which a side of proven size is broadcast; follows the session's threshold."""
    raw = spark.conf.get("spark.sql.autoBroadcastJoinThreshold", None)
    try:
        text = str(raw).strip().lower().removesuffix("b") if raw is not None else str(DEFAULT_BROADCAST_BYTES)
        unit = {"k": 1 << 10, "m": 1 << 20, "g": 1 << 30}.get(text[-1:])
        value = int(text[:-1]) * unit if unit else int(text)
    except ValueError:
        value = DEFAULT_BROADCAST_BYTES
    return max(value, 0)


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their tables when the caller names none.

    ``tillroll.output.dir`` if the session sets it, else ``tillroll`` under the SQL
    warehouse folder.
    """
    configured = spark.conf.get("tillroll.output.dir", None)
    if configured:
        return configured
    return posixpath.join(spark.conf.get("spark.sql.warehouse.dir"), "tillroll")
