"""Parquet tables that batches only ever append to.

Every writer, such as a stream or one run of a job, has a partition of its
own, so writers never get in each other's way. A batch that runs again after a
failure appends its rows again. Readers give the same result either way,
because they take the newest row per key or distinct rows.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def stream_writer(checkpoint_path: str) -> str:
    """The writer name of a stream: the same after every restart from its checkpoint."""
    return f"stream-{hashlib.sha256(checkpoint_path.encode()).hexdigest()[:16]}"


def append_batch(rows: DataFrame, table_dir: str, writer: str | None = None) -> None:
    """Append ``rows`` to the table at ``table_dir``, in the partition of ``writer`` (none: a new one)."""
    writer = writer or f"run-{uuid.uuid4().hex}"
    rows.write.mode("append").parquet(f"{table_dir.rstrip('/')}/writer={writer}")


def newest_per_key(rows: DataFrame, key: str | list[str], order: Column) -> DataFrame:
    """For each key, the row with the largest ``order`` (all columns kept)."""
    keys = [key] if isinstance(key, str) else list(key)
    carried = [c for c in rows.columns if c not in keys]
    best = rows.groupBy(*keys).agg(F.max_by(F.struct(*carried), order).alias("_row"))
    return best.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in carried]).select(*rows.columns)
