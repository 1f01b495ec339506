"""Session-level helpers: where to write tables and checkpoints.

Jobs never pick a machine-local folder on a cluster. They read the shared
folder the cluster names in ``spark.checkpoint.dir``; only a local-mode
session without that setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_RUN_ID = uuid.uuid4().hex[:12]


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up when missing in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster"
            )
        configured = tempfile.mkdtemp(prefix="patchlearn-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def output_root(spark: SparkSession) -> str:
    """Folder for the tables written by this process.

    ``spark.patchlearn.outputDir`` wins when set; otherwise tables go to a
    per-process folder below the checkpoint folder, so two runs never write
    over each other.
    """
    configured = spark.conf.get("spark.patchlearn.outputDir", None)
    if configured:
        return configured.rstrip("/")
    base = checkpoint_root(spark).rstrip("/")
    # getCheckpointDir appends a per-application folder; keep tables beside it.
    return f"{base}/patchlearn-tables-{_RUN_ID}"


def table_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique location for one written table."""
    return f"{output_root(spark)}/{name}-{uuid.uuid4().hex[:8]}"


def write_table(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    mode: str = "errorifexists",
) -> DataFrame:
    """Write ``df`` as Parquet and return the table read back from storage.

    Reading back cuts the lineage: later actions start from the written
    files, which also survive the loss of executors.
    """
    writer = df.write.mode(mode).format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    spark = df.sparkSession
    # Read with the written schema, so partition columns keep their types,
    # and restore the column order that partitioning moves.
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def write_report(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "errorifexists") -> None:
    """Write a result table in any Spark format (parquet, csv with header, json)."""
    writer = df.write.mode(mode).format(fmt)
    if fmt == "csv":
        writer = writer.option("header", True)
    writer.save(path)


def table_in(data_dir: str, name: str) -> str:
    """Path of a Parquet table called ``name`` in ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")


def materialize_small(df: DataFrame) -> DataFrame:
    """Compute a small result now and keep it cached.

    Only for results bounded by models x classes (metrics, comparisons), so
    the inputs they were computed from can be released afterwards.
    """
    df = df.cache()
    df.count()
    return df
