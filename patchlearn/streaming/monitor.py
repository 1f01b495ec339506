"""Arrival monitor: scene patch deliveries per scene and hour of arrival.

Every micro-batch appends its own counts per scene, tumbling window of
``ingested_at``, patch and processing version. The report adds them up, so
rows count in their window however late they come, and no state is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from patchlearn.operators.appended import append_batch, stream_writer


def window_counts(deliveries: DataFrame, window: str = "1 hour") -> DataFrame:
    """Rows per scene, arrival window, patch and processing version."""
    return deliveries.groupBy(
        "scene_id", F.window("ingested_at", window).start.alias("window_start"), "patch_id", "processing_version",
    ).agg(F.count(F.lit(1)).alias("rows"))


def start_window_counts(deliveries: DataFrame, table_dir: str, checkpoint_path: str,
                        window: str = "1 hour", trigger: dict | None = None) -> StreamingQuery:
    """Start appending the counts of each micro-batch to the table at ``table_dir``."""
    def append(batch: DataFrame, batch_id: int) -> None:
        counts = window_counts(batch, window).withColumn("batch", F.lit(batch_id).cast("long"))
        append_batch(counts, table_dir, stream_writer(checkpoint_path))

    writer = deliveries.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(append)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def window_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per scene and window: rows, distinct patches and reprocessed rows.

    A row is reprocessed when its processing version is not the smallest
    delivered for its patch.
    """
    # A batch that ran twice left equal rows, told from others by its number and writer.
    counts = spark.read.parquet(table_dir).distinct()
    first_version = counts.groupBy("patch_id").agg(F.min("processing_version").alias("_v0"))
    joined = counts.join(first_version, "patch_id")
    return joined.groupBy("scene_id", "window_start").agg(
        F.sum("rows").alias("rows"),
        F.count_distinct("patch_id").alias("patches"),
        F.sum(F.when(F.col("processing_version") != F.col("_v0"), F.col("rows")).otherwise(0))
        .alias("reprocessed_rows"),
    )
