"""Delivery sessions: rows of a scene that arrive without a long pause.

Every micro-batch appends counts per scene, patch and time slot. A slot is as
long as the longest pause within a session, so its rows always belong
together, and sessions follow from the few slots of a scene. They are worked
out when the table is read: late rows join the sessions they belong to, a
session may last any time, and the stream keeps no state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from patchlearn.operators.appended import append_batch, stream_writer

GAP_SECONDS = 3600


def slot_counts(deliveries: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Rows, first and last arrival per scene, time slot and patch."""
    time = F.unix_micros("ingested_at")
    slot = time - F.pmod(time, F.lit(gap_seconds * 1_000_000))
    return deliveries.groupBy("scene_id", slot.alias("slot"), "patch_id").agg(
        F.count("*").alias("rows"), F.min("ingested_at").alias("first"), F.max("ingested_at").alias("last"))


def sessions(counts: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """One row per scene and session: start, end, rows and distinct patches.

    A session ends when more than ``gap_seconds`` pass without a row.
    """
    in_order = Window.partitionBy("scene_id").orderBy("slot")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    slots = counts.groupBy("scene_id", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    numbered = slots.withColumn("_new", F.when(pause > gap_seconds * 1_000_000, 1).otherwise(0)).select(
        "scene_id", "slot", F.sum("_new").over(in_order).alias("session"))
    return counts.join(numbered, ["scene_id", "slot"]).groupBy("scene_id", "session").agg(
        F.min("first").alias("session_start"), F.max("last").alias("session_end"), F.sum("rows").alias("rows"),
        F.count_distinct("patch_id").alias("patches")).drop("session")


def start_session_counts(deliveries: DataFrame, table_dir: str, checkpoint_path: str,
                         gap_seconds: int = GAP_SECONDS, trigger: dict | None = None) -> StreamingQuery:
    """Start appending the slot counts of each micro-batch to the table at ``table_dir``."""
    def append(batch: DataFrame, batch_id: int) -> None:
        counts = slot_counts(batch, gap_seconds).withColumn("batch", F.lit(batch_id).cast("long"))
        append_batch(counts, table_dir, stream_writer(checkpoint_path))

    writer = deliveries.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(append)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def delivery_sessions(spark: SparkSession, table_dir: str, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """The sessions of all deliveries counted in the table at ``table_dir``."""
    # A batch that ran twice left equal rows, told from others by its number and writer.
    return sessions(spark.read.parquet(table_dir).distinct(), gap_seconds)
