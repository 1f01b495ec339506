"""Score scene patch deliveries as they arrive.

Every micro-batch appends one prediction per delivery (patch_id,
processing_version, ingested_at) it holds, scored by a model fitted before
the stream starts. A delivery that comes again in a later micro-batch, however
late, is left out when the table is read; nothing is dropped by age.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from patchlearn.operators.appended import append_batch, newest_per_key, stream_writer
from patchlearn.operators.models import FittedModel
from patchlearn.plans.scene import scored_deliveries
from patchlearn.sources.scene_patches import delivery_order

DELIVERY_KEY = ["patch_id", "processing_version", "ingested_at"]
SCORED_COLUMNS = ["patch_id", "scene_id", "processing_version", "ingested_at", "valid",
                  "predicted_label"]


def start_scene_scoring(deliveries: DataFrame, model: FittedModel, table_dir: str,
                        checkpoint_path: str, trigger: dict | None = None) -> StreamingQuery:
    """Start appending one prediction per delivery to the table at ``table_dir``."""
    def append(batch: DataFrame, batch_id: int) -> None:
        ordered = batch.withColumn("_order", delivery_order(batch))
        unique = newest_per_key(ordered, DELIVERY_KEY, F.col("_order"))
        append_batch(scored_deliveries(model, unique).select(*SCORED_COLUMNS, "_order"), table_dir,
                     stream_writer(checkpoint_path))

    writer = deliveries.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(append)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def predictions(spark: SparkSession, table_dir: str) -> DataFrame:
    """One prediction per delivery. Of different rows under one key, the valid one
    counts, then the one with the larger values."""
    rows = spark.read.parquet(table_dir)
    return newest_per_key(rows, DELIVERY_KEY, F.col("_order")).select(*SCORED_COLUMNS)
