"""Running per-scene class counts while scene patch deliveries stream in.

Each micro-batch adds its deliveries' predictions to the per-patch prediction
table, like any other batch. The shares count the newest delivery of every
patch, so late rows, copies and patches that move to another scene are right
whatever order they come in, and the stream keeps no state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from patchlearn.operators.appended import stream_writer
from patchlearn.operators.models import FittedModel
from patchlearn.operators.shares import class_shares
from patchlearn.plans.scene import current_predictions, upsert_predictions


def start_scene_shares(deliveries: DataFrame, model: FittedModel, table_dir: str,
                       checkpoint_path: str, trigger: dict | None = None) -> StreamingQuery:
    """Start keeping the prediction table at ``table_dir`` current."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        upsert_predictions(batch, model, table_dir, stream_writer(checkpoint_path))

    writer = deliveries.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(apply)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def scene_shares(spark: SparkSession, table_dir: str) -> DataFrame:
    """Current counts with each class's whole percentage of its scene."""
    valid = current_predictions(spark, table_dir).where("predicted_label IS NOT NULL")
    return class_shares(valid, by=["scene_id"]).select("scene_id", "predicted_label", "count", "percentage")
