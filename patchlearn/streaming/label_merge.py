"""Keep the current reference label of each patch as judgements stream in.

Each micro-batch is merged like any other batch of judgements, see
``plans.labels.merge_judgements``: late judgements and copies of old ones
count as they would if all had come together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from patchlearn.operators.appended import stream_writer
from patchlearn.plans.labels import merge_judgements


def start_label_merge(judgements: DataFrame, table_dir: str, checkpoint_path: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Start merging judgements into the label table at ``table_dir``."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_judgements(batch, table_dir, stream_writer(checkpoint_path))

    writer = judgements.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(merge)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
