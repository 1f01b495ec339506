"""Annotator judgements of a patch's class.

Labels arrive with stray case and white space (including no-break spaces and
tabs); a judgement counts only when its normalised label is a known class.
Resubmitted judgements (same annotator, label and time under a new id) count
once. All reductions are keyed by ``patch_id`` and combine map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patchlearn.config import CLASS_NAMES
from patchlearn.session import table_in

# Leading and trailing Unicode white space (Java's White_Space property plus
# the separators Python also strips).
_EDGE_SPACE = r"^[\s\p{IsWhite_Space}\x1c-\x1f]+|[\s\p{IsWhite_Space}\x1c-\x1f]+$"


def read_reference_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_in(data_dir, "reference_labels"))


def normalise_label(label: Column) -> Column:
    """Trim Unicode white space and lower-case."""
    return F.lower(F.regexp_replace(label, _EDGE_SPACE, ""))


def valid_judgements(labels: DataFrame, classes: list[str] = CLASS_NAMES) -> DataFrame:
    """Judgements with a known normalised class; copies collapsed to one.

    Copies are equal in patch_id, annotator, normalised label and
    labelled_at; the highest label_id represents them.
    """
    norm = labels.select(
        "label_id", "patch_id", "annotator", "labelled_at",
        normalise_label(F.col("label")).alias("label"),
    ).where(F.col("label").isin(classes))
    return norm.groupBy("patch_id", "annotator", "label", "labelled_at").agg(
        F.max("label_id").alias("label_id")
    )


def merge_labels(judgements: DataFrame) -> DataFrame:
    """One current label per patch: the latest valid judgement wins (ties:
    highest label_id), with the number of distinct judgements and of those
    agreeing with the winner.

    Per (patch, label) counts come first, so the per-patch step sees at most
    one row per class whatever the number of judgements.
    """
    per_label = judgements.groupBy("patch_id", "label").agg(
        F.count(F.lit(1)).alias("_votes"),
        F.max_by(F.struct("annotator", "labelled_at", "label_id"),
                 F.struct("labelled_at", "label_id")).alias("_latest"),
    )
    order = F.struct(F.col("_latest.labelled_at"), F.col("_latest.label_id"))
    merged = per_label.groupBy("patch_id").agg(
        F.max_by(F.struct("label", "_latest", "_votes"), order).alias("_w"),
        F.sum("_votes").alias("judgements"),
    )
    return merged.select(
        "patch_id",
        F.col("_w.label").alias("label"),
        F.col("_w._latest.annotator").alias("annotator"),
        F.col("_w._latest.labelled_at").alias("labelled_at"),
        "judgements",
        F.col("_w._votes").alias("agreeing"),
    )
