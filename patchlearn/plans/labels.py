"""Reference-label jobs: the current label of each patch, disagreements,
coverage of scenes, and extra training rows from labelled scene patches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patchlearn.config import CLASS_NAMES, FEATURES
from patchlearn.operators import consensus
from patchlearn.operators.appended import append_batch
from patchlearn.plans.quality import DELIVERY_ORDER_SQL, LATEST_PATCHES_SQL
from patchlearn.session import table_path, write_table
from patchlearn.sources import reference_labels as rl
from patchlearn.sources import scene_patches as sp


def merged_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current merged label of every labelled patch (not written)."""
    return rl.merge_labels(rl.valid_judgements(rl.read_reference_labels(spark, data_dir)))


def merge_judgements(judgements: DataFrame, table_dir: str, writer: str | None = None) -> None:
    """Merge a batch of judgements into the label table at ``table_dir``.

    The table keeps the valid judgements of all batches; a label follows from
    all those of its patch when it is read. So the order of batches, repeated
    rows and several writers at once make no difference, and a batch costs no
    more when the table is large.
    """
    append_batch(rl.valid_judgements(judgements), table_dir, writer)


def current_labels(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current label of each patch in the table at ``table_dir``."""
    return rl.merge_labels(rl.valid_judgements(spark.read.parquet(table_dir)))


def reference_label_merge(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge all judgements into the label table by ``patch_id`` and return it.

    ``table_dir`` is the table to merge into (none: start a new one).
    """
    table_dir = table_dir or table_path(spark, "current_labels")
    merge_judgements(rl.read_reference_labels(spark, data_dir), table_dir)
    return current_labels(spark, table_dir)


def annotator_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each annotator's judgements match the merged label of the patch.

    Judgements are normalised and de-duplicated as in the merge; each is
    compared with its patch's current merged label (one row per patch, so
    the join never multiplies rows). Per annotator: judgements, patches,
    matching judgements and their share.
    """
    judged = rl.valid_judgements(rl.read_reference_labels(spark, data_dir))
    merged = merged_labels(spark, data_dir).select("patch_id", F.col("label").alias("_merged"))
    return judged.join(merged, "patch_id").groupBy("annotator").agg(
        F.count(F.lit(1)).alias("judgements"),
        F.count_distinct("patch_id").alias("patches"),
        F.count_if(F.col("label") == F.col("_merged")).alias("matching"),
    ).withColumn("match_share", F.col("matching") / F.col("judgements"))


def annotator_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most probable class of each judged patch, trusting annotators by their estimated error rates.

    The error rates are written beside the labels, as ``annotator_error_rates``.
    """
    judged = rl.valid_judgements(rl.read_reference_labels(spark, data_dir))
    labels, error_rates = consensus.annotator_consensus(judged, CLASS_NAMES)
    write_table(error_rates, table_path(spark, "annotator_error_rates"))
    return labels


def label_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patches whose annotators disagree, with votes per label."""
    judged = rl.valid_judgements(rl.read_reference_labels(spark, data_dir))
    per_label = judged.groupBy("patch_id", "label").agg(
        F.count(F.lit(1)).alias("votes"),
        F.count_distinct("annotator").alias("annotators"),
        F.min("labelled_at").alias("first_at"),
        F.max("labelled_at").alias("last_at"),
    )
    # At most one row per class meets in each patch's window.
    labels_of_patch = F.count(F.lit(1)).over(Window.partitionBy("patch_id"))
    return per_label.withColumn("_labels", labels_of_patch).where("_labels >= 2").drop("_labels")


def reference_label_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current patches per scene with and without a merged label, by class."""
    current = sp.latest_patches(sp.read_scene_patches(spark, data_dir),
                                ["patch_id", "scene_id", "ingested_at", "processing_version"])
    labelled = current.join(merged_labels(spark, data_dir).select("patch_id", "label"),
                            "patch_id", "left")
    counts = labelled.groupBy("scene_id", "label").agg(F.count(F.lit(1)).alias("patches"))
    return counts.withColumn(
        "share", F.col("patches") / F.sum("patches").over(Window.partitionBy("scene_id"))
    )


def training_from_reference_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid current scene patches that carry a merged label, as training rows."""
    valid = sp.valid_latest_patches(sp.read_scene_patches(spark, data_dir))
    labels = merged_labels(spark, data_dir)
    return valid.join(labels, "patch_id").select(
        "patch_id", "scene_id", F.col("label").alias("string_label"),
        (F.col("agreeing") / F.col("judgements")).alias("agreement"), *FEATURES,
    )


# Reference SQL (DuckDB dialect) for the exactly defined label jobs.

VALID_JUDGEMENTS_SQL = r"""
normalised AS (
  SELECT label_id, patch_id, annotator, labelled_at,
         lower(regexp_replace(label, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS label
  FROM reference_labels),
judged AS (
  SELECT patch_id, annotator, label, labelled_at, max(label_id) AS label_id
  FROM normalised
  WHERE label IN ('alongside', 'building', 'road', 'vegetation', 'water')
  GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY patch_id ORDER BY labelled_at DESC, label_id DESC) AS rn,
         count(*) OVER (PARTITION BY patch_id) AS judgements,
         count(*) OVER (PARTITION BY patch_id, label) AS votes
  FROM judged),
merged AS (
  SELECT patch_id, label, annotator, labelled_at, judgements, votes AS agreeing
  FROM ranked WHERE rn = 1)
"""

REFERENCE_LABEL_MERGE_SQL = f"WITH {VALID_JUDGEMENTS_SQL} SELECT * FROM merged"

LABEL_DISAGREEMENT_SQL = f"""WITH {VALID_JUDGEMENTS_SQL},
per_label AS (
  SELECT patch_id, label, count(*) AS votes, count(DISTINCT annotator) AS annotators,
         min(labelled_at) AS first_at, max(labelled_at) AS last_at
  FROM judged GROUP BY 1, 2)
SELECT * FROM per_label
WHERE patch_id IN (SELECT patch_id FROM per_label GROUP BY 1 HAVING count(*) >= 2)"""

REFERENCE_LABEL_COVERAGE_SQL = f"""WITH {VALID_JUDGEMENTS_SQL},
cur AS (
  SELECT patch_id, scene_id FROM (
    SELECT *, row_number() OVER (PARTITION BY patch_id ORDER BY {DELIVERY_ORDER_SQL}) AS rn
    FROM scene_patches) WHERE rn = 1),
counts AS (
  SELECT scene_id, m.label, count(*) AS patches
  FROM cur LEFT JOIN merged m USING (patch_id) GROUP BY 1, 2)
SELECT *, patches / sum(patches) OVER (PARTITION BY scene_id) AS share FROM counts"""

TRAINING_FROM_REFERENCE_LABELS_SQL = f"""WITH {VALID_JUDGEMENTS_SQL}, {LATEST_PATCHES_SQL}
SELECT l.patch_id, l.scene_id, m.label AS string_label, m.agreeing / m.judgements AS agreement,
       {", ".join("l." + f for f in FEATURES)}
FROM latest l JOIN merged m USING (patch_id) WHERE l.valid"""

ANNOTATOR_RELIABILITY_SQL = f"""WITH {VALID_JUDGEMENTS_SQL}
SELECT j.annotator, count(*) AS judgements, count(DISTINCT j.patch_id) AS patches,
       count(*) FILTER (WHERE j.label = m.label) AS matching,
       count(*) FILTER (WHERE j.label = m.label) / count(*) AS match_share
FROM judged j JOIN merged m USING (patch_id) GROUP BY j.annotator"""
