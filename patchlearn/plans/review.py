"""Jobs that point reviewers to what deserves a look: odd patches and sites that changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patchlearn.config import FEATURES
from patchlearn.operators.change_points import change_points
from patchlearn.operators.class_distance import fit_class_distance, rare_distances
from patchlearn.operators.nearest import nearest_rows
from patchlearn.plans.scene import current_valid_patches, doubtful_patches, site_share_trend
from patchlearn.plans.training import load_labelled

OUTLIER_SHARE = 0.001


def site_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months in which a site's land cover shifted lastingly, such as by a flood or new buildings."""
    return change_points(site_share_trend(spark, data_dir))


def scene_outlier_patches(spark: SparkSession, data_dir: str, limit: float = OUTLIER_SHARE) -> DataFrame:
    """Patches farther from every trained class than all but ``limit`` of the training rows are from their own."""
    data = load_labelled(spark, data_dir)
    model = fit_class_distance(data.rows, data.labels)
    training = model.measure(data.rows.select("string_label", *FEATURES)).select(F.element_at(
        "distances", F.array_position(F.array(*map(F.lit, model.labels)), F.col("string_label")).cast("int")).alias("distance"))
    patches = model.measure(current_valid_patches(spark, data_dir)).withColumn("distance", F.array_min("distances")).select(
        "patch_id", "scene_id",
        F.get(F.array(*map(F.lit, model.labels)), F.array_position("distances", F.col("distance")).cast("int") - 1).alias("nearest_label"),
        "distance")
    return rare_distances(patches, training, limit)


def similar_training_rows(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` training rows most similar to each patch that the random forest is unsure about.

    Features are compared in standard deviations of the training rows; one that
    never varies is ignored. Equal training rows of a class count once.
    """
    data = load_labelled(spark, data_dir)
    spread = data.rows.agg(*[F.stddev_samp(F.col(f).cast("double")).alias(f) for f in FEATURES]).first()
    point = F.array(*[F.col(f).cast("double") / F.lit(spread[f]) for f in FEATURES if spread[f]]).alias("point")
    if not any(spread):
        point = F.array(F.lit(0.0)).alias("point")
    examples = data.rows.groupBy("string_label", *FEATURES).agg(F.min("line_id").alias("id"))
    patches = doubtful_patches(spark, data_dir, data).select(F.col("patch_id").alias("id"), point)
    found = nearest_rows(patches, examples.select("id", point), k)
    labels = data.rows.select("line_id", "string_label")
    return found.withColumnsRenamed({"query": "patch_id", "id": "line_id"}).join(labels, "line_id").select(
        "patch_id", "rank", "line_id", "string_label", "distance")
