"""Jobs over raw pixel patches: completeness checks, GLCM texture features,
and a classifier trained on features computed from labelled pixel patches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patchlearn.config import FEATURES, SEED
from patchlearn.functions.validity import finite_non_negative
from patchlearn.operators import features as feat
from patchlearn.operators import glcm, models, splits
from patchlearn.operators.shares import class_shares
from patchlearn.plans.labels import merged_labels
from patchlearn.session import materialize_small, table_in, table_path, write_table

GLCM_COLUMNS = ["patch_id", "scene_id", "pair_count", *FEATURES]


def read_pixels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_in(data_dir, "patch_pixels"))


def glcm_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight horizontal-neighbour texture features of every pixel patch."""
    tex = glcm.patch_textures(read_pixels(spark, data_dir), glcm.HORIZONTAL)
    return tex.select(*GLCM_COLUMNS)


def glcm_feature_extraction(spark: SparkSession, data_dir: str, write: bool = True) -> DataFrame:
    """Compute texture features per patch and write them under the scene-patch
    feature names, ready to be scored like delivered scene patches."""
    out = glcm_features(spark, data_dir)
    if write:
        return write_table(out, table_path(spark, "glcm_features"))
    return out


def glcm_directional_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and range over four neighbour directions of five texture measures."""
    tex = glcm.patch_textures(read_pixels(spark, data_dir), glcm.FOUR_DIRECTIONS)
    measures = ["contrast", "homogeneity", "asm", "entropy", "correlation"]
    aggs = [F.count(F.lit(1)).cast("int").alias("directions")]
    for m in measures:
        aggs += [F.avg(m).alias(f"{m}_mean"), (F.max(m) - F.min(m)).alias(f"{m}_range")]
    return tex.groupBy("patch_id").agg(*aggs)


def pixel_feature_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered texture measures beside those computed from the patch's pixels.

    One row per patch found in both tables and feature. ``difference`` is null
    when the delivered value is unusable.
    """
    delivered = spark.read.parquet(table_in(data_dir, "pixel_patch_features")).groupBy("patch_id").agg(
        F.max(F.struct(*FEATURES)).alias("_delivered"))
    both = glcm_features(spark, data_dir).join(delivered, "patch_id")
    pairs = both.select("patch_id", F.inline(F.array(*[F.struct(
        F.lit(f).alias("feature"), F.col(f).cast("double").alias("computed"),
        F.col(f"_delivered.{f}").alias("delivered")) for f in FEATURES])))
    return pairs.withColumn("difference", F.when(
        finite_non_negative(F.col("delivered")), F.col("computed") - F.col("delivered").cast("double")))


def pixel_patch_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, null and repeated pixels of every raw pixel patch."""
    pixels = read_pixels(spark, data_dir)
    distinct_rows = pixels.groupBy("patch_id", "scene_id", "y", "x", "intensity").agg(
        F.count(F.lit(1)).alias("copies"))
    per_position = distinct_rows.groupBy("patch_id", "y", "x").agg(
        F.max("scene_id").alias("scene_id"),
        F.max("intensity").alias("intensity"),
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
    )
    per_patch = per_position.groupBy("patch_id").agg(
        F.max("scene_id").alias("scene_id"),
        F.count(F.lit(1)).alias("positions"),
        F.count_if(F.col("intensity").isNull()).alias("null_pixels"),
        (F.sum("rows") - F.sum("distinct_rows")).alias("repeated_rows"),
        F.count_distinct("y").alias("rows_present"),
    )
    pairs = glcm.patch_textures(pixels).select("patch_id", F.col("pair_count").alias("usable_pairs"))
    return per_patch.join(pairs, "patch_id", "left").select(
        "patch_id", "scene_id", "positions", "null_pixels", "repeated_rows", "rows_present",
        ((F.col("positions") == 64) & (F.col("null_pixels") == 0)).alias("complete"),
        F.coalesce("usable_pairs", F.lit(0)).alias("usable_pairs"),
    )


def _labelled_pixel_patches(spark: SparkSession, data_dir: str, textures: DataFrame):
    """Texture rows of pixel patches joined to their merged label."""
    rows = textures.join(
        merged_labels(spark, data_dir).select("patch_id", F.col("label").alias("string_label")),
        "patch_id",
    )
    labels = feat.label_dictionary(rows)
    return feat.index_labels(rows, labels), labels


def pixel_trained_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depth-10 tree trained on computed texture features of labelled pixel
    patches; test accuracy against the majority-class share."""
    rows, labels = _labelled_pixel_patches(spark, data_dir, glcm_feature_extraction(spark, data_dir))
    rows = splits.keyed_split(rows, key="patch_id").persist()
    try:
        train = rows.where(F.col("side") == "train")
        test = rows.where(F.col("side") == "test")
        model = models.fit(models.ModelSpec("decision_tree", seed=SEED), train, labels)
        scored = model.transform(test)
        # Scalar summaries of the split, each one aggregate row.
        acc = scored.agg(
            F.count(F.lit(1)).alias("test_rows"),
            F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
        ).first()
        top = test.groupBy("label").count().agg(F.max("count")).first()[0]
        train_rows = train.count()
        test_rows = acc["test_rows"]
        out = spark.createDataFrame(
            [(train_rows, test_rows, acc["accuracy"],
              (top / test_rows) if test_rows else None)],
            "train_rows bigint, test_rows bigint, accuracy double, majority_share double")
        return materialize_small(out)
    finally:
        rows.unpersist()


def pixel_scene_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every pixel patch from its texture features with the tree
    refitted on all labelled pixel patches; class shares per scene."""
    textures = glcm_feature_extraction(spark, data_dir)
    rows, labels = _labelled_pixel_patches(spark, data_dir, textures)
    model = models.fit(models.ModelSpec("decision_tree", seed=SEED), rows, labels)
    scored = model.transform(textures).withColumn(
        "predicted_label", feat.label_name(F.col("prediction"), labels))
    return class_shares(scored, by=["scene_id"]).select(
        "scene_id", "predicted_label", "count", "percentage")


# Reference SQL (DuckDB dialect) for the texture jobs.

PIXEL_LEVELS_SQL = """
px AS (
  SELECT patch_id, y, x, max(scene_id) AS scene_id, max(intensity) AS intensity
  FROM patch_pixels GROUP BY 1, 2, 3),
lv AS (SELECT patch_id, y, x, CAST(floor(intensity / 32) AS INTEGER) AS g FROM px
       WHERE intensity IS NOT NULL),
patch_scene AS (SELECT patch_id, max(scene_id) AS scene_id FROM px GROUP BY 1)
"""

GLCM_FEATURE_EXTRACTION_SQL = f"""WITH {PIXEL_LEVELS_SQL},
e AS (SELECT a.patch_id, a.g AS i, b.g AS j FROM lv a JOIN lv b
      ON a.patch_id = b.patch_id AND a.y = b.y AND a.x + 1 = b.x),
c AS (SELECT patch_id, i, j, count(*) AS n
      FROM (SELECT * FROM e UNION ALL SELECT patch_id, j, i FROM e) GROUP BY 1, 2, 3),
p AS (SELECT *, n / sum(n) OVER (PARTITION BY patch_id) AS p,
             sum(n) OVER (PARTITION BY patch_id) AS tot FROM c),
m AS (SELECT patch_id, sum(p * i) AS mu FROM p GROUP BY 1)
SELECT patch_id, any_value(scene_id) AS scene_id, CAST(any_value(tot) / 2 AS BIGINT) AS pair_count,
       sum(p * (i - j) * (i - j)) AS contrast, sum(p * abs(i - j)) AS dissimilarity,
       sum(p / (1 + (i - j) * (i - j))) AS homogeneity, sum(p * p) AS asm,
       sqrt(sum(p * p)) AS energy, -sum(p * ln(p)) AS entropy, any_value(mu) AS glcm_mean,
       sum(p * (i - mu) * (i - mu)) AS glcm_variance
FROM p JOIN m USING (patch_id) JOIN patch_scene USING (patch_id)
GROUP BY patch_id"""

GLCM_DIRECTIONAL_FEATURES_SQL = f"""WITH {PIXEL_LEVELS_SQL},
o AS (SELECT * FROM (VALUES (0, 0, 1), (1, 1, 1), (2, 1, 0), (3, 1, -1)) t(d, dy, dx)),
e AS (SELECT a.patch_id, o.d, a.g AS i, b.g AS j FROM lv a JOIN o ON TRUE JOIN lv b
      ON a.patch_id = b.patch_id AND b.y = a.y + o.dy AND b.x = a.x + o.dx),
c AS (SELECT patch_id, d, i, j, count(*) AS n
      FROM (SELECT * FROM e UNION ALL SELECT patch_id, d, j, i FROM e) GROUP BY ALL),
p AS (SELECT *, n / sum(n) OVER (PARTITION BY patch_id, d) AS p FROM c),
m AS (SELECT patch_id, d, sum(p * i) AS mu FROM p GROUP BY ALL),
f AS (SELECT patch_id, d, sum(p * (i - j) * (i - j)) AS contrast,
             sum(p / (1 + (i - j) * (i - j))) AS homogeneity, sum(p * p) AS asm,
             -sum(p * ln(p)) AS entropy, sum(p * (i - mu) * (i - mu)) AS s2,
             sum(p * (i - mu) * (j - mu)) AS cov
      FROM p JOIN m USING (patch_id, d) GROUP BY ALL),
ff AS (SELECT *, CASE WHEN s2 = 0 THEN 1.0 ELSE cov / s2 END AS correlation FROM f)
SELECT patch_id, CAST(count(*) AS INTEGER) AS directions,
       avg(contrast) AS contrast_mean, max(contrast) - min(contrast) AS contrast_range,
       avg(homogeneity) AS homogeneity_mean, max(homogeneity) - min(homogeneity) AS homogeneity_range,
       avg(asm) AS asm_mean, max(asm) - min(asm) AS asm_range,
       avg(entropy) AS entropy_mean, max(entropy) - min(entropy) AS entropy_range,
       avg(correlation) AS correlation_mean, max(correlation) - min(correlation) AS correlation_range
FROM ff GROUP BY patch_id"""

PIXEL_PATCH_COMPLETENESS_SQL = f"""WITH {PIXEL_LEVELS_SQL},
pairs AS (SELECT a.patch_id, count(*) AS n FROM lv a JOIN lv b
          ON a.patch_id = b.patch_id AND a.y = b.y AND a.x + 1 = b.x GROUP BY 1),
tot AS (SELECT patch_id, count(*) AS rows FROM patch_pixels GROUP BY 1),
dis AS (SELECT patch_id, count(*) AS drows FROM (SELECT DISTINCT * FROM patch_pixels) GROUP BY 1),
per AS (SELECT patch_id, max(scene_id) AS scene_id, count(*) AS positions,
               count(*) FILTER (WHERE intensity IS NULL) AS null_pixels,
               count(DISTINCT y) AS rows_present
        FROM px GROUP BY 1)
SELECT per.patch_id, scene_id, positions, null_pixels, rows - drows AS repeated_rows, rows_present,
       positions = 64 AND null_pixels = 0 AS complete, coalesce(n, 0) AS usable_pairs
FROM per JOIN tot USING (patch_id) JOIN dis USING (patch_id) LEFT JOIN pairs USING (patch_id)"""

PIXEL_FEATURE_AGREEMENT_SQL = f"""WITH computed AS ({GLCM_FEATURE_EXTRACTION_SQL}),
delivered AS (SELECT DISTINCT patch_id, {", ".join(FEATURES)} FROM pixel_patch_features),
pairs AS ({" UNION ALL ".join(
    f"SELECT patch_id, '{f}' AS feature, c.{f} AS computed, d.{f} AS delivered "
    "FROM computed c JOIN delivered d USING (patch_id)" for f in FEATURES)})
SELECT *, CASE WHEN isfinite(delivered) AND delivered >= 0
               THEN computed - CAST(delivered AS DOUBLE) END AS difference
FROM pairs"""
