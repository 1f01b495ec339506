"""Delivery and data-quality reports over the scene patch deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patchlearn.config import FEATURES
from patchlearn.sources import scene_patches as sp

QUANTILE_PROBS = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]

# Accuracy of percentile_approx: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000

# Size parameter of the KLL sketches: rank error about 0.04 % of the rows.
SKETCH_SIZE = 16_384
# Groups in which sketches are merged before the last merge.
SKETCH_GROUPS = 64


def scene_patch_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current row of every delivered patch, with deliveries and validity."""
    return sp.latest_patches(sp.read_scene_patches(spark, data_dir))


def scene_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, patches, copies, reprocessing and unusable current rows per scene."""
    return sp.scene_quality_report(sp.read_scene_patches(spark, data_dir),
                                   sp.read_scenes(spark, data_dir))


def scene_tile_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each known scene's tile grid has been delivered.

    The grid has ceil(width_px / patch_size) x ceil(height_px / patch_size)
    tiles. Per scene: the grid size, distinct delivered tile positions inside
    it, their share of the grid, and delivered positions outside it (which
    point at a wrong scene size or tile numbering). Tiles are counted once per
    position, however many patches or deliveries share it.
    """
    tiles = sp.read_scene_patches(spark, data_dir).select("scene_id", "tile_row", "tile_col") \
        .distinct()
    scenes = sp.read_scenes(spark, data_dir).select(
        "scene_id",
        F.ceil(F.col("width_px") / F.col("patch_size")).alias("_cols"),
        F.ceil(F.col("height_px") / F.col("patch_size")).alias("_rows"),
    )
    inside = (F.col("tile_row").between(0, F.col("_rows") - 1)
              & F.col("tile_col").between(0, F.col("_cols") - 1))
    per_scene = tiles.join(scenes, "scene_id").groupBy("scene_id", "_rows", "_cols").agg(
        F.count_if(inside).alias("tiles_delivered"),
        F.count_if(~inside).alias("tiles_outside"),
    )
    return per_scene.select(
        "scene_id",
        (F.col("_rows") * F.col("_cols")).cast("bigint").alias("grid_tiles"),
        "tiles_delivered",
        (F.col("tiles_delivered") / (F.col("_rows") * F.col("_cols"))).alias("coverage"),
        "tiles_outside",
    )


def _with_scene_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries of known scenes with the scene's acquisition time.

    The scene table is one row per scene; Spark broadcasts it only when its
    measured size is under the broadcast threshold, and adaptive execution
    splits the partitions of a very large scene otherwise.
    """
    patches = sp.read_scene_patches(spark, data_dir).select("scene_id", "patch_id", "ingested_at")
    scenes = sp.read_scenes(spark, data_dir).select("scene_id", "acquired_at")
    return patches.join(scenes, "scene_id")


def _seconds_between(later: str, earlier: str):
    return (F.unix_micros(F.col(later)) - F.unix_micros(F.col(earlier))) / F.lit(1_000_000.0)


def late_patch_report(spark: SparkSession, data_dir: str, allowed_lateness_hours: float = 24.0) -> DataFrame:
    """Rows that arrived more than ``allowed_lateness_hours`` after acquisition, per scene."""
    lag = _seconds_between("ingested_at", "acquired_at")
    rows = _with_scene_time(spark, data_dir).select(
        "scene_id", "patch_id", lag.alias("lag_s")
    ).withColumn("late", F.col("lag_s") > allowed_lateness_hours * 3600.0)
    return rows.groupBy("scene_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("late").alias("late_rows"),
        F.count_distinct(F.when(F.col("late"), F.col("patch_id"))).alias("late_patches"),
        (F.max("lag_s") / 3600.0).alias("max_lateness_hours"),
    )


def ingestion_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and tail of acquisition-to-arrival delay per scene, in bounded memory."""
    lag = _seconds_between("ingested_at", "acquired_at")
    rows = _with_scene_time(spark, data_dir).select("scene_id", lag.alias("lag_s"))
    q = F.percentile_approx("lag_s", [0.5, 0.95, 0.99], QUANTILE_ACCURACY)
    return rows.groupBy("scene_id").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q")).select(
        "scene_id", "rows",
        F.col("_q")[0].alias("lag_p50"), F.col("_q")[1].alias("lag_p95"), F.col("_q")[2].alias("lag_p99"),
    )


def approx_distinct_patches(spark: SparkSession, data_dir: str, lg_config_k: int = 14) -> DataFrame:
    """Rows and estimated distinct patches per scene, plus a whole-table row
    (scene_id null), without exact de-duplication.

    One pass builds a HyperLogLog sketch per scene (a mergeable, fixed-size
    aggregate, about 0.8% relative error with 2**14 buckets); the whole-table
    estimate is the union of the scene sketches, so the data is read once and
    never duplicated.
    """
    patches = sp.read_scene_patches(spark, data_dir).select("scene_id", "patch_id")
    per_scene = patches.groupBy("scene_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.hll_sketch_agg("patch_id", lg_config_k).alias("_sketch"),
    ).cache()
    try:
        scenes = per_scene.select(
            "scene_id", "rows", F.hll_sketch_estimate("_sketch").alias("distinct_patches"))
        total = per_scene.agg(
            F.lit(None).cast("bigint").alias("scene_id"),
            F.sum("rows").alias("rows"),
            F.hll_sketch_estimate(F.hll_union_agg("_sketch")).alias("distinct_patches"),
        )
        from patchlearn.session import materialize_small
        return materialize_small(scenes.unionByName(total))
    finally:
        per_scene.unpersist()


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentiles of every feature over all classifiable current patches.

    Every task builds one bounded sketch per feature. The sketches are merged
    in groups first, so the last task merges a fixed number of them however
    many tasks there were. The result has one row per feature and probability.
    """
    valid = sp.valid_latest_patches(sp.read_scene_patches(spark, data_dir))
    partial = valid.withColumn("_group", F.pmod(F.spark_partition_id(), F.lit(SKETCH_GROUPS))).groupBy("_group").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.kll_sketch_agg_double(F.col(f).cast("double"), SKETCH_SIZE).alias(f) for f in FEATURES],
    )
    merged = partial.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n"), *[F.kll_merge_agg_double(f, SKETCH_SIZE).alias(f) for f in FEATURES])
    ranks = F.array(*[F.lit(q) for q in QUANTILE_PROBS])
    sketches = merged.select("n", *[
        F.when(F.col("n") > 0, F.kll_sketch_get_quantile_double(f, ranks)).alias(f) for f in FEATURES])
    long = sketches.select(
        "n",
        F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("values"))
                            for f in FEATURES])).alias("_f"),
    )
    probs = F.array(*[F.lit(q) for q in QUANTILE_PROBS])
    return long.select(
        F.col("_f.feature").alias("feature"),
        F.explode(F.arrays_zip(probs.alias("q"), F.col("_f.values").alias("value"))).alias("_qv"),
        "n",
    ).select("feature", F.col("_qv.q").alias("q"), F.col("_qv.value").alias("value"), "n")


# Reference SQL (DuckDB dialect) for the exactly defined reports.

_VALID_FEATURES_SQL = " AND ".join(
    f"({f} IS NOT NULL AND NOT isnan({f}) AND NOT isinf({f}) AND {f} >= 0)" for f in FEATURES
)

DELIVERY_ORDER_SQL = ", ".join(
    ["ingested_at DESC", "processing_version DESC", f"({_VALID_FEATURES_SQL}) DESC"]
    + [f"{c} DESC NULLS LAST" for c in sp.TIE_BREAK]
)

LATEST_PATCHES_SQL = f"""
latest AS (
  SELECT * EXCLUDE (rn), {_VALID_FEATURES_SQL} AS valid FROM (
    SELECT *, count(*) OVER (PARTITION BY patch_id) AS deliveries,
           row_number() OVER (PARTITION BY patch_id ORDER BY {DELIVERY_ORDER_SQL}) AS rn
    FROM scene_patches) WHERE rn = 1)
"""

SCENE_PATCH_LATEST_SQL = f"WITH {LATEST_PATCHES_SQL} SELECT * FROM latest"

SCENE_QUALITY_REPORT_SQL = f"""WITH {LATEST_PATCHES_SQL},
cur AS (
  SELECT scene_id, CASE
    WHEN {" OR ".join(f"{f} IS NULL" for f in FEATURES)} THEN 'null_features'
    WHEN {" OR ".join(f"isnan({f})" for f in FEATURES)} THEN 'nan_features'
    WHEN {" OR ".join(f"isinf({f})" for f in FEATURES)} THEN 'infinite_features'
    WHEN {" OR ".join(f"{f} < 0" for f in FEATURES)} THEN 'no_data' END AS reason
  FROM latest),
reasons AS (
  SELECT scene_id,
         count(*) FILTER (WHERE reason = 'null_features') AS null_features,
         count(*) FILTER (WHERE reason = 'nan_features') AS nan_features,
         count(*) FILTER (WHERE reason = 'infinite_features') AS infinite_features,
         count(*) FILTER (WHERE reason = 'no_data') AS no_data,
         count(*) FILTER (WHERE reason IS NULL) AS usable
  FROM cur GROUP BY 1),
per_patch AS (
  SELECT scene_id, patch_id, count(*) AS d FROM (SELECT DISTINCT * FROM scene_patches) GROUP BY 1, 2),
copies AS (
  SELECT scene_id, count(*) AS patches, sum(d) AS distinct_rows,
         count(*) FILTER (WHERE d > 1) AS reprocessed FROM per_patch GROUP BY 1),
totals AS (SELECT scene_id, count(*) AS rows FROM scene_patches GROUP BY 1)
SELECT t.scene_id, t.scene_id IN (SELECT scene_id FROM scenes) AS known, rows, patches,
       rows - distinct_rows AS exact_copies, reprocessed, null_features, nan_features,
       infinite_features, no_data, usable
FROM totals t JOIN copies USING (scene_id) JOIN reasons USING (scene_id)"""

LATE_PATCH_REPORT_SQL = """
WITH j AS (
  SELECT p.scene_id, p.patch_id, epoch_us(p.ingested_at) - epoch_us(s.acquired_at) AS lag_us
  FROM scene_patches p JOIN scenes s USING (scene_id))
SELECT scene_id, count(*) AS rows,
       count(*) FILTER (WHERE lag_us > 86400000000) AS late_rows,
       count(DISTINCT patch_id) FILTER (WHERE lag_us > 86400000000) AS late_patches,
       max(lag_us) / 1e6 / 3600.0 AS max_lateness_hours
FROM j GROUP BY 1"""

SCENE_TILE_COVERAGE_SQL = """
WITH t AS (SELECT DISTINCT scene_id, tile_row, tile_col FROM scene_patches),
s AS (SELECT scene_id, ceil(width_px / patch_size) AS nc, ceil(height_px / patch_size) AS nr
      FROM scenes)
SELECT scene_id, CAST(any_value(nr) * any_value(nc) AS BIGINT) AS grid_tiles,
       count(*) FILTER (WHERE tile_row BETWEEN 0 AND nr - 1 AND tile_col BETWEEN 0 AND nc - 1)
         AS tiles_delivered,
       count(*) FILTER (WHERE tile_row BETWEEN 0 AND nr - 1 AND tile_col BETWEEN 0 AND nc - 1)
         / (any_value(nr) * any_value(nc)) AS coverage,
       count(*) FILTER (WHERE NOT (tile_row BETWEEN 0 AND nr - 1 AND tile_col BETWEEN 0 AND nc - 1))
         AS tiles_outside
FROM t JOIN s USING (scene_id) GROUP BY scene_id"""
