"""Scene patch deliveries: texture features of the patches of radar scenes.

A patch may be delivered several times, as an exact copy or reprocessed with
other values. The current row of a patch is its latest delivery (then the
higher processing version). Reductions here are keyed by ``patch_id`` and
use aggregates that combine map-side, so a patch delivered millions of times
still collapses to one row per partition before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patchlearn.config import FEATURES
from patchlearn.functions.validity import all_features_valid, invalid_reason
from patchlearn.session import table_in

SCENE_PATCH_COLUMNS = [
    "patch_id", "scene_id", "tile_row", "tile_col", *FEATURES, "processing_version", "ingested_at",
]


def read_scene_patches(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_in(data_dir, "scene_patches"))


def read_scenes(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_in(data_dir, "scenes"))


# Ordering of deliveries of one patch, newest last: arrival time, then
# processing version. Rows still tied differ only in delivered values; a
# valid row is preferred, then the larger feature values and position, so the
# choice is the same whatever the engine, batching or arrival order.
TIE_BREAK = [*FEATURES, "tile_row", "tile_col", "scene_id"]


def delivery_order(df: DataFrame):
    """Struct that orders deliveries of a patch from oldest to newest."""
    extra = [F.col(c) for c in TIE_BREAK if c in df.columns]
    valid = [all_features_valid()] if all(f in df.columns for f in FEATURES) else []
    return F.struct(F.col("ingested_at"), F.col("processing_version"), *valid, *extra)


def latest_patches(patches: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The current row of each ``patch_id``, plus ``deliveries`` and ``valid``.

    Current means latest ``ingested_at``, then the higher
    ``processing_version``; rows still tied are exact copies. ``valid`` is
    true when all eight features are non-null, not NaN, finite and not
    negative. ``columns`` restricts the carried columns (the ordering keys
    are always read).
    """
    keep = columns or [c for c in SCENE_PATCH_COLUMNS if c in patches.columns]
    carried = [c for c in keep if c != "patch_id"]
    order = delivery_order(patches)
    latest = patches.groupBy("patch_id").agg(
        F.max_by(F.struct(*carried), order).alias("_row"),
        F.count(F.lit(1)).alias("deliveries"),
    )
    flat = latest.select("patch_id", *[F.col(f"_row.{c}").alias(c) for c in carried], "deliveries")
    if all(f in carried for f in FEATURES):
        flat = flat.withColumn("valid", all_features_valid())
    return flat


def valid_latest_patches(patches: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Current rows that can be classified (``valid`` true)."""
    return latest_patches(patches, columns).where("valid")


def with_invalid_reason(df: DataFrame) -> DataFrame:
    """Add ``reason``: null_features, nan_features, infinite_features, no_data or null."""
    return df.withColumn("reason", invalid_reason())


def scene_quality_report(patches: DataFrame, scenes: DataFrame) -> DataFrame:
    """Per scene: rows, distinct patches, copies, reprocessed patches and why
    current rows are unusable.

    Exact copies collapse first, in a map-side combined count per distinct
    row; both branches below start from that (reused) exchange. Rows, patches
    and copies are counted by each row's own scene; the unusable reasons come
    from the current row of each patch, under that row's scene.
    """
    cols = [c for c in SCENE_PATCH_COLUMNS if c in patches.columns]
    distinct = patches.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    per_scene_patch = distinct.groupBy("scene_id", "patch_id").agg(
        F.sum("_copies").alias("_rows"), F.count(F.lit(1)).alias("_distinct"))
    counts = per_scene_patch.groupBy("scene_id").agg(
        F.sum("_rows").alias("rows"),
        F.count(F.lit(1)).alias("patches"),
        F.sum("_distinct").alias("_distinct_rows"),
        F.count_if(F.col("_distinct") > 1).alias("reprocessed"),
    )
    carried = [c for c in cols if c != "patch_id"]
    current = distinct.groupBy("patch_id").agg(
        F.max_by(F.struct(*carried), delivery_order(distinct)).alias("_row")
    ).select("patch_id", *[F.col(f"_row.{c}").alias(c) for c in carried])
    reasons = with_invalid_reason(current).groupBy("scene_id").agg(
        *[
            F.count_if(F.col("reason") == r).alias(r)
            for r in ["null_features", "nan_features", "infinite_features", "no_data"]
        ],
        F.count_if(F.col("reason").isNull()).alias("usable"),
    )
    known = scenes.select("scene_id", F.lit(True).alias("_known"))
    zero = F.lit(0).cast("bigint")
    return counts.join(reasons, "scene_id", "left").join(known, "scene_id", "left").select(
        "scene_id",
        F.coalesce("_known", F.lit(False)).alias("known"),
        "rows",
        "patches",
        (F.col("rows") - F.col("_distinct_rows")).alias("exact_copies"),
        "reprocessed",
        *[F.coalesce(r, zero).alias(r)
          for r in ["null_features", "nan_features", "infinite_features", "no_data", "usable"]],
    )
