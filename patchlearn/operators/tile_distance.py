"""Distances on maps of labelled tiles: the nearest tile of another class.

The search descends through square blocks, each a quarter as wide as the one
before. A pair of blocks stays in the search while its nearest corners are no
farther apart than the farthest corners of the best pair found for the same
block, so the right tile is never lost, however far away it lies, and each
level looks at a few blocks around the right distance only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patchlearn.session import table_path, write_table

_TILE = ["scene_id", "tile_row", "tile_col"]
# How many blocks along each side a block is cut into.
NARROWING = 4


def _outline(tiles: DataFrame) -> DataFrame:
    """The tiles with a free side. From outside, the nearest tile is always one of them."""
    row, col = F.col("tile_row").cast("long"), F.col("tile_col").cast("long")
    places = [F.struct((row + r).alias("tile_row"), (col + c).alias("tile_col"),
                       F.when(F.lit(r == c == 0), F.col("nearest_patch_id")).alias("nearest_patch_id"))
              for r, c in ((0, 0), (0, 1), (1, 0), (0, -1), (-1, 0))]
    return tiles.select("scene_id", F.inline(F.array(*places))).groupBy(*_TILE).agg(
        F.min("nearest_patch_id").alias("nearest_patch_id"), F.count("*").alias("_taken")).where(
        "nearest_patch_id IS NOT NULL AND _taken < 5").drop("_taken")


def _blocks(tiles: DataFrame, side: int, size: int) -> DataFrame:
    """The blocks of ``size`` that hold tiles, for one side of the pairs (0 or 1), with the blocks they were cut from."""
    places = [F.floor(F.col(c).cast("long") / size).alias(f"{c[5:]}{side}") for c in _TILE[1:]]
    return tiles.select("scene_id", *places).distinct().select("*", *[
        F.floor(F.col(f"{c}{side}") / NARROWING).alias(f"in_{c}{side}") for c in ("row", "col")])


def _squared(size: int, farthest: bool) -> Column:
    """Squared distance between the nearest, or the farthest, tiles that two blocks can hold."""
    apart = [F.abs(F.col(f"{c}0") - F.col(f"{c}1")).cast("double") * size for c in ("row", "col")]
    most = [a + (size - 1) if farthest else F.greatest(a - (size - 1), F.lit(0.0)) for a in apart]
    return most[0] * most[0] + most[1] * most[1]


def nearest_tiles(patches: DataFrame, from_label: str, to_label: str) -> DataFrame:
    """For every patch of class ``from_label``, the nearest one of class ``to_label`` in its scene.

    ``patches`` has ``patch_id``, ``scene_id``, ``tile_row``, ``tile_col`` and
    ``predicted_label``. ``distance`` is the straight line between the two
    positions in tiles, 0 where they are equal; of patches equally near,
    ``nearest_patch_id`` is the least. Both are null where the scene has no
    patch of ``to_label``. Exact for distances below 2**26 tiles.

    Each level is written, so a lost executor costs one level at most.
    """
    spark, label = patches.sparkSession, F.col("predicted_label")
    asking = patches.where(label == from_label).select("patch_id", *_TILE)
    # One row per position, whatever the number of patches there.
    tiles = write_table(patches.where(label.isin(from_label, to_label)).groupBy(*_TILE).agg(
        F.min(F.when(label == to_label, F.col("patch_id"))).alias("nearest_patch_id"),
        F.bool_or(label == from_label).alias("asks")), table_path(spark, "distance-tiles"))
    targets = write_table(_outline(tiles.where("nearest_patch_id IS NOT NULL")), table_path(spark, "distance-outlines"))
    apart = tiles.where("asks AND nearest_patch_id IS NULL").select(*_TILE)

    widest = tiles.agg(F.max(F.greatest(*[F.abs(F.col(c).cast("long")) for c in _TILE[1:]]))).first()[0] or 0
    size = 1
    while size <= widest:
        size *= NARROWING
    pairs = _blocks(apart, 0, size).join(_blocks(targets, 1, size), "scene_id")
    while size > 1:
        block = Window.partitionBy("scene_id", "row0", "col0")
        near = pairs.withColumn("bound", F.min(_squared(size, True)).over(block)).where(_squared(size, False) <= F.col("bound"))
        above = write_table(near.select("scene_id", *[F.col(f"{c}{s}").alias(f"in_{c}{s}") for s in (0, 1) for c in ("row", "col")]),
                            table_path(spark, "distance-blocks"))
        size //= NARROWING
        pairs = above.join(_blocks(apart, 0, size), ["scene_id", "in_row0", "in_col0"]).join(
            _blocks(targets, 1, size), ["scene_id", "in_row1", "in_col1"])
    found = (
        pairs.withColumn("squared", _squared(1, False))
        .join(targets.withColumnsRenamed({"tile_row": "row1", "tile_col": "col1"}), ["scene_id", "row1", "col1"])
        .groupBy("scene_id", F.col("row0").cast("int").alias("tile_row"), F.col("col0").cast("int").alias("tile_col"))
        .agg(F.min(F.struct("squared", "nearest_patch_id")).alias("best"))
        .select(*_TILE, "best.nearest_patch_id", F.sqrt("best.squared").alias("distance")))
    shared = tiles.where("asks AND nearest_patch_id IS NOT NULL").select(*_TILE, "nearest_patch_id", F.lit(0.0).alias("distance"))
    return asking.join(found.union(shared), _TILE, "left").select("patch_id", *_TILE, "nearest_patch_id", "distance")
