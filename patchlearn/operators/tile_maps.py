"""Operations on maps of labelled tiles: smoothing and connected regions.

A map is a table of patches with their scene, position and class. Both
operations cut scenes into square blocks, so a large scene is spread over many
tasks and a task never holds more than a block.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patchlearn.session import table_path, write_table

BLOCK_TILES = 256
# How many blocks along each side form one block of the next level.
BLOCK_GROWTH = 16


def _block(position: Column, size: int) -> Column:
    return F.floor(position.cast("long") / size)


def smooth_labels(patches: DataFrame, labels: list[str], block: int = BLOCK_TILES) -> DataFrame:
    """Add the majority class of each patch's surroundings, and how many neighbours it has.

    ``patches`` has ``scene_id``, ``tile_row``, ``tile_col`` and
    ``predicted_label``, one of ``labels``. The surroundings are all patches of
    the scene at most one tile away in each direction, the patch included.
    ``smoothed_label`` is their most common class; on a tie the patch's own if
    it is among the tied ones, else the first in code-point order.

    Blocks share their outermost tiles with the blocks beside them. Inside a
    block, patches are sorted by one number, row by row, so the surroundings
    are three ranges of it: one shuffle and one sort do the whole job.
    """
    labels = sorted(labels)
    row, col, own = F.col("tile_row").cast("long"), F.col("tile_col").cast("long"), F.col("predicted_label")
    # Larger than any distance between two columns, so rows don't run into each other.
    row_step = 1 << 34

    def blocks(position: Column) -> Column:
        return F.explode(F.array_distinct(F.array(*[_block(position + d, block) for d in (-1, 0, 1)])))

    shared = patches.select("*", blocks(row).alias("_block_row")).select("*", blocks(col).alias("_block_col"))
    placed = shared.withColumn("_place", (row - F.col("_block_row") * block) * row_step + col)
    in_block = Window.partitionBy("scene_id", "_block_row", "_block_col").orderBy("_place")
    ranges = [in_block.rangeBetween(d * row_step - 1, d * row_step + 1) for d in (-1, 0, 1)]
    votes = F.array(*[sum(F.count(F.when(own == label, 1)).over(near) for near in ranges) for label in labels])
    counted = placed.withColumn("_votes", votes).where(
        (F.col("_block_row") == _block(row, block)) & (F.col("_block_col") == _block(col, block)))
    names, most = F.array(*map(F.lit, labels)), F.array_max("_votes")
    return counted.select(
        *patches.columns,
        F.when(F.get("_votes", F.array_position(names, own).cast("int") - 1) == most, own)
        .otherwise(F.get(names, F.array_position("_votes", most).cast("int") - 1)).alias("smoothed_label"),
        (F.aggregate("_votes", F.lit(0).cast("long"), lambda a, b: a + b) - 1).alias("neighbours"))


# Positions are moved up by this, so that none is negative.
_OFFSET = 1 << 31
_LOW_HALF = (1 << 32) - 1
_REGION = ("scene_id long, predicted_label string, region_id long, patches long, min_tile_row int, max_tile_row int, "
           "min_tile_col int, max_tile_col int, right array<long>, down array<long>")


def connected_regions(patches: DataFrame, block: int = BLOCK_TILES, growth: int = BLOCK_GROWTH) -> DataFrame:
    """Join touching patches of one class into regions; one row per region.

    ``patches`` has ``patch_id``, ``scene_id``, ``tile_row``, ``tile_col`` and
    ``predicted_label``. Patches of a scene and class touch when they share a
    position or lie side by side (corners do not count). ``region_id`` is the
    region's smallest patch id; ``patches`` counts its patches and the other
    columns bound their positions.

    Regions grow inside blocks first. What a block hands on is one row per
    region, with the places where it reaches the block's border: two regions
    with the same place are one. Blocks ``growth`` times as wide join these
    rows, and so on until no region is open. Each level reads a small part of
    the one before, and is written, so a lost executor costs one level at most.
    """
    row, col = F.col("tile_row").cast("long") + _OFFSET, F.col("tile_col").cast("long") + _OFFSET

    def place(r: Column, c: Column) -> Column:
        return F.shiftleft(r, 32).bitwiseOR(c)

    def blocks(size: int) -> list[Column]:
        return [_block(F.col(c).cast("long") + _OFFSET, size).alias(f"_block_{c[9:]}") for c in ("min_tile_row", "min_tile_col")]

    groups = ["scene_id", "predicted_label", "_block_row", "_block_col"]
    # Patches that share a position are one tile, with a count.
    tiles = patches.select("*", _block(row, block).alias("_block_row"), _block(col, block).alias("_block_col")).repartition(
        *groups).groupBy(*groups, "tile_row", "tile_col").agg(F.min("patch_id").alias("region_id"), F.count("*").alias("patches"))
    regions = tiles.select(
        *groups, "region_id", "patches", F.col("tile_row").alias("min_tile_row"), F.col("tile_row").alias("max_tile_row"),
        F.col("tile_col").alias("min_tile_col"), F.col("tile_col").alias("max_tile_col"),
        F.array(place(row, col), place(row, col - 1)).alias("right"), F.array(place(row, col), place(row - 1, col)).alias("down"))
    size = block
    while True:
        joined = regions.groupBy(*groups).applyInArrow(_joiner(size), _REGION)
        regions = write_table(joined, table_path(patches.sparkSession, "scene-regions"))
        if size > _LOW_HALF or regions.where("size(right) + size(down) > 0").isEmpty():
            return regions.drop("right", "down")
        size *= growth
        regions = regions.select("*", *blocks(size))


def _joiner(size: int) -> Callable[[pa.Table], pa.Table]:
    def join(parts: pa.Table) -> pa.Table:
        return _join_regions(size, parts)

    return join


def _join_regions(size: int, parts: pa.Table) -> pa.Table:
    """Join the regions of one class in one block of ``size`` tiles a side.

    ``right`` holds the borders to the right of a tile, ``down`` those below
    one, each named by the tile's row and column.
    """
    rows, links, open_borders = parts.num_rows, [], {}
    for name, shift in (("right", 0), ("down", 32)):
        column = parts[name].combine_chunks()
        owner = np.repeat(np.arange(rows), column.value_lengths().to_numpy(zero_copy_only=False))
        borders = column.flatten().to_numpy()
        order = np.argsort(borders, kind="stable")
        same = borders[order[1:]] == borders[order[:-1]]
        links.append((owner[order[1:]][same], owner[order[:-1]][same]))
        leaves = ((borders >> shift & _LOW_HALF) + 1) % size == 0
        open_borders[name] = owner[leaves], borders[leaves]
    roots, region = np.unique(_components(rows, *map(np.concatenate, zip(*links))), return_inverse=True)
    order = np.argsort(region, kind="stable")
    starts = np.searchsorted(region[order], np.arange(len(roots)))

    def reduced(name: str, function: np.ufunc) -> pa.Array:
        return pa.array(function.reduceat(parts[name].to_numpy()[order], starts))

    def lists(owner: np.ndarray, borders: np.ndarray) -> pa.Array:
        by_region = np.argsort(region[owner], kind="stable")
        ends = np.cumsum(np.bincount(region[owner], minlength=len(roots)))
        return pa.ListArray.from_arrays(np.concatenate([[0], ends]).astype("i4"), pa.array(borders[by_region]))

    return pa.table({
        "scene_id": parts["scene_id"].combine_chunks().take(pa.array(roots)),
        "predicted_label": parts["predicted_label"].combine_chunks().take(pa.array(roots)),
        "region_id": reduced("region_id", np.minimum), "patches": reduced("patches", np.add),
        "min_tile_row": reduced("min_tile_row", np.minimum), "max_tile_row": reduced("max_tile_row", np.maximum),
        "min_tile_col": reduced("min_tile_col", np.minimum), "max_tile_col": reduced("max_tile_col", np.maximum),
        **{name: lists(*borders) for name, borders in open_borders.items()}})


def _components(nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The least node connected to each of ``nodes`` nodes by the links ``a``-``b``."""
    root = np.arange(nodes)
    while True:
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        apart = low < high
        if not apart.any():
            return root
        np.minimum.at(root, high[apart], low[apart])
        while (root[root] != root).any():
            root = root[root]
