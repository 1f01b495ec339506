"""Grey-level co-occurrence (GLCM) texture features of pixel patches.

Following Haralick, Shanmugam and Dinstein (1973): intensities are quantised
to grey levels, neighbouring pixels at a fixed offset form pairs, each pair
is counted in both orders (a symmetric matrix), and texture measures are
moments of the normalised matrix p = count / total.

The pixels of a patch are gathered as a set of packed numbers, which combines
map-side, so copies collapse before the one shuffle and a patch crosses it in
eight bytes a pixel. Neighbours and cell counts are then found inside each
patch's own row, many patches at a time, with nothing left to sort or shuffle.
Second moments are formed from integer sums, so variance and correlation are
exact for a flat patch.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Grey level of an 8-bit intensity: floor(v / 32), eight levels 0..7.
LEVEL_WIDTH = 32

HORIZONTAL = [(0, 1)]
FOUR_DIRECTIONS = [(0, 1), (1, 1), (1, 0), (1, -1)]

# Sums over the cells (i, j) of one direction's symmetric matrix, n pixel pairs in each.
CELL_SUMS = {"direction": "int", "t": "bigint", "contrast": "bigint", "dissim": "bigint", "homog": "double",
             "sq": "bigint", "nlogn": "double", "a": "bigint", "b": "bigint", "c": "bigint"}
CELL_TYPES = [(name, {"int": pa.int32(), "bigint": pa.int64(), "double": pa.float64()}[kind])
              for name, kind in CELL_SUMS.items()]


def packed_pixel(width: int = LEVEL_WIDTH) -> Column:
    """y, x and grey level in one BIGINT (24, 24 and 16 bits); null for a pixel without intensity."""
    level = F.floor(F.col("intensity") / width)
    y, x = F.col("y").cast("bigint"), F.col("x").cast("bigint")
    return (y * 2**24 + x + 2**23) * 2**16 + level + 2**15


def patch_pixel_sets(pixels: DataFrame) -> DataFrame:
    """One row per patch: its scene and the set of its packed pixels."""
    return pixels.groupBy("patch_id").agg(
        F.max("scene_id").alias("scene_id"), F.collect_set(packed_pixel()).alias("_pixels"))


def cell_sums(patches: pa.Array, offsets: list[tuple[int, int]]) -> pa.Array:
    """``CELL_SUMS`` of each direction with a pair, for every patch (a list of packed pixels).

    Each pixel gets a number that rises by patch, y and x, so its neighbour at an
    offset has a known number and is found by binary search. Where copies of a
    pixel differ, the highest level counts.
    """
    packed = patches.flatten().to_numpy()
    patch = np.repeat(np.arange(len(patches)), patches.value_lengths().to_numpy(zero_copy_only=False))
    level, place = (packed & 0xFFFF) - 2**15, packed >> 16
    y, x = place >> 24, place & 0xFFFFFF
    if not len(packed):
        return pa.array([[]] * len(patches), pa.list_(pa.struct(CELL_TYPES)))
    y, x, low = y - y.min(), x - x.min(), level.min()
    # Numbers are left free at the edges, so that no neighbour is met across them.
    reach = max(max(abs(dy), abs(dx)) for dy, dx in offsets)
    rows, columns, levels = y.max() + 1 + reach, x.max() + 1 + reach, level.max() - low + 1
    number = (patch * rows + y) * columns + x
    order = np.lexsort((level, number))
    order = order[np.append(np.diff(number[order]) != 0, True)]
    number, patch, level = number[order], patch[order], level[order] - low
    cells = []
    for d, (dy, dx) in enumerate(offsets):
        wanted = number + dy * columns + dx
        at = np.minimum(np.searchsorted(number, wanted), len(number) - 1)
        pair = number[at] == wanted
        i, j, matrix = level[pair], level[at[pair]], patch[pair] * len(offsets) + d
        cells += [(matrix * levels + i) * levels + j, (matrix * levels + j) * levels + i]
    cell, n = np.unique(np.concatenate(cells), return_counts=True)
    matrix, of = np.unique(cell // levels**2, return_inverse=True)
    i, j = cell // levels % levels + low, cell % levels + low
    d2 = (i - j) ** 2

    def total(values: np.ndarray, kind: type = np.int64) -> np.ndarray:
        return np.bincount(of, values, len(matrix)).astype(kind)

    sums = [(matrix % len(offsets)).astype(np.int32), total(n), total(n * d2), total(n * abs(i - j)),
            total(n / (d2 + 1.0), float), total(n * n), total(n * np.log(n), float),
            total(n * i), total(n * i * i), total(n * i * j)]
    ends = np.searchsorted(matrix, np.arange(len(patches) + 1) * len(offsets)).astype(np.int32)
    return pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays([pa.array(s) for s in sums], list(CELL_SUMS)))


def texture_measures(sums: DataFrame) -> DataFrame:
    """Texture measures per patch and direction from the sums over its cells."""
    t = F.col("t").cast("double")
    var_num = (F.col("b") * F.col("t") - F.col("a") * F.col("a")).cast("double")
    cov_num = (F.col("c") * F.col("t") - F.col("a") * F.col("a")).cast("double")
    # -sum (n/T) ln(n/T) = ln T - sum(n ln n) / T: plain sums, no per-cell lists.
    entropy = F.log(t) - F.col("nlogn") / t
    return sums.select(
        "patch_id",
        "scene_id",
        "direction",
        (F.col("t") / 2).cast("bigint").alias("pair_count"),
        (F.col("contrast") / t).alias("contrast"),
        (F.col("dissim") / t).alias("dissimilarity"),
        (F.col("homog") / t).alias("homogeneity"),
        (F.col("sq") / (t * t)).alias("asm"),
        F.sqrt(F.col("sq") / (t * t)).alias("energy"),
        entropy.alias("entropy"),
        (F.col("a") / t).alias("glcm_mean"),
        (var_num / (t * t)).alias("glcm_variance"),
        F.when(var_num == 0, F.lit(1.0)).otherwise(cov_num / var_num).alias("correlation"),
    )


def patch_textures(pixels: DataFrame, offsets: list[tuple[int, int]] = HORIZONTAL) -> DataFrame:
    """Texture measures per patch and direction, with the patch's scene."""
    def sums_of(patches: pa.Array) -> pa.Array:
        return cell_sums(patches, offsets)

    sums = F.arrow_udf(sums_of, f"array<struct<{','.join(f'{n}:{k}' for n, k in CELL_SUMS.items())}>>")
    return texture_measures(patch_pixel_sets(pixels).select("patch_id", "scene_id", F.inline(sums("_pixels"))))
