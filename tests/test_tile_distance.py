"""Nearest tiles against all pairs, and clusters of planted textures."""

from __future__ import annotations

import math
import random

import pytest
from patchlearn.operators.tile_distance import nearest_tiles
from patchlearn.plans import scene

PATCHES = "patch_id long, scene_id long, tile_row int, tile_col int, predicted_label string"


def nearest_by_hand(rows, start="building", end="water"):
    out = {}
    for i, s, r, c, label in rows:
        if label == start:
            found = [((r - r2) ** 2 + (c - c2) ** 2, i2) for i2, s2, r2, c2, l2 in rows if s2 == s and l2 == end]
            squared, near = min(found, default=(None, None))
            out[i] = (s, r, c, near, None if near is None else math.sqrt(squared))
    return out


def nearest(df):
    rows = df.collect()
    found = {r.patch_id: tuple(r)[1:] for r in rows}
    assert len(found) == len(rows)
    return found


def random_patches(seed):
    """A dense scene, a sparse one with lakes far away, one without water and one with shared positions."""
    rng, places = random.Random(seed), []
    places += [(1, r, c, rng.choice(["building", "road", "water"])) for r in range(-9, 12) for c in range(-6, 14)]
    places += [(2, rng.randrange(-900, 900), rng.randrange(-900, 900), "building") for _ in range(60)]
    places += [(2, 300 + r, -500 + c, "water") for r in range(15) for c in range(15)]
    places += [(2, 310, -493, "building"), (3, 0, 0, "building"), (3, 5, 5, "road"), (5, 0, 0, "water")]
    places += [(4, rng.randrange(6), rng.randrange(6), rng.choice(["building", "water"])) for _ in range(40)]
    return [(i, *p) for i, p in zip(rng.sample(range(10**12), len(places)), places)]


@pytest.mark.parametrize("seed", [1, 2])
def test_nearest_tiles_equal_all_pairs(spark, seed):
    rows = random_patches(seed)
    assert nearest(nearest_tiles(spark.createDataFrame(rows, PATCHES), "building", "water")) == nearest_by_hand(rows)


def test_equally_near_tiles_all_around(spark):
    ring = [(r, c) for r in range(-25, 26) for c in range(-25, 26) if r * r + c * c == 625]
    rows = [(100 - i, 1, r, c, "water") for i, (r, c) in enumerate(ring)] + [(1, 1, 0, 0, "building"), (2, 1, 0, 0, "building")]
    got = nearest(nearest_tiles(spark.createDataFrame(rows, PATCHES), "building", "water"))
    assert got == {i: (1, 0, 0, 101 - len(ring), 25.0) for i in (1, 2)}


def test_no_tiles(spark):
    assert nearest_tiles(spark.createDataFrame([], PATCHES), "building", "water").count() == 0
    same = nearest(nearest_tiles(spark.createDataFrame([(7, 1, 2, 3, "water")], PATCHES), "water", "water"))
    assert same == {7: (1, 2, 3, 7, 0.0)}
