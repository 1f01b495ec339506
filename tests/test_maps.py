"""Class maps against brute force: a vote over all patches, and a flood fill."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from patchlearn.operators import tile_maps

PATCHES = "patch_id long, scene_id long, tile_row int, tile_col int, predicted_label string"
CLASSES = ["water", "road", "building"]


def random_map(seed, size=40, fill=0.7, scenes=2):
    """Patches with gaps, shared positions and coordinates on both sides of zero."""
    rng, rows = random.Random(seed), []
    for s in range(scenes):
        for r in range(-3, size):
            for c in range(-5, size):
                for _ in range(rng.choice([1, 1, 1, 1, 2]) if rng.random() < fill else 0):
                    rows.append((s, r, c, rng.choice(CLASSES[: 2 + s])))
    ids = rng.sample(range(10**12), len(rows))
    return [(i, *row) for i, row in zip(ids, rows)]


def smoothed_by_hand(rows):
    at = defaultdict(list)
    for _, s, r, c, label in rows:
        at[s, r, c].append(label)
    out = {}
    for i, s, r, c, label in rows:
        votes = Counter(v for dr in (-1, 0, 1) for dc in (-1, 0, 1) for v in at.get((s, r + dr, c + dc), ()))
        tied = sorted(k for k, n in votes.items() if n == max(votes.values()))
        out[i] = (label if label in tied else tied[0], sum(votes.values()) - 1)
    return out


def regions_by_hand(rows):
    at = defaultdict(list)
    for i, s, r, c, label in rows:
        at[s, label, r, c].append(i)
    seen, out = set(), {}
    for start in at:
        if start in seen:
            continue
        seen.add(start)
        stack, found = [start], []
        while stack:
            s, label, r, c = tile = stack.pop()
            found.append(tile)
            for near in ((s, label, r + 1, c), (s, label, r - 1, c), (s, label, r, c + 1), (s, label, r, c - 1)):
                if near in at and near not in seen:
                    seen.add(near)
                    stack.append(near)
        ids = [i for tile in found for i in at[tile]]
        rr, cc = [t[2] for t in found], [t[3] for t in found]
        out[min(ids)] = (start[0], start[1], len(ids), min(rr), max(rr), min(cc), max(cc))
    return out


def regions(df):
    return {r.region_id: (r.scene_id, r.predicted_label, r.patches, r.min_tile_row, r.max_tile_row, r.min_tile_col,
                          r.max_tile_col) for r in df.collect()}


@pytest.mark.parametrize("block", [4, 7, 256])
def test_smoothing_equals_a_vote_over_all_patches(spark, block):
    rows = random_map(block)
    got = tile_maps.smooth_labels(spark.createDataFrame(rows, PATCHES), CLASSES, block)
    assert {r.patch_id: (r.smoothed_label, r.neighbours) for r in got.collect()} == smoothed_by_hand(rows)


def test_far_corners_are_no_neighbours(spark):
    low, high = -(1 << 31), (1 << 31) - 1
    rows = [(1, 1, low, high, "water"), (2, 1, low + 1, low, "road"), (3, 1, high, high, "road"), (4, 1, low, low, "road")]
    got = tile_maps.smooth_labels(spark.createDataFrame(rows, PATCHES), CLASSES).collect()
    assert {r.patch_id: r.neighbours for r in got} == {1: 0, 2: 1, 3: 0, 4: 1}


@pytest.mark.parametrize("block, growth", [(4, 2), (8, 4), (256, 16)])
def test_regions_equal_a_flood_fill(spark, block, growth):
    rows = random_map(100 + block)
    got = tile_maps.connected_regions(spark.createDataFrame(rows, PATCHES), block, growth)
    assert regions(got) == regions_by_hand(rows)


def test_a_winding_region_across_many_blocks(spark):
    # One path that runs to and fro over 40 x 40 tiles, and a second class in its gaps.
    rows = [(r * 100 + c + 7, 1, r, c, "water" if r % 2 == 0 or c == (39 if r % 4 == 1 else 0) else "road")
            for r in range(40) for c in range(40)]
    got = regions(tile_maps.connected_regions(spark.createDataFrame(rows, PATCHES), 4, 2))
    assert got == regions_by_hand(rows)
    assert got[7][2] == 20 * 40 + 20


def test_no_patches(spark):
    empty = spark.createDataFrame([], PATCHES)
    assert tile_maps.connected_regions(empty).count() == 0
    assert tile_maps.smooth_labels(empty, CLASSES).count() == 0
