"""GLCM features against a brute-force computation on made-up pixel patches."""

from __future__ import annotations

import math

import numpy as np
import pytest

from patchlearn.operators import glcm
from patchlearn.plans import texture


def _brute(pixels, offset):
    grid = {}
    for _, _, y, x, v in pixels:
        grid[(y, x)] = v
    m = np.zeros((8, 8))
    dy, dx = offset
    for (y, x), v in grid.items():
        w = grid.get((y + dy, x + dx))
        if v is not None and w is not None:
            m[v // 32, w // 32] += 1
            m[w // 32, v // 32] += 1
    p = m / m.sum()
    i, j = np.indices(p.shape)
    mu = (p * i).sum()
    s2 = (p * (i - mu) ** 2).sum()
    return {
        "pair_count": m.sum() / 2,
        "contrast": (p * (i - j) ** 2).sum(),
        "dissimilarity": (p * abs(i - j)).sum(),
        "homogeneity": (p / (1 + (i - j) ** 2)).sum(),
        "asm": (p ** 2).sum(),
        "energy": math.sqrt((p ** 2).sum()),
        "entropy": -(p[p > 0] * np.log(p[p > 0])).sum(),
        "glcm_mean": mu,
        "glcm_variance": s2,
        "correlation": 1.0 if s2 == 0 else (p * (i - mu) * (j - mu)).sum() / s2,
    }


def _patch(patch_id, seed, null_at=None, drop_row=None):
    rng = np.random.default_rng(seed)
    out = []
    for y in range(8):
        if y == drop_row:
            continue
        for x in range(8):
            v = None if (y, x) == null_at else int(rng.integers(0, 256))
            out.append((patch_id, 7, y, x, v))
    return out


def test_textures_match_brute_force(spark):
    # Made-up patches: one complete, one with a null pixel and a missing row,
    # one flat (a single grey level), plus an exact copy of a pixel row.
    a = _patch(1, 1)
    b = _patch(2, 2, null_at=(3, 4), drop_row=7)
    c = [(3, 7, y, x, 40) for y in range(8) for x in range(8)]
    rows = a + b + c + [a[5]]
    df = spark.createDataFrame(rows, "patch_id long, scene_id long, y short, x short, intensity short")
    for offsets in (glcm.HORIZONTAL, glcm.FOUR_DIRECTIONS):
        got = {(r["patch_id"], r["direction"]): r for r in glcm.patch_textures(df, offsets).collect()}
        for pid, pix in ((1, a), (2, b), (3, c)):
            for d, off in enumerate(offsets):
                want = _brute(pix, off)
                row = got[(pid, d)]
                for k, v in want.items():
                    assert row[k] == pytest.approx(v, rel=1e-9, abs=1e-12), (pid, d, k)
                assert row["scene_id"] == 7


def test_pixel_classifiers_cover_all_patches(spark, sf001):
    report = texture.pixel_trained_classifier(spark, sf001).first()
    assert report["accuracy"] > report["majority_share"] > 0
    patches = texture.glcm_features(spark, sf001).groupBy("scene_id").count().collect()
    shares = texture.pixel_scene_classification(spark, sf001).groupBy("scene_id").agg({"count": "sum"}).collect()
    assert sorted(map(tuple, patches)) == sorted(map(tuple, shares))


def test_pixels_are_not_sorted(spark, sf0001):
    """Sorting pixel rows spills many times their size on large tables."""
    plan = glcm.patch_textures(texture.read_pixels(spark, sf0001), glcm.FOUR_DIRECTIONS)._jdf.queryExecution().toString()
    assert "Window" not in plan and plan.count("Exchange") <= 2


def test_differing_copies_and_far_pixels(spark):
    """The highest level of a pixel counts; row ends are not neighbours of the next row or patch."""
    rows = [(1, 5, 0, 0, 10), (1, 5, 0, 0, 200), (1, 5, 0, 1, 40), (1, 5, 1, 0, None), (1, 5, 1, 7, 90),
            (2, 6, 0, 0, 90), (3, 6, 0, 0, None), (4, 7, -3, 30000, 255), (4, 7, -3, 30001, 255)]
    df = spark.createDataFrame(rows, "patch_id bigint, scene_id bigint, y smallint, x smallint, intensity smallint")
    got = {(r["patch_id"], r["scene_id"], r["pair_count"], r["contrast"]) for r in glcm.patch_textures(df).collect()}
    assert got == {(1, 5, 1, 25.0), (4, 7, 1, 0.0)}
