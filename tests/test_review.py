"""Outliers against numpy, and change points against every way to cut a series."""

from __future__ import annotations

import math
import random
from datetime import date
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from patchlearn.config import FEATURES
from patchlearn.operators.change_points import best_cuts, change_points
from patchlearn.operators.class_distance import fit_class_distance, rare_distances
from patchlearn.plans import review, scene
from patchlearn.plans.training import load_labelled


def cheapest(values):
    """Try every set of cuts."""
    n = len(values)
    noise = sum((b - a) ** 2 for a, b in zip(values, values[1:])) / (n - 1) / 2

    def cost(cuts):
        runs = [values[a:b] for a, b in zip((0, *cuts), (*cuts, n))]
        return sum((v - sum(r) / len(r)) ** 2 for r in runs for v in r) + 3 * noise * math.log(n) * len(cuts)

    every = [c for k in range(n) for c in combinations(range(1, n), k)]
    least = min(map(cost, every))
    return next(c for c in every if cost(c) <= least + 1e-12)


def test_cuts_equal_every_way_to_cut():
    rng = random.Random(4)
    for _ in range(150):
        levels = [rng.choice([0, 0.2, 0.5, 1]) for _ in range(rng.randrange(1, 4))]
        values = [min(1, max(0, v + rng.choice([0, 0.02, -0.03]))) for v in levels for _ in range(rng.randrange(1, 5))]
        assert best_cuts(values) == (cheapest(values) if len(values) > 1 else ())


def test_change_points_of_sites(spark):
    months = [date(2025, m, 1) for m in range(1, 11)]
    rows = []
    for i, month in enumerate(months):  # water appears in July for good
        water = (0.5 if i >= 6 else 0.0) + 0.01 * (i % 2)
        rows += [("lake", month, "road", 1 - water)] + ([("lake", month, "water", water)] if water else [])
        rows.append(("town", month, "road", 1.0))
    got = change_points(spark.createDataFrame(rows, "site string, month date, predicted_label string, share double"))
    found = {(r.site, r.predicted_label): r for r in got.collect()}
    assert set(found) == {("lake", "road"), ("lake", "water")}
    water = found["lake", "water"]
    assert water.month == months[6] and (water.share_before, water.share_after) == pytest.approx((0.005, 0.505))


def test_outliers_equal_numpy(spark, sf001):
    data = load_labelled(spark, sf001)
    train = data.rows.select("label", *FEATURES).toPandas().to_numpy("f8")
    labels, x = train[:, 0].astype(int), train[:, 1:]
    means = np.array([x[labels == k].mean(axis=0) for k in range(len(data.labels))])
    inverse = np.linalg.inv((x - means[labels]).T @ (x - means[labels]) / (len(x) - len(means)))

    def distances(v):
        return np.sqrt([np.einsum("ij,jk,ik->i", v - m, inverse, v - m) for m in means]).T

    own = distances(x)[np.arange(len(x)), labels]
    want = {}
    for r in scene.current_valid_patches(spark, sf001).collect():
        d = distances(np.array([[r[f] for f in FEATURES]]))[0]
        share = (own >= d.min() * (1 - 1e-12)).mean()
        if share < 0.001:
            want[r.patch_id] = (data.labels[d.argmin()], d.min(), share)
    got = {r.patch_id: (r.nearest_label, r.distance, r.training_share)
           for r in review.scene_outlier_patches(spark, sf001).collect()}
    assert set(got) == set(want)
    for k, (label, distance, share) in want.items():
        assert got[k] == (label, pytest.approx(distance), pytest.approx(share))


def test_shares_of_the_tail_are_exact(spark):
    rng = random.Random(9)
    reference = [rng.choice([round(rng.gauss(0, 1), 2), 3.0]) for _ in range(5000)]
    rows = [(i, i / 10) for i in range(-20, 45)] + [(99, 3.0)]
    got = rare_distances(spark.createDataFrame(rows, "id int, distance double"),
                         spark.createDataFrame([(v,) for v in reference], "distance double"), 0.6)
    want = {i: sum(v >= d for v in reference) / 5000 for i, d in rows}
    assert {r.id: r.training_share for r in got.collect()} == {i: s for i, s in want.items() if s < 0.6}


def test_features_that_follow_from_others_are_refused(spark):
    rows = spark.range(100).select((F.col("id") % 2).cast("double").alias("label"), F.rand(1).alias("a"), F.rand(2).alias("b"))
    for extra in (F.lit(1.0), F.col("a") * 2 - F.col("b")):
        with pytest.raises(ValueError, match="no inverse"):
            fit_class_distance(rows.withColumn("c", extra), ["x", "y"], ["a", "b", "c"])
