"""Calibration against pooling adjacent violators by hand."""

from __future__ import annotations

import random

import numpy as np
import pytest

from patchlearn.plans import crossval


def pooled(points):
    """Never falling least-squares fit of (confidence, correct) pairs: confidences and values."""
    xs = sorted({x for x, _ in points})
    blocks = [[sum(c for x, c in points if x == v), sum(x == v for x, _ in points), 1] for v in xs]
    i = 0
    while i + 1 < len(blocks):
        if blocks[i][0] / blocks[i][1] > blocks[i + 1][0] / blocks[i + 1][1]:
            blocks[i] = [a + b for a, b in zip(blocks[i], blocks.pop(i + 1))]
            i = max(i - 1, 0)
        else:
            i += 1
    return xs, [total / n for total, n, k in blocks for _ in range(k)]


def test_calibration_equals_pooling_by_hand(spark):
    rng = random.Random(2)
    points = [(x := rng.choice([0.3, 0.42, 0.5, 0.61, 0.7, 0.85, 0.9, 1.0]), rng.random() < x - 0.1) for _ in range(400)]
    model = crossval.fit_calibration(spark.createDataFrame(points, "confidence double, correct boolean"))
    asked = [0.0, 0.3, 0.36, 0.42, 0.55, 0.61, 0.77, 0.9, 0.95, 1.0]
    got = model.transform(spark.createDataFrame([(x,) for x in asked], "top_probability double")).collect()
    xs, values = pooled(points)
    assert [r.calibrated_probability for r in got] == pytest.approx(np.interp(asked, xs, values).tolist())


def test_calibrated_patches(spark, sf0001):
    rows = crossval.confidence_calibration(spark, sf0001).orderBy("top_probability").collect()
    values = [r.calibrated_probability for r in rows]
    assert len(rows) == len({r.patch_id for r in rows}) > 0
    assert values == sorted(values) and 0 <= values[0] and values[-1] <= 1
