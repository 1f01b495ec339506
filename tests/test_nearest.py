"""Nearest rows against comparing every pair."""

from __future__ import annotations

import numpy as np
import pytest

from patchlearn.config import FEATURES
from patchlearn.operators import nearest
from patchlearn.plans import review, scene
from patchlearn.plans.training import load_labelled

POINTS = "id long, point array<double>"


def by_hand(queries, references, k):
    ids, rows = np.array([i for i, _ in references]), np.array([p for _, p in references], "f8")
    out = {}
    for q, p in queries:
        away = np.sqrt(((rows - np.array(p)) ** 2).sum(axis=1))
        for rank, at in enumerate(np.lexsort((ids, away))[:k], 1):
            out[q, rank] = (ids[at], pytest.approx(away[at]))
    return out


@pytest.mark.parametrize("cell_rows, queries_per_task", [(50, 7), (5000, 20_000)])
def test_equals_comparing_every_pair(spark, monkeypatch, cell_rows, queries_per_task):
    monkeypatch.setattr(nearest, "QUERIES_PER_TASK", queries_per_task)
    rng = np.random.default_rng(3)
    # Whole numbers, so that many distances tie; a third of the rows in one place.
    rows = np.vstack([rng.integers(0, 12, (800, 3)), np.full((400, 3), 5)]).astype("f8")
    references = [(int(i), p.tolist()) for i, p in zip(rng.permutation(10_000), rows)]
    queries = [(i, p.tolist()) for i, p in enumerate(rng.integers(-5, 17, (150, 3)).astype("f8"))]
    got = nearest.nearest_rows(spark.createDataFrame(queries, POINTS), spark.createDataFrame(references, POINTS), 5, cell_rows)
    assert {(r.query, r["rank"]): (r.id, r.distance) for r in got.collect()} == by_hand(queries, references, 5)


def test_few_references(spark):
    queries = spark.createDataFrame([(1, [0.0]), (2, [9.0])], POINTS)
    got = nearest.nearest_rows(queries, spark.createDataFrame([(7, [1.0]), (8, [5.0])], POINTS), 5)
    assert {(r.query, r["rank"]): r.id for r in got.collect()} == {(1, 1): 7, (1, 2): 8, (2, 1): 8, (2, 2): 7}
    assert nearest.nearest_rows(queries, spark.createDataFrame([], POINTS), 5).count() == 0


def test_examples_for_doubtful_patches(spark, sf0001):
    data = load_labelled(spark, sf0001)
    rows = data.rows.toPandas()
    spread = rows[FEATURES].to_numpy("f8").std(axis=0, ddof=1)
    unique = rows.sort_values("line_id").drop_duplicates(["string_label", *FEATURES])
    references = list(zip(unique["line_id"].tolist(), (unique[FEATURES].to_numpy("f8") / spread).tolist()))
    patches = scene.doubtful_patches(spark, sf0001, data).toPandas()
    queries = list(zip(patches["patch_id"].tolist(), (patches[FEATURES].to_numpy("f8") / spread).tolist()))
    labels = dict(zip(rows["line_id"], rows["string_label"]))
    got = review.similar_training_rows(spark, sf0001).collect()
    assert {(r.patch_id, r["rank"]): (r.line_id, r.distance) for r in got} == by_hand(queries, references, 5)
    assert all(r.string_label == labels[r.line_id] for r in got)
