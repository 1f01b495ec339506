"""Merging deliveries into the per-patch prediction table: idempotent,
order-independent, and never letting an older delivery win."""

from __future__ import annotations

import tempfile
from datetime import datetime

from pyspark.sql import functions as F

from patchlearn.config import FEATURES
from patchlearn.operators.models import FittedModel, ModelSpec
from patchlearn.operators.naive_bayes import NaiveBayesModel
from patchlearn.plans import labels, quality, scene

SCHEMA = ("patch_id long, scene_id long, tile_row int, tile_col int, "
          + ", ".join(f"{f} float" for f in FEATURES)
          + ", processing_version string, ingested_at timestamp")


def _model():
    # A made-up two-class model: class "b" wins when contrast is large.
    theta_a = [-1.0] + [-2.0] * 7
    theta_b = [-0.5] + [-2.0] * 7
    nb = NaiveBayesModel(["a", "b"], list(FEATURES), [-0.1, -5.0], [theta_a, theta_b])
    return FittedModel(ModelSpec("naive_bayes"), ["a", "b"], list(FEATURES), naive_bayes=nb)


def _rows(spark):
    t1, t2 = datetime(2026, 1, 1, 1), datetime(2026, 1, 2, 1)
    low, high = [0.1] * 8, [20.0] + [0.1] * 7
    data = [
        (1, 9, 0, 0, *low, "v1", t1),
        (1, 9, 0, 0, *high, "v2", t2),
        (1, 9, 0, 0, *high, "v2", t2),          # exact copy
        (2, 9, 0, 1, *high, "v1", t1),
        (2, 9, 0, 1, None, *low[1:], "v2", t2),  # newer but invalid
    ]
    return spark.createDataFrame(data, SCHEMA)


def test_upsert_is_idempotent_and_newest_wins(spark):
    rows = _rows(spark)
    model = _model()
    older = rows.where(F.col("processing_version") == "v1")
    newer = rows.where(F.col("processing_version") == "v2")
    folder = tempfile.mkdtemp(prefix="patchlearn-upsert-test-")
    scene.upsert_predictions(newer, model, folder, "one")
    scene.upsert_predictions(older, model, folder, "two")  # older rows arrive late, from another writer
    table = scene.current_predictions(spark, folder).collect()
    scene.upsert_predictions(newer, model, folder, "one")  # the same batch again
    assert sorted(scene.current_predictions(spark, folder).collect()) == sorted(table)
    got = {r["patch_id"]: r for r in table}
    assert len(got) == len(table) == 2
    assert got[1]["processing_version"] == "v2" and got[1]["predicted_label"] == "b"
    assert got[2]["processing_version"] == "v2" and got[2]["predicted_label"] is None


def test_scene_prediction_upsert_matches_current_rows(spark, sf0001):
    table = scene.scene_prediction_upsert(spark, sf0001)
    latest = quality.scene_patch_latest(spark, sf0001)
    keys = ["patch_id", "scene_id", "processing_version", "ingested_at"]
    assert table.count() == latest.count()
    assert table.select(*keys).exceptAll(latest.select(*keys)).count() == 0
    invalid = latest.where("NOT valid").select("patch_id")
    assert table.join(invalid, "patch_id").where("predicted_label IS NOT NULL").count() == 0


def test_labels_merge_into_an_existing_table(spark):
    # Made-up judgements: equal times are decided by the higher label_id.
    at = datetime(2026, 3, 1)
    rows = [(5, 1, "road", "ann", 1.0, at), (4, 1, "water", "bo", 1.0, at), (6, 2, "road", "ann", 1.0, at),
            (7, 1, " Water", "bo", 1.0, at)]
    columns = "label_id long, patch_id long, label string, annotator string, certainty double, labelled_at timestamp"
    folder = tempfile.mkdtemp(prefix="patchlearn-labels-test-")
    wanted = ["road", "road", "road", "water"]
    for i, row in enumerate(rows):
        labels.merge_judgements(spark.createDataFrame([row], columns), folder)
        current = {r["patch_id"]: r for r in labels.current_labels(spark, folder).collect()}
        assert current[1]["label"] == wanted[i]
    # The resubmitted judgement counts once, under its highest id.
    assert (current[1]["judgements"], current[1]["agreeing"]) == (2, 1)
    assert current[2]["judgements"] == 1
