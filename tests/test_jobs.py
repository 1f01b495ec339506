"""Laws of the model and scene jobs, and hand-worked cases where the result is exact."""

from __future__ import annotations

from collections import Counter, defaultdict
from statistics import mean, stdev

import pytest
from pyspark.sql import functions as F

from patchlearn.config import FEATURES, MODEL_ORDER
from patchlearn.plans import crossval, labels, quality, scene, training
from patchlearn.session import table_in


@pytest.fixture(scope="module")
def predictions(spark, sf0001):
    return scene.scene_patch_predictions(spark, sf0001).collect()


@pytest.fixture(scope="module")
def bayes_accuracies(spark, sf0001):
    return [r.accuracy for r in crossval.naive_bayes_cv_scores(spark, sf0001).collect()]


def test_feature_vectors_hold_the_labelled_rows(spark, sf0001):
    want = {r.line_id: ([r[f] for f in FEATURES], r.string_label, r.label)
            for r in training.labelled_training_load(spark, sf0001).collect()}
    rows = training.assembled_feature_vectors(spark, sf0001).collect()
    assert len(rows) == len(want)
    assert {r.line_id: (r.features, r.string_label, r.label) for r in rows} == want


def test_patch_predictions_agree_with_scene_shares(spark, sf0001, predictions):
    counts = Counter((r.scene_id, r.predicted_label) for r in predictions)
    shares = scene.all_scene_shares(spark, sf0001).collect()
    assert {(r.scene_id, r.predicted_label): r["count"] for r in shares} == counts
    assert len({r.patch_id for r in predictions}) == len(predictions)
    assert all(0 < r.top_probability <= 1 for r in predictions)


def test_class_grid_gives_the_majority_of_each_block(spark, sf0001, predictions):
    blocks = defaultdict(Counter)
    for r in predictions:
        blocks[r.scene_id, r.tile_row // 32, r.tile_col // 32][-r.prediction, r.predicted_label] += 1
    want = {}
    for key, votes in blocks.items():
        n, (_, label) = max((n, vote) for vote, n in votes.items())
        want[key] = (votes.total(), label, n / votes.total())
    got = {(r.scene_id, r.block_row, r.block_col): (r.patches, r.majority_label, r.majority_share)
           for r in scene.scene_class_grid(spark, sf0001).collect()}
    assert got == want


def test_ground_truth_accuracy_counts_matching_labels(spark, sf0001, predictions):
    merged = {r.patch_id: r for r in labels.merged_labels(spark, sf0001).collect()}
    hits, sure = defaultdict(list), defaultdict(list)
    for r in predictions:
        if r.patch_id in merged:
            m = merged[r.patch_id]
            hits[r.scene_id].append(m.label == r.predicted_label)
            if m.agreeing == m.judgements:
                sure[r.scene_id].append(m.label == r.predicted_label)
    rows = scene.scene_ground_truth_accuracy(spark, sf0001).collect()
    assert {r.scene_id: (r.labelled, r.correct) for r in rows} == {s: (len(h), sum(h)) for s, h in hits.items()}
    for r in rows:
        assert r.accuracy == pytest.approx(r.correct / r.labelled)
        assert r.unanimous_accuracy == (pytest.approx(mean(sure[r.scene_id])) if sure[r.scene_id] else None)


def test_site_trend_counts_every_patch_of_a_known_scene(spark, sf0001, predictions):
    known = {r.scene_id for r in spark.read.parquet(table_in(sf0001, "scenes")).collect()}
    rows, total = scene.site_share_trend(spark, sf0001).collect(), defaultdict(float)
    for r in rows:
        total[r.site, r.month] += r.share
        assert r.site == r.site.strip().lower() and r.month.day == 1
    assert all(t == pytest.approx(1) for t in total.values())
    assert sum(r.patches for r in rows) == sum(r.scene_id in known for r in predictions)


def test_bayes_shares_and_drift_cover_the_usable_patches(spark, sf0001):
    usable = {r.scene_id: r.usable for r in quality.scene_quality_report(spark, sf0001).collect() if r.usable}
    counts = Counter()
    for r in scene.naive_bayes_scene_shares(spark, sf0001).collect():
        counts[r.scene_id] += r["count"]
    assert counts == usable
    drift = scene.scene_feature_drift(spark, sf0001).collect()
    assert Counter(r.scene_id for r in drift) == dict.fromkeys(usable, len(FEATURES))
    values = [r.entropy for r in training.valid_lines(spark, sf0001).select("entropy").collect()]
    for r in drift:
        assert r.patches == usable[r.scene_id]
        if r.feature == "entropy":
            assert r.drift == pytest.approx((r.scene_mean - mean(values)) / stdev(values))


def test_a_patch_that_moved_counts_in_its_newest_scene_only(spark, sf0001, tmp_path):
    patches = spark.read.parquet(table_in(sf0001, "scene_patches"))
    current = scene.current_valid_patches(spark, sf0001, scene.DEFAULT_SCENE)
    one = current.first().patch_id
    later = patches.where(F.col("patch_id") == one).limit(1).withColumns({
        "scene_id": F.lit(-5).cast("long"), "ingested_at": F.expr("ingested_at + INTERVAL 3650 DAYS")})
    patches.unionByName(later).write.parquet(table_in(str(tmp_path), "scene_patches"))
    left = scene.current_valid_patches(spark, str(tmp_path), scene.DEFAULT_SCENE)
    assert {r.patch_id for r in left.collect()} == {r.patch_id for r in current.collect()} - {one}


def test_feature_importances(spark, sf0001):
    by_model = defaultdict(list)
    for r in scene.tree_feature_importance(spark, sf0001).collect():
        by_model[r.model].append(r)
    assert set(by_model) == {"decision_tree", "random_forest"}
    for rows in by_model.values():
        rows.sort(key=lambda r: (-r.importance, r.feature))
        assert [r["rank"] for r in rows] == list(range(1, 9))
        assert {r.feature for r in rows} == set(FEATURES)
        assert sum(r.importance for r in rows) == pytest.approx(1) and rows[-1].importance >= 0


def test_model_comparison_and_fold_scores(spark, sf0001, bayes_accuracies):
    folds = defaultdict(dict)
    for r in crossval.cv_fold_scores(spark, sf0001).collect():
        folds[r.model][r.fold] = r.accuracy
    rows = {r.model: r for r in crossval.cv_model_comparison(spark, sf0001, concurrent_fits=8).collect()}
    assert set(rows) == set(folds) == set(MODEL_ORDER)
    assert sorted(folds["naive_bayes"].values()) == pytest.approx(sorted(bayes_accuracies))
    for name, r in rows.items():
        assert r.cv_accuracy == pytest.approx(mean(folds[name].values()))
        assert r.cv_std == pytest.approx(stdev(folds[name].values()))
        assert 0 <= r.refit_accuracy <= 1 and r.seconds > 0
    hits = defaultdict(list)
    held_out = crossval.out_of_fold_predictions(spark, sf0001).collect()
    for r in held_out:
        hits[r.fold].append(r.correct)
        assert r.correct == (r.label == r.prediction)
    assert {k: mean(h) for k, h in hits.items()} == pytest.approx(folds["decision_tree"])
    assert len({r.line_id for r in held_out}) == training.valid_lines(spark, sf0001).count()


def test_report_lines(spark, monkeypatch):
    rows = [("naive_bayes", 0.5, 0.1, 0.61238, 1.5), ("random_forest", 0.5, 0.1, 1.0, 12.345678)]
    monkeypatch.setattr(crossval, "cv_model_comparison", lambda *_, **__: spark.createDataFrame(
        rows, "model string, cv_accuracy double, cv_std double, refit_accuracy double, seconds double"))
    assert {r.line for r in crossval.model_report_lines(spark, "").collect()} == {
        "Naive Bayes: Accuracy = 61.24% | Time = 1.50s", "Random Forest: Accuracy = 100.00% | Time = 12.35s"}


def test_parameter_grid(spark, sf0001, bayes_accuracies):
    given = {r.candidate_id: r for r in spark.read.parquet(table_in(sf0001, "model_candidates")).collect()}
    grid = crossval.param_grid_search(spark, sf0001).collect()
    assert {r.candidate_id: r.model_family for r in grid} == {i: r.model_family for i, r in given.items()}
    for r in grid:
        assert 0 <= r.cv_accuracy <= 1
        if r.model_family == "naive_bayes" and given[r.candidate_id].smoothing in (None, 0.01):
            assert (r.cv_accuracy, r.cv_std) == pytest.approx((mean(bayes_accuracies), stdev(bayes_accuracies)))


@pytest.mark.parametrize("scores, want", [
    ([(3, 0.9), (2, 0.9), (1, 0.4)], (2, 0.9, 0.9)), ([(1, 0.4), (5, 0.7)], (5, 0.7, 0.4)), ([(4, 0.2)], (4, 0.2, None))])
def test_best_setting(spark, monkeypatch, scores, want):
    monkeypatch.setattr(crossval, "param_grid_search", lambda *_, **__: spark.createDataFrame(
        [(i, "decision_tree", a, 0.0) for i, a in scores],
        "candidate_id bigint, model_family string, cv_accuracy double, cv_std double"))
    best = crossval.best_model_selection(spark, "").first()
    assert (best.candidate_id, best.cv_accuracy, best.runner_up_accuracy) == want
