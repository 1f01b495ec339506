"""Splits, metrics and Naive Bayes: properties, brute-force fits and MLlib agreement."""

from __future__ import annotations

import pytest
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F
from patchlearn.operators import features as feat
from patchlearn.operators import logistic, models, splits, trees
from patchlearn.operators import naive_bayes as nb
from patchlearn.plans import crossval, training


def _metric_rows(spark):
    pairs = [(0, 0)] * 3 + [(0, 1)] + [(1, 1)] * 2 + [(1, 0)] * 2 + [(2, 0), (2, 1)]
    return spark.createDataFrame([(float(a), float(b)) for a, b in pairs], "label double, prediction double")


def test_keyed_split_and_folds_ignore_partitioning(spark, sf0001):
    rows = training.load_labelled(spark, sf0001).rows
    a = {r["line_id"]: (r["side"], r["b"]) for r in splits.keyed_split(rows).collect()}
    b = {r["line_id"]: (r["side"], r["b"])
         for r in splits.keyed_split(rows.repartition(7).orderBy(F.rand(3))).collect()}
    assert a == b
    folds = splits.kfold_assign(rows.repartition(5)).groupBy("fold").count().collect()
    assert sorted(r["fold"] for r in folds) == list(range(10))
    assert sum(r["count"] for r in folds) == rows.count()


def test_stratified_split_exact_and_independent_of_bucketing(spark, sf001):
    rows = training.load_labelled(spark, sf001).rows.select("line_id", "string_label")
    fine = {r["line_id"]: r["side"] for r in splits.stratified_split(rows).collect()}
    coarse = {r["line_id"]: r["side"] for r in splits.stratified_split(rows, bucket_bits=1).collect()}
    assert fine == coarse
    per_class = {}
    for r in rows.collect():
        per_class.setdefault(r["string_label"], []).append(r["line_id"])
    for label, ids in per_class.items():
        train = sum(1 for i in ids if fine[i] == "train")
        assert train == int(0.8 * len(ids) + 0.5), label


def test_random_split_is_a_partition(spark, sf0001):
    rows = training.load_labelled(spark, sf0001).rows
    split = splits.random_split(rows)
    assert split.count() == rows.count()
    assert split.select("line_id").distinct().count() == rows.count()


def test_closed_form_naive_bayes_matches_mllib(spark, sf001):
    data = training.load_labelled(spark, sf001)
    sided = splits.keyed_split(data.rows)
    train, test = sided.where("side = 'train'"), sided.where("side = 'test'")
    mine = nb.fit_naive_bayes(train, data.labels)
    ml = NaiveBayes(smoothing=0.01, modelType="multinomial").fit(
        feat.assembler().transform(train))
    ours = {r["line_id"]: r for r in nb.with_scores(test, mine.score_columns()).collect()}
    theirs = ml.transform(feat.assembler().transform(test)).select(
        "line_id", "prediction", vector_to_array("probability").alias("p")).collect()
    for r in theirs:
        assert ours[r["line_id"]]["prediction"] == r["prediction"]
        assert ours[r["line_id"]]["probability"] == pytest.approx(r["p"], abs=1e-9)
    assert ml.pi.toArray() == pytest.approx(mine.log_prior, rel=1e-12)


def test_one_pass_fold_models_equal_separate_fits(spark, sf0001):
    data = training.load_labelled(spark, sf0001)
    rows = splits.kfold_assign(data.rows)
    folded = nb.fold_models(rows, data.labels)
    for k in (0, 3, 9):
        direct = nb.fit_naive_bayes(rows.where(F.col("fold") != k), data.labels)
        assert folded[k].log_prior == pytest.approx(direct.log_prior, rel=1e-12)
        for a, b in zip(folded[k].log_theta, direct.log_theta):
            assert a == pytest.approx(b, rel=1e-9)


def test_naive_bayes_cv_scores_laws(spark, sf0001):
    scores = crossval.naive_bayes_cv_scores(spark, sf0001).collect()
    total = training.load_labelled(spark, sf0001).rows.count()
    assert sum(r["score_rows"] for r in scores) == total
    for r in scores:
        assert r["fit_rows"] + r["score_rows"] == total
        assert r["accuracy"] == pytest.approx(r["correct"] / r["score_rows"])


def test_fitting_refuses_missing_class(spark, sf0001):
    data = training.load_labelled(spark, sf0001)
    with pytest.raises(ValueError):
        models.require_all_classes(data.rows.where("label != 2"), data.labels)


def test_coverage_check_covers_every_part_and_class(spark, sf0001):
    cov = training.class_coverage_check(spark, sf0001)
    labels = training.load_labelled(spark, sf0001).labels
    assert cov.count() == 22 * len(labels)
    training.require_coverage(cov)


def test_coverage_refuses_a_fold_without_a_class(spark):
    # Made-up rows: class "b" has a single row, so the fitting part of its
    # fold lacks it.
    rows = spark.createDataFrame(
        [(i, "a") for i in range(1, 200)] + [(1000, "b")], "line_id long, string_label string")
    counts = training.coverage_counts(rows)
    parts = ["train", "test"] + [f"fold_{k}_{s}" for k in range(10) for s in ("fit", "score")]
    grid = spark.createDataFrame([(p, c) for p in parts for c in ("a", "b")],
                                 "part string, string_label string")
    cov = grid.join(counts, ["part", "string_label"], "left").select(
        "part", "string_label", F.coalesce("rows", F.lit(0)).alias("rows"),
        F.coalesce(F.col("rows") == 0, F.lit(True)).alias("missing"))
    with pytest.raises(ValueError):
        training.require_coverage(cov)
    assert counts.where("part = 'train' OR part = 'test'").groupBy().sum("rows").first()[0] == 200


def test_fewer_fits_at_once_over_more_rows(spark, sf0001):
    """Each fit keeps a copy of its rows, so a large table must not be fitted 16 times at once."""
    with crossval.Folds(spark, sf0001) as cv:
        assert "feature_vector" in cv.rows.columns
        assert cv.fits_at_once() == crossval.CONCURRENT_FITS
        cores = spark.sparkContext.defaultParallelism
        cv.fit_rows = crossval.ROWS_PER_CORE * cores // 3
        assert cv.fits_at_once() == 3
        cv.fit_rows *= 100
        assert cv.fits_at_once() == 1


def test_large_training_table_in_one_file_uses_all_cores(spark, tmp_path, monkeypatch):
    """One file with one row group must not leave the parse and every fit to a single task."""
    monkeypatch.setattr(training, "LINES_PER_PARTITION", 2_000)
    cores = spark.sparkContext.defaultParallelism
    n = cores * training.LINES_PER_PARTITION
    # Training lines made up for this test.
    spark.range(0, n, 1, 1).selectExpr(
        "id AS line_id", "concat('made_up/', IF(id % 2 = 0, 'road', 'water'), '.csv') AS class_file",
        "CAST(id AS INT) AS line_no", "concat(id % 97, ',1,1,1,1,1,1,1') AS line",
        "timestamp'2026-01-01' AS loaded_at").write.parquet(str(tmp_path / "class_file_lines.parquet"))
    rows = training.load_labelled(spark, str(tmp_path)).rows
    sizes = [r["count"] for r in rows.groupBy(F.spark_partition_id().alias("part")).count().collect()]
    assert sum(sizes) == n and rows.select("line_id").distinct().count() == n
    assert len(sizes) == cores and max(sizes) < 1.2 * n / cores


def test_logistic_regressions_of_all_folds_share_few_passes(spark, tmp_path, monkeypatch):
    """Ten folds and the refit read the rows together, and reach the optimum that MLlib nears."""
    # Training lines made up for this test: three overlapping classes.
    spark.range(0, 1500, 1, 2).selectExpr("id", "id % 3 AS c", *[f"rand({k}) AS r{k}" for k in range(8)]).selectExpr(
        "id AS line_id", "concat('made_up/', element_at(array('road', 'water', 'building'), CAST(c + 1 AS INT)), '.csv') AS class_file",
        "CAST(id AS INT) AS line_no",
        "concat_ws(',', 9 * r0 + 4 * c, 3 * r1, r2 + c % 2, r3, r4, 2 * r5, 5 * r6 + c, r7) AS line",
        "timestamp'2026-01-01' AS loaded_at").write.parquet(str(tmp_path / "class_file_lines.parquet"))
    passes, one_pass = [], logistic._pass
    monkeypatch.setattr(logistic, "_pass", lambda *a: passes.append(1) or one_pass(*a))
    spec = models.ModelSpec("logistic_regression", max_iter=300)
    with crossval.Folds(spark, str(tmp_path)) as cv:
        fitted = logistic.fit_folds(cv.rows, len(cv.labels), spec, cv.folds)
        assert 2 < len(passes) < 20
        scores = crossval.compare_models(cv, {"logistic_regression": spec})["logistic_regression"]
        assert len(passes) < 40
        for k in (3, 10):
            exact = models.mllib_estimator(spec, "feature_vector").setTol(1e-13).setMaxIter(3000).fit(
                cv.rows.where(F.col("fold") != k))
            assert fitted[k].intercepts == pytest.approx(list(exact.interceptVector), abs=1e-3)
            assert [w for c in fitted[k].weights for w in c] == pytest.approx(
                list(exact.coefficientMatrix.toArray().ravel()), abs=1e-3)
            held = cv.rows.where(F.col("fold") == k) if k < cv.folds else cv.rows
            right = exact.transform(held).where("prediction = label").count() / held.count()
            mine = scores["fold_accuracy"][k] if k < cv.folds else scores["refit_accuracy"]
            assert mine == pytest.approx(right, abs=1e-9)


def test_trees_of_all_folds_share_one_pass_per_level(spark, tmp_path, monkeypatch):
    """Over large tables ten folds and the refit grow together, and decide as MLlib's trees do."""
    # Training lines made up for this test: few values, so that every cut between them is considered.
    spark.range(0, 3000, 1, 2).selectExpr("id", *[f"CAST({k + 9} * rand({k}) AS INT) AS r{k}" for k in range(8)]).selectExpr(
        "id AS line_id", """concat('made_up/', CASE WHEN r0 + r1 + 2 * rand(9) > 11 THEN 'road' WHEN r2 * r3 > 25 THEN 'water'
            ELSE 'building' END, '.csv') AS class_file""",
        "CAST(id AS INT) AS line_no", "concat_ws(',', r0, r1, r2, r3, r4, r5, r6, r7) AS line",
        "timestamp'2026-01-01' AS loaded_at").write.parquet(str(tmp_path / "class_file_lines.parquet"))
    passes, one_pass = [], trees._pass
    monkeypatch.setattr(trees, "_pass", lambda *a: passes.append(1) or one_pass(*a))
    specs = {"decision_tree": models.ModelSpec("decision_tree", max_depth=4),
             "random_forest": models.ModelSpec("random_forest", max_depth=6)}
    with crossval.Folds(spark, str(tmp_path)) as cv:
        apart = crossval.compare_models(cv, specs)
        assert not passes
        monkeypatch.setattr(crossval, "SHARED_TREE_ROWS", 1000)
        shared = crossval.compare_models(cv, specs)
    assert len(passes) == 10
    assert shared["decision_tree"]["fold_accuracy"] == pytest.approx(apart["decision_tree"]["fold_accuracy"], abs=1e-12)
    assert shared["decision_tree"]["refit_accuracy"] == pytest.approx(apart["decision_tree"]["refit_accuracy"], abs=1e-12)
    assert shared["random_forest"]["fold_rows"] == apart["random_forest"]["fold_rows"]
    # Forests draw their rows and features at random, each in its own way.
    mean = [sum(r["random_forest"]["fold_accuracy"]) / 10 for r in (shared, apart)]
    assert mean[0] == pytest.approx(mean[1], abs=0.03)
