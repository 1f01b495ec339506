"""Agreement with MLlib's own tools: CrossValidator on the same folds, the
logistic regression training summary, and a reloaded published model."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import functions as F
from patchlearn.operators import models, splits
from patchlearn.operators.features import assembler
from patchlearn.plans import crossval, training


def test_cross_validator_on_hash_folds_matches_fold_loop(spark, sf0001):
    cv = crossval.Folds(spark, sf0001)
    try:
        spec = models.ModelSpec("decision_tree")
        mine = crossval.compare_models(cv, {"decision_tree": spec}, refit=False)
        accs = mine["decision_tree"]["fold_accuracy"]
        cvm = CrossValidator(
            estimator=Pipeline(stages=[assembler(), DecisionTreeClassifier(maxDepth=10, seed=42)]),
            estimatorParamMaps=ParamGridBuilder().build(), foldCol="fold", numFolds=10, parallelism=4,
            evaluator=MulticlassClassificationEvaluator(metricName="accuracy")).fit(cv.rows)
        assert cvm.avgMetrics[0] == pytest.approx(sum(accs) / len(accs), rel=1e-12)
    finally:
        cv.close()


def test_keyed_split_sides_match_hash_rule(spark, sf0001):
    rows = training.load_labelled(spark, sf0001).rows
    sided = splits.keyed_split(rows).select("b", "side").collect()
    assert all((r["b"] % 100 < 80) == (r["side"] == "train") for r in sided)
    assert splits.kfold_assign(rows).where(~F.col("fold").between(0, 9)).count() == 0
