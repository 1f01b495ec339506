"""Classifier settings, fitting and scoring behind one interface.

Decision trees, random forests and elastic-net logistic regression are stock
MLlib estimators over an assembled feature vector. Multinomial Naive Bayes is
the closed form of :mod:`patchlearn.operators.naive_bayes`. Every fitted
model adds the same three columns when it scores a table: ``prediction``
(DOUBLE label index), ``probability`` (ARRAY<DOUBLE>, one entry per class)
and ``top_probability`` (the probability of the predicted class).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patchlearn import config
from patchlearn.config import FEATURES, SEED
from patchlearn.operators import naive_bayes as nb
from patchlearn.operators.features import assembler


@dataclass(frozen=True)
class ModelSpec:
    """One model family with its settings; missing settings take the defaults."""

    family: str
    max_depth: int = config.TREE_MAX_DEPTH
    num_trees: int = config.FOREST_NUM_TREES
    smoothing: float = config.NB_SMOOTHING
    max_iter: int = config.LOGISTIC_HOLDOUT_ITER
    reg_param: float = config.LOGISTIC_REG_PARAM
    elastic_net_param: float = config.LOGISTIC_ELASTIC_NET
    seed: int = SEED
    extra: dict = field(default_factory=dict, compare=False, hash=False)


def standard_models(logistic_iterations: int = config.LOGISTIC_HOLDOUT_ITER) -> dict[str, ModelSpec]:
    """The four standard classifiers with their default settings, by model name."""
    return {
        "naive_bayes": ModelSpec("naive_bayes"),
        "random_forest": ModelSpec("random_forest"),
        "decision_tree": ModelSpec("decision_tree"),
        "logistic_regression": ModelSpec("logistic_regression", max_iter=logistic_iterations),
    }


def spec_from_candidate(row) -> ModelSpec:
    """A :class:`ModelSpec` from a model-settings row; nulls take defaults."""
    def pick(name, default):
        value = row[name]
        if value is None or (isinstance(value, float) and value != value):
            return default
        return value

    family = row["model_family"]
    return ModelSpec(
        family,
        max_depth=int(pick("max_depth", config.TREE_MAX_DEPTH)),
        num_trees=int(pick("num_trees", config.FOREST_NUM_TREES)),
        smoothing=float(pick("smoothing", config.NB_SMOOTHING)),
        max_iter=int(pick("max_iter", config.LOGISTIC_CV_ITER)),
        reg_param=float(pick("reg_param", config.LOGISTIC_REG_PARAM)),
        elastic_net_param=float(pick("elastic_net_param", config.LOGISTIC_ELASTIC_NET)),
    )


def mllib_estimator(spec: ModelSpec, features_col: str = "features", label_col: str = "label"):
    """The MLlib estimator for a tree, forest or logistic-regression spec.

    Forests remember each row's node between levels instead of walking every
    tree again; the trees are the same.
    """
    if spec.family == "decision_tree":
        return DecisionTreeClassifier(featuresCol=features_col, labelCol=label_col,
                                      maxDepth=spec.max_depth, seed=spec.seed)
    if spec.family == "random_forest":
        return RandomForestClassifier(featuresCol=features_col, labelCol=label_col,
                                      numTrees=spec.num_trees, maxDepth=spec.max_depth,
                                      seed=spec.seed, cacheNodeIds=True, checkpointInterval=-1)
    if spec.family == "logistic_regression":
        return LogisticRegression(featuresCol=features_col, labelCol=label_col,
                                  maxIter=spec.max_iter, regParam=spec.reg_param,
                                  elasticNetParam=spec.elastic_net_param,
                                  standardization=False, family="multinomial")
    raise ValueError(f"no MLlib estimator for family {spec.family!r}")


class FittedModel:
    """A fitted classifier that scores any table holding the feature columns."""

    def __init__(self, spec: ModelSpec, labels: list[str], features: list[str],
                 pipeline: PipelineModel | None = None,
                 naive_bayes: nb.NaiveBayesModel | None = None):
        self.spec = spec
        self.labels = labels
        self.features = features
        self.pipeline = pipeline
        self.naive_bayes = naive_bayes

    @property
    def classifier(self):
        """The fitted MLlib classifier (the last pipeline stage)."""
        return self.pipeline.stages[-1] if self.pipeline is not None else None

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``prediction``, ``probability`` and ``top_probability``."""
        if self.naive_bayes is not None:
            scored = nb.with_scores(df, self.naive_bayes.score_columns()).drop("raw_scores")
        else:
            raw = self.pipeline.transform(df)
            scored = raw.withColumn("probability", vector_to_array("probability")).drop(
                "features", "rawPrediction"
            )
        return scored.withColumn(
            "top_probability", F.element_at("probability", F.col("prediction").cast("int") + 1)
        )


def fit(spec: ModelSpec, train: DataFrame, labels: list[str],
        features: list[str] = FEATURES) -> FittedModel:
    """Fit ``spec`` on ``train`` (FLOAT features, DOUBLE ``label`` with metadata).

    When ``train`` already has the assembled ``feature_vector``, the model
    expects it in the tables it scores too.
    """
    if spec.family == "naive_bayes":
        model = nb.fit_naive_bayes(train, labels, features, spec.smoothing)
        return FittedModel(spec, labels, features, naive_bayes=model)
    if "feature_vector" in train.columns:
        stages = [mllib_estimator(spec, "feature_vector")]
    else:
        stages = [assembler(features), mllib_estimator(spec)]
    pipeline = Pipeline(stages=stages).fit(train)
    return FittedModel(spec, labels, features, pipeline=pipeline)


def require_all_classes(df: DataFrame, labels: list[str], label: str = "label",
                        part: str = "training rows") -> None:
    """Refuse to fit when a class has no rows: models would mislabel silently."""
    present = {int(r[0]) for r in df.select(label).distinct().collect()}
    missing = [labels[i] for i in range(len(labels)) if i not in present]
    if missing:
        raise ValueError(f"{part} lack classes {missing}; refusing to fit")
