"""Multinomial Naive Bayes in closed form, as DataFrame aggregates.

Fitting is one grouped sum per class (the same statistics MLlib gathers);
the K x d log-parameters are formed on the driver from those sums and
scoring is a plain SQL expression per class, so predictions stay inside
code generation and are exactly reproducible. Because the statistics are
additive, all cross-validation folds are fitted from one pass: the fit of
fold k is the total minus fold k's own sums.

For N rows, n_c of class c, S_cj the sum of feature j over class c, K
classes, d features and smoothing lambda::

    log_prior_c = ln((n_c + lambda) / (N + K lambda))
    log_theta_cj = ln((S_cj + lambda) / (sum_j S_cj + d lambda))
    score_c(x) = log_prior_c + sum_j log_theta_cj x_j

The prediction is the highest score, ties going to the smaller label index.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patchlearn.config import FEATURES, NB_SMOOTHING


@dataclass(frozen=True)
class ClassStats:
    """Row count and per-feature sums of each class (index = label)."""

    counts: list[float]
    sums: list[list[float]]

    def minus(self, other: "ClassStats") -> "ClassStats":
        return ClassStats(
            [a - b for a, b in zip(self.counts, other.counts)],
            [[a - b for a, b in zip(r, o)] for r, o in zip(self.sums, other.sums)],
        )


def class_stats_frame(df: DataFrame, features: list[str] = FEATURES, label: str = "label",
                      by: list[str] | None = None) -> DataFrame:
    """Per-class row counts and feature sums (as DOUBLE), one row per group."""
    keys = list(by or []) + [label]
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        *[F.sum(F.col(c).cast("double")).alias(c) for c in features],
    )


def collect_stats(stats: DataFrame, num_classes: int, features: list[str] = FEATURES,
                  label: str = "label", by: str | None = None) -> dict:
    """Bring the (bounded, groups x K x d) statistics to the driver."""
    out: dict = {}
    for r in stats.collect():
        g = r[by] if by else None
        entry = out.setdefault(
            g, ClassStats([0.0] * num_classes, [[0.0] * len(features) for _ in range(num_classes)])
        )
        c = int(r[label])
        entry.counts[c] = float(r["n"])
        entry.sums[c] = [float(r[f] or 0.0) for f in features]
    return out


@dataclass(frozen=True)
class NaiveBayesModel:
    """Fitted multinomial Naive Bayes parameters."""

    labels: list[str]
    features: list[str]
    log_prior: list[float]
    log_theta: list[list[float]]
    smoothing: float = NB_SMOOTHING

    @staticmethod
    def from_stats(stats: ClassStats, labels: list[str], features: list[str] = FEATURES,
                   smoothing: float = NB_SMOOTHING) -> "NaiveBayesModel":
        k, d = len(labels), len(features)
        total = sum(stats.counts)
        log_prior = [math.log((n + smoothing) / (total + k * smoothing)) for n in stats.counts]
        log_theta = []
        for row in stats.sums:
            denom = sum(row) + d * smoothing
            log_theta.append([math.log((s + smoothing) / denom) for s in row])
        return NaiveBayesModel(labels, list(features), log_prior, log_theta, smoothing)

    def parameters(self, spark: SparkSession) -> DataFrame:
        """One row per class and feature: label, string_label, feature, log_prior, log_theta."""
        rows = [
            (float(c), name, f, self.log_prior[c], self.log_theta[c][j])
            for c, name in enumerate(self.labels)
            for j, f in enumerate(self.features)
        ]
        return spark.createDataFrame(
            rows, "label double, string_label string, feature string, log_prior double, log_theta double"
        )

    def score_columns(self) -> list[Column]:
        """score_c for every class, as SQL expressions over DOUBLE features."""
        cols = []
        for c in range(len(self.labels)):
            expr = F.lit(self.log_prior[c])
            for j, f in enumerate(self.features):
                expr = expr + F.lit(self.log_theta[c][j]) * F.col(f).cast("double")
            cols.append(expr)
        return cols


def with_scores(df: DataFrame, scores: list[Column]) -> DataFrame:
    """Add ``raw_scores``, ``probability`` (arrays) and ``prediction``.

    The class scores are built once as one array; the prediction (first
    largest score, so ties go to the smaller label) and the posterior
    exp(s_c - M) / sum_k exp(s_k - M) are array functions over it, which keeps
    the expression small however many classes there are.
    """
    scored = df.withColumn("raw_scores", F.array(*scores))
    raw = F.col("raw_scores")
    top = F.array_max(raw)
    first_best = (F.array_position(raw, top) - 1).cast("double")
    exps = F.transform(raw, lambda v: F.exp(v - top))
    probability = F.transform(
        exps, lambda e: e / F.aggregate(exps, F.lit(0.0), lambda acc, x: acc + x))
    return scored.withColumn("prediction", first_best).withColumn("probability", probability)


def fit_naive_bayes(df: DataFrame, labels: list[str], features: list[str] = FEATURES,
                    smoothing: float = NB_SMOOTHING, label: str = "label") -> NaiveBayesModel:
    """Fit on ``df`` (FLOAT features, DOUBLE label); K comes from ``labels``."""
    stats = collect_stats(class_stats_frame(df, features, label), len(labels), features, label)
    empty = ClassStats([0.0] * len(labels), [[0.0] * len(features) for _ in labels])
    return NaiveBayesModel.from_stats(stats.get(None, empty), labels, features, smoothing)


def fold_models(df: DataFrame, labels: list[str], fold_col: str = "fold", folds: int = 10,
                features: list[str] = FEATURES, smoothing: float = NB_SMOOTHING,
                label: str = "label") -> dict[int, NaiveBayesModel]:
    """Fit the model of every cross-validation fold from one aggregation.

    Fold k's model is fitted on all rows outside fold k, whose statistics are
    the totals minus fold k's own.
    """
    k = len(labels)
    per_fold = collect_stats(class_stats_frame(df, features, label, [fold_col]), k, features,
                             label, fold_col)
    zero = ClassStats([0.0] * k, [[0.0] * len(features) for _ in range(k)])
    total = zero
    for s in per_fold.values():
        total = ClassStats(
            [a + b for a, b in zip(total.counts, s.counts)],
            [[a + b for a, b in zip(r, o)] for r, o in zip(total.sums, s.sums)],
        )
    return {
        f: NaiveBayesModel.from_stats(total.minus(per_fold.get(f, zero)), labels, features, smoothing)
        for f in range(folds)
    }


def fold_score_columns(models: dict[int, NaiveBayesModel], fold_col: str = "fold") -> list[Column]:
    """Per-class scores that use the model of the row's own fold (0, 1, ...)."""
    in_order = [models[f] for f in range(len(models))]
    return indexed_scores([m.log_prior for m in in_order], [m.log_theta for m in in_order],
                          in_order[0].features, F.col(fold_col))


def indexed_scores(constants: list[list[float]], weights: list[list[list[float]]],
                   features: list[str], which: Column) -> list[Column]:
    """Per-class linear scores by the model with the number ``which``.

    Each parameter is looked up in a constant array over the models, so the
    expressions don't grow with their number.
    """
    def of_model(values: list[float]) -> Column:
        return F.get(F.array(*[F.lit(v) for v in values]), which)

    cols = []
    for c in range(len(constants[0])):
        expr = of_model([m[c] for m in constants])
        for j, f in enumerate(features):
            expr = expr + of_model([m[c][j] for m in weights]) * F.col(f).cast("double")
        cols.append(expr)
    return cols
