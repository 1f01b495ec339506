"""Elastic-net logistic regression of all cross-validation folds at once.

The models are softmax regressions fitted to the optimum of MLlib's objective
for unstandardised features, for N rows, K classes and d features::

    mean of -ln p(class of row) + reg * (mix * sum |w| + (1 - mix) / 2 * sum w^2)

where intercepts carry no penalty. Each pass over the rows sums the gradient
and curvature of every fold's model, a square as wide as K (d + 1) each, and
Newton's method needs about ten passes where a method that follows the
gradient alone needs over a hundred for every fold. The sums are added up by
Spark; only they reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patchlearn.config import FEATURES
from patchlearn.operators import naive_bayes as nb

# Relative gain of the objective below which a model is at its optimum.
TOLERANCE = 1e-9
# Rows whose scores are held at once.
BLOCK_ROWS = 256
# Most rounds over the coordinates of one quadratic approximation.
SWEEPS = 2000
# With fewer iterations a fit stops early, and its result depends on the way MLlib takes.
LEAST_ITERATIONS = 100
# Widest curvature square that is summed for each fold; more classes are left to MLlib.
WIDEST = 256


@dataclass(frozen=True)
class LogisticModel:
    """Intercept and feature weights of each class (index = label)."""

    intercepts: list[float]
    weights: list[list[float]]


def row_sums(x: np.ndarray, label: np.ndarray, used: np.ndarray, params: np.ndarray) -> np.ndarray:
    """Loss, gradient and curvature of each model, summed over rows.

    ``x`` has a column per row and starts with a line of ones, ``used`` says
    which rows each model is fitted on, and ``params`` is models x classes x
    lines of ``x``. Curvature comes as the upper triangles over classes and
    over lines of ``x``.
    """
    models, classes, lines = params.shape
    scores = (params.transpose(1, 0, 2).reshape(-1, lines) @ x).reshape(classes, models, -1)
    own = np.take_along_axis(scores, label[None, None, :], axis=0)[0]
    top = scores.max(axis=0)
    share = np.exp(scores - top)
    total = share.sum(axis=0)
    loss = ((np.log(total) + top - own) * used).sum(axis=1)
    share /= total
    weighted = share * used
    pairs = list(zip(*np.triu_indices(classes)))
    spread = np.empty((len(pairs), *used.shape))
    for k, (a, b) in enumerate(pairs):
        np.multiply(weighted[a], share[b], out=spread[k])
        if a == b:
            np.subtract(spread[k], weighted[a], out=spread[k])
    i, j = np.triu_indices(lines)
    curvature = -(spread.reshape(len(pairs) * models, -1) @ (x[i] * x[j]).T).reshape(len(pairs), models, -1)
    error = weighted - (np.arange(classes)[:, None] == label)[:, None, :] * used
    gradient = (error.reshape(classes * models, -1) @ x.T).reshape(classes, models, -1)
    return np.concatenate([loss[:, None], gradient.transpose(1, 0, 2).reshape(models, -1),
                           curvature.transpose(1, 0, 2).reshape(models, -1)], axis=1)


def unpack(sums: np.ndarray, classes: int, lines: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Loss, gradient and full curvature matrix of each model from ``row_sums``."""
    size = classes * lines
    a, b = np.triu_indices(classes)
    i, j = np.triu_indices(lines)
    upper = sums[:, 1 + size:].reshape(-1, len(a), len(i))
    blocks = np.empty((len(sums), len(a), lines, lines))
    blocks[:, :, i, j] = blocks[:, :, j, i] = upper
    full = np.empty((len(sums), classes, lines, classes, lines))
    full[:, a, :, b, :] = full[:, b, :, a, :] = blocks.transpose(1, 0, 2, 3)
    return sums[:, 0], sums[:, 1:1 + size], full.reshape(-1, size, size)


def newton_target(params: np.ndarray, gradient: np.ndarray, curvature: np.ndarray,
                  l1: np.ndarray, l2: np.ndarray) -> np.ndarray:
    """Minimum of each model's quadratic approximation plus penalties.

    Rounds over the coordinates find which weights are zero; the others then
    follow from linear equations, unless that would change a sign.
    """
    new = params.copy()
    slope = gradient + l2 * params
    curvature = curvature + np.diag(l2)
    steep = np.einsum("mii->mi", curvature) + 1e-12
    for sweep in range(SWEEPS):
        moved = 0.0
        for j in range(params.shape[1]):
            goal = steep[:, j] * new[:, j] - slope[:, j]
            value = np.sign(goal) * np.maximum(np.abs(goal) - l1[j], 0.0) / steep[:, j]
            step = value - new[:, j]
            new[:, j] = value
            slope += step[:, None] * curvature[:, j]
            moved = max(moved, float((step * step * steep[:, j]).max()))
        if moved < 1e-16:
            break
        if sweep % 10 == 9:
            for m, square in enumerate(curvature):
                free = np.flatnonzero((new[m] != 0) | (l1 == 0))
                sign = np.sign(new[m, free]) * (l1[free] > 0)
                step = np.linalg.lstsq(square[np.ix_(free, free)], -slope[m, free] - l1[free] * sign, rcond=1e-13)[0]
                if (sign * (new[m, free] + step) >= 0).all():
                    new[m, free] += step
                    slope[m] += square[:, free] @ step
    return new


def has_shared_fit(spec, classes: int, features: list[str] = FEATURES) -> bool:
    """Whether ``fit_folds`` takes these settings: a fit to the optimum, for not too many classes."""
    return (spec.family == "logistic_regression" and spec.max_iter >= LEAST_ITERATIONS
            and classes * (len(features) + 1) <= WIDEST)


def fit_folds(rows: DataFrame, classes: int, spec, folds: int, features: list[str] = FEATURES) -> list[LogisticModel]:
    """The model of each fold, fitted on all rows outside it, and last the model of all rows.

    ``rows`` has the features, ``label`` and ``fold``, and is read about ten
    times, so it should be persisted.
    """
    values = [F.col(f).cast("double") for f in features]
    spread = rows.agg(F.array(*map(F.avg, values)), F.array(*map(F.stddev_pop, values))).first()
    mean, scale = np.array(spread[0]), np.array([s or 1.0 for s in spread[1]])
    counts = np.zeros((folds + 1, classes))
    for r in rows.groupBy("fold", "label").count().collect():
        counts[np.arange(folds + 1) != r["fold"], int(r["label"])] += r["count"]
    fitted = counts.sum(axis=1)

    # Centred and scaled features make the equations well behaved; penalties are those of the features as they are.
    lines = len(features) + 1
    l1 = np.tile(np.r_[0.0, spec.reg_param * spec.elastic_net_param / scale], classes)
    l2 = np.tile(np.r_[0.0, spec.reg_param * (1 - spec.elastic_net_param) / scale ** 2], classes)
    params = np.zeros((folds + 1, classes, lines))
    params[:, :, 0] = np.log(np.maximum(counts, 0.5) / fitted[:, None])
    params = params.reshape(folds + 1, -1)

    kept, lowest = params.copy(), np.full(folds + 1, np.inf)
    going = np.arange(folds + 1)
    for _ in range(spec.max_iter):
        at = params[going]
        sums = _pass(rows, features, mean, scale, going, at.reshape(-1, classes, lines))
        loss, gradient, curvature = unpack(sums / fitted[going, None], classes, lines)
        objective = loss + np.abs(at) @ l1 + at ** 2 @ l2 / 2
        gain = lowest[going] - objective
        better = gain > 0
        kept[going[better]], lowest[going[better]] = at[better], objective[better]
        # A step that went too far is halved.
        target = newton_target(at, gradient, curvature, l1, l2)
        params[going] = np.where(better[:, None], target, (at + kept[going]) / 2)
        going = going[np.abs(gain) > TOLERANCE * np.abs(objective)]
        if not len(going):
            break

    shaped = kept.reshape(-1, classes, lines)
    weights = shaped[:, :, 1:] / scale
    intercepts = shaped[:, :, 0] - weights @ mean
    intercepts -= intercepts.mean(axis=1, keepdims=True)
    return [LogisticModel(b.tolist(), w.tolist()) for b, w in zip(intercepts, weights)]


def _pass(rows: DataFrame, features: list[str], mean: np.ndarray, scale: np.ndarray,
          held_out: np.ndarray, params: np.ndarray) -> np.ndarray:
    """``row_sums`` over the whole table, for models that each leave out one fold."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            fold, label = batch.column(0).to_numpy(), batch.column(1).to_numpy().astype("i8")
            x = np.ones((len(features) + 1, len(fold)))
            for k in range(len(features)):
                x[k + 1] = (batch.column(k + 2).to_numpy() - mean[k]) / scale[k]
            used = (fold != held_out[:, None]).astype("f8")
            for start in range(0, len(fold), BLOCK_ROWS):
                part = slice(start, start + BLOCK_ROWS)
                sums = row_sums(x[:, part], label[part], used[:, part], params)
                total = sums if total is None else total + sums
        if total is not None:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(total.size, dtype="i4")), pa.array(total.ravel())], names=["i", "v"])

    columns = ["fold", "label", *[F.col(f).cast("double").alias(f) for f in features]]
    sums = rows.select(*columns).mapInArrow(run, "i int, v double").groupBy("i").agg(F.sum("v").alias("v"))
    return sums.orderBy("i").toPandas()["v"].to_numpy().reshape(len(params), -1)


def score_columns(models: list[LogisticModel], which: Column, features: list[str] = FEATURES) -> list[Column]:
    """Per-class scores by the model with the number ``which``."""
    return nb.indexed_scores([m.intercepts for m in models], [m.weights for m in models], features, which)
