"""Distance of feature rows to the classes of a training table.

Features are correlated and have different units, so distances are measured
under the covariance that the classes share (Mahalanobis distance). Changing a
feature's unit on both sides changes nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patchlearn.config import FEATURES

SKETCH_ACCURACY = 100_000
TAIL_PARTS = 64


@dataclass(frozen=True)
class ClassDistance:
    """Turns features into coordinates in which every class has unit covariance."""

    labels: list[str]
    features: list[str]
    origin: np.ndarray
    axes: np.ndarray  # one row per coordinate
    centres: np.ndarray  # one row per class, in these coordinates

    def measure(self, rows: DataFrame) -> DataFrame:
        """Add ``distances``, an array with the distance to each class in the order of ``labels``."""
        schema = T.StructType([*rows.schema.fields, T.StructField("distances", T.ArrayType(T.DoubleType()))])

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                values = [batch.column(f).to_numpy(zero_copy_only=False).astype("f8") for f in self.features]
                # Added up feature by feature, so that equal rows get equal distances in any batch.
                place = sum((v - o)[:, None] * axis for v, o, axis in zip(values, self.origin, self.axes.T))
                away = np.sqrt(sum((place[:, j, None] - self.centres[:, j]) ** 2 for j in range(len(self.axes))))
                lists = pa.ListArray.from_arrays(
                    np.arange(len(away) + 1, dtype="i4") * len(self.labels), pa.array(away.ravel()))
                yield pa.RecordBatch.from_arrays([*batch.columns, lists], names=[*batch.schema.names, "distances"])

        return rows.mapInArrow(run, schema)


def fit_class_distance(rows: DataFrame, labels: list[str], features: list[str] = FEATURES) -> ClassDistance:
    """Fit on ``rows`` (features and ``label``, the index in ``labels``).

    Raises ValueError if the covariance within classes has no inverse, as when
    a feature never varies or is a linear function of others.
    """
    values = [F.col(f).cast("double") for f in features]
    means = {int(r.label): r for r in rows.groupBy("label").agg(
        F.count("*").alias("n"), *[F.avg(v).alias(f) for v, f in zip(values, features)]).collect()}
    n = sum(r.n for r in means.values())
    if n <= len(means):
        raise ValueError("too few training rows for a covariance within classes")
    centres = np.array([[means[i][f] if i in means else np.nan for f in features] for i in range(len(labels))])
    # Differences from the class mean, so that nothing is lost to large means.
    own = [v - F.get(F.array(*[F.lit(float(c)) for c in centres[:, j]]), F.col("label").cast("int"))
           for j, v in enumerate(values)]
    i, j = np.triu_indices(len(features))
    sums = rows.select(*[d.alias(f) for d, f in zip(own, features)]).agg(
        *[F.sum(F.col(features[a]) * F.col(features[b])) for a, b in zip(i, j)]).first()
    covariance = np.zeros((len(features),) * 2)
    covariance[i, j] = covariance[j, i] = np.array(sums) / (n - len(means))
    scale = np.sqrt(np.diag(covariance))
    if not (scale > 0).all():
        raise ValueError("the covariance within classes has no inverse: a feature does not vary")
    sizes, axes = np.linalg.eigh(covariance / np.outer(scale, scale))
    if sizes[0] <= len(features) * np.finfo("f8").eps * sizes[-1]:
        raise ValueError("the covariance within classes has no inverse: a feature follows from others")
    axes = axes.T / np.sqrt(sizes)[:, None] / scale
    origin = np.nanmean(centres, axis=0)
    present = [k for k in range(len(labels)) if k in means]
    return ClassDistance([labels[k] for k in present], list(features), origin, axes, (centres[present] - origin) @ axes.T)


def rare_distances(rows: DataFrame, reference: DataFrame, limit: float) -> DataFrame:
    """Rows whose ``distance`` is reached by less than ``limit`` of the ``reference`` distances.

    Adds ``training_share``, that exact share. A sketch finds where the tail
    begins, on the safe side; only the tail is sorted. It is cut into parts by
    distance, each counted on its own, so no task sorts the whole tail.
    """
    start = max(0.0, 1 - limit - 2 / SKETCH_ACCURACY)
    steps = [start + (1 - start) * i / TAIL_PARTS for i in range(TAIL_PARTS)]
    found = reference.agg(F.count("*").alias("n"), F.percentile_approx("distance", steps, SKETCH_ACCURACY).alias("cuts")).first()
    if not found.n:
        return rows.withColumn("training_share", F.lit(None).cast("double")).where("false")
    cuts = sorted(set(found.cuts))
    part = F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut <= F.col("distance")))
    tail = reference.select("distance", part.alias("_part")).where("_part > 0")
    sizes = {r._part: r["count"] for r in tail.groupBy("_part").count().collect()}
    above = [sum(n for other, n in sizes.items() if other > p) for p in range(len(cuts) + 1)]
    together = rows.withColumn("_part", part).withColumn("_counts", F.lit(0)).where("_part > 0").unionByName(
        tail.withColumn("_counts", F.lit(1)), allowMissingColumns=True)
    as_far = F.sum("_counts").over(Window.partitionBy("_part").orderBy(F.desc("distance")))
    share = (as_far + F.get(F.array(*map(F.lit, above)), F.col("_part"))) / found.n
    return together.withColumn("training_share", share).where(
        (F.col("_counts") == 0) & (F.col("training_share") < limit)).drop("_part", "_counts")
