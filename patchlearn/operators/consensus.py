"""The most probable class of each patch, given annotators who err at different rates.

Expectation maximisation: from the classes' probabilities follow the
annotators' error rates, and from those the probabilities again, until they
stand still. Probabilities depend only on who judged a patch how, so patches
judged alike are counted together and each round is one pass over the distinct
patterns. Between rounds only the error rates exist, one number an annotator,
kept on the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patchlearn.session import table_path, write_table

TOLERANCE = 1e-9
TIE = 1e-6
# Every annotator starts with this many judgements, one of them wrong.
PRIOR_WRONG, PRIOR_JUDGEMENTS = 1, 10


@dataclass(frozen=True)
class Votes:
    """The judgements of a batch of patches, flattened: one entry per patch, annotator and class."""

    patches: int
    patch: np.ndarray
    annotator: np.ndarray
    label: np.ndarray
    count: np.ndarray

    @classmethod
    def read(cls, column: pa.ListArray) -> Votes:
        lengths = column.value_lengths().to_numpy(zero_copy_only=False)
        parts = [part.to_numpy(zero_copy_only=False) for part in column.flatten().flatten()]
        return cls(len(column), np.repeat(np.arange(len(column)), lengths), *parts)

    def probabilities(self, errors: np.ndarray | None, classes: int) -> np.ndarray:
        """Probability of each class per patch; without error rates, its share of the judgements."""
        weights = np.ones(len(self.patch)) if errors is None else (
            np.log((classes - 1) * (1 - errors) / errors)[self.annotator])
        scores = np.bincount(self.patch * classes + self.label, self.count * weights, self.patches * classes)
        scores = scores.reshape(self.patches, classes)
        if errors is not None:
            scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)


def annotator_consensus(judgements: DataFrame, classes: list[str]) -> tuple[DataFrame, DataFrame]:
    """The consensus label of each patch, and each annotator's error rate.

    ``judgements`` has ``patch_id``, ``annotator`` and ``label``, one of
    ``classes``, which are all equally likely beforehand. An annotator names
    the true class with probability 1 - e and each other class equally often.
    Their e is (1 + expected wrong judgements) / (10 + judgements).

    Returns ``patch_id``, ``label`` (the most probable; ties within a
    millionth go to the first in code-point order), ``probability`` and
    ``judgements``; and ``annotator``, ``judgements``, ``error_rate``.
    """
    spark, classes = judgements.sparkSession, sorted(classes)
    counts = judgements.groupBy("annotator").count().orderBy("annotator").collect()
    numbers = spark.createDataFrame([(r.annotator, i) for i, r in enumerate(counts)], "name string, a int")
    class_number = F.array_position(F.array(*map(F.lit, classes)), F.col("label")) - 1
    votes = write_table(
        judgements.join(numbers, F.col("annotator").eqNullSafe(F.col("name"))).groupBy(
            "patch_id", "a", class_number.alias("c")).agg(F.count("*").alias("n"))
        .groupBy("patch_id").agg(F.array_sort(F.collect_list(F.struct("a", "c", "n"))).alias("votes")),
        table_path(spark, "patch-votes"))
    patterns = write_table(votes.groupBy("votes").agg(F.count("*").alias("patches")), table_path(spark, "vote-patterns"))
    given = np.array([r["count"] for r in counts], "f8")

    def one_round(errors: np.ndarray | None, before: np.ndarray | None, first: bool) -> tuple[np.ndarray, float]:
        """Expected wrong judgements per annotator, and the largest change of a probability."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            wrong, change = np.zeros(len(given)), 0.0
            for batch in filter(len, batches):
                v = Votes.read(batch.column(0))
                now = v.probabilities(errors, len(classes))
                if not first:
                    change = max(change, float(np.abs(now - v.probabilities(before, len(classes))).max()))
                times = batch.column(1).to_numpy()[v.patch] * v.count
                wrong += np.bincount(v.annotator, times * (1 - now[v.patch, v.label]), len(given))
            seen = np.flatnonzero(wrong)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.append(seen, -1)), pa.array(np.append(wrong[seen], change))], names=["a", "v"])

        sums = patterns.select("votes", "patches").mapInArrow(run, "a long, v double").groupBy("a").agg(
            F.sum("v").alias("sum"), F.max("v").alias("max")).collect()
        wrong = np.zeros(len(given))
        for r in sums:
            if r.a >= 0:
                wrong[r.a] = r["sum"]
        return wrong, 1.0 if first else max((r["max"] for r in sums if r.a < 0), default=0.0)

    errors, before, change, first = None, None, 1.0, True
    while change > TOLERANCE:
        wrong, change = one_round(errors, before, first)
        if change > TOLERANCE:
            before, errors, first = errors, (PRIOR_WRONG + wrong) / (PRIOR_JUDGEMENTS + given), False

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            v = Votes.read(batch.column(1))
            chances = v.probabilities(errors, len(classes))
            best = (chances >= chances.max(axis=1, keepdims=True) - TIE).argmax(axis=1)
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([classes[i] for i in best], pa.string()),
                pa.array(chances[np.arange(len(best)), best]),
                pa.array(np.bincount(v.patch, v.count, v.patches).astype("i8"))],
                names=["patch_id", "label", "probability", "judgements"])

    labels = votes.select("patch_id", "votes").mapInArrow(
        label, "patch_id long, label string, probability double, judgements long")
    rates = spark.createDataFrame(
        [(r.annotator, r["count"], float(e)) for r, e in zip(counts, errors)] if counts else [],
        "annotator string, judgements long, error_rate double")
    return labels, rates
