"""Decision trees and random forests of all cross-validation folds at once.

The trees grow level by level as MLlib's do: up to 32 bins a feature, the
split with the largest Gini gain, and for forests rows drawn with replacement
and a random choice of features at every node. Each pass over the rows counts
classes by bin for the open nodes of every fold's trees, where separate fits
would read the rows once per fold and level. The counts are added up and the
best split of each node is chosen on the cluster; only the splits reach the
driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patchlearn.config import FEATURES

# Most bins of a feature, as in MLlib.
BINS = 32
# Quantiles that describe a feature within one fold.
QUANTILES = 1000
# Most counts that a task holds (8 bytes each).
MOST_COUNTS = 2 ** 23
# More classes are left to MLlib: a node's counts grow with them.
MOST_CLASSES = 64
# How often a row is drawn into a tree's sample: shares of 0, 1, 2, ... times, summed up.
DRAWN = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(16)])


class FoldTrees:
    """The trees of each fold's model and last of the model of all rows, as one list of nodes.

    Nodes without a split lead to themselves, so a row can take any number of steps.
    """

    def __init__(self, models: int, trees: int, classes: int, depth: int, grid: list[np.ndarray], bin_of: list):
        self.models, self.trees, self.depth = models, trees, depth
        self.grid, self.bin_of = grid, bin_of
        self.feature = np.zeros(models * trees, "i8")
        self.last_bin = np.full(models * trees, BINS, "u1")
        self.left = np.arange(models * trees)
        self.tree = np.arange(models * trees)
        self.counts = np.zeros((models * trees, classes))

    def split(self, nodes: np.ndarray, feature: np.ndarray, last_bin: np.ndarray, left: np.ndarray,
              right: np.ndarray) -> np.ndarray:
        """Record the class counts of ``nodes``, split those with a feature and return the children worth splitting."""
        self.counts[nodes] = left + right
        cut = feature >= 0
        nodes, first = nodes[cut], len(self.left)
        self.feature[nodes], self.last_bin[nodes] = feature[cut], last_bin[cut]
        self.left[nodes] = first + 2 * np.arange(len(nodes))
        new = 2 * len(nodes)
        counts = np.stack([left[cut], right[cut]], axis=1).reshape(new, -1)
        self.feature = np.r_[self.feature, np.zeros(new, "i8")]
        self.last_bin = np.r_[self.last_bin, np.full(new, BINS, "u1")]
        self.left = np.r_[self.left, np.arange(first, first + new)]
        self.tree = np.r_[self.tree, np.repeat(self.tree[nodes], 2)]
        self.counts = np.r_[self.counts, counts]
        return first + np.flatnonzero((counts > 0).sum(axis=1) > 1)

    def prune(self) -> None:
        """Join pairs of leaves that predict the same class, from the deepest up."""
        best = self.counts.argmax(axis=1)
        for node in range(len(self.left) - 1, -1, -1):
            a = self.left[node]
            if a != node and self.left[a] == a and self.left[a + 1] == a + 1 and best[a] == best[a + 1]:
                self.left[node], self.feature[node], self.last_bin[node] = node, 0, BINS
                best[node] = best[a]

    def bins(self, codes: np.ndarray, model: int) -> np.ndarray:
        """Bin of each value by one model's cut points: a line per row, as one flat array."""
        return np.stack([of.take(code) for of, code in zip(self.bin_of[model], codes)], axis=1).ravel()

    def leaves(self, tree: int, bins: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """The node each of ``rows`` has come to in a tree."""
        at, start = np.full(len(rows), tree), rows * len(self.grid)
        for _ in range(self.depth):
            at = self.left.take(at) + (bins.take(start + self.feature.take(at)) > self.last_bin.take(at))
        return at


def has_shared_fit(spec, classes: int) -> bool:
    """Whether ``fit_folds`` takes these settings."""
    return spec.family in ("decision_tree", "random_forest") and spec.max_depth > 0 and classes <= MOST_CLASSES


def cut_points(rows: DataFrame, folds: int, features: list[str] = FEATURES) -> list[list[np.ndarray]]:
    """Where each model may split each feature, from the rows it is fitted on.

    Every fold's rows are described by their quantiles; a model takes those of the other folds together.
    """
    shares = F.array(*[F.lit(i / QUANTILES) for i in range(QUANTILES + 1)])
    found = rows.groupBy("fold").agg(
        F.count("*").alias("rows"), *[F.percentile_approx(f, shares, 10 * QUANTILES).alias(f) for f in features]).collect()

    def cuts(model: int, feature: str) -> np.ndarray:
        others = [r for r in found if r["fold"] != model]
        values, place = np.unique(np.concatenate([r[feature] for r in others]).astype("f8"), return_inverse=True)
        middle = (values[1:] + values[:-1]) / 2
        if len(values) <= BINS:
            return middle
        below = np.cumsum(np.bincount(place, np.repeat([float(r["rows"]) for r in others], QUANTILES + 1)))
        at = np.searchsorted(below, below[-1] * np.arange(1, BINS) / BINS)
        return middle[np.unique(np.minimum(at, len(middle) - 1))]

    return [[cuts(m, f) for f in features] for m in range(folds + 1)]


def times_drawn(key: np.ndarray, tree: int, seed: int) -> np.ndarray:
    """How often each row is in a tree's sample (mean 1), fixed by its key."""
    z = key.astype("u8") + np.uint64((seed * 1_000_003 + tree + 1) * 0x9E3779B97F4A7C15 % 2 ** 64)
    z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return np.searchsorted(DRAWN, ((z ^ (z >> np.uint64(31))) >> np.uint64(11)) * 2.0 ** -53, side="right")


def packed(rows: DataFrame, grid: list[np.ndarray], features: list[str] = FEATURES) -> DataFrame:
    """The rows in blocks: arrays of their keys, folds, labels and places among the cut points of all models."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key, fold, label, *values = (column.to_numpy() for column in batch.columns)
            codes = np.stack([np.searchsorted(cuts, v) for cuts, v in zip(grid, values)])
            yield pa.RecordBatch.from_arrays(
                [pa.array([a.tobytes()]) for a in (key.astype("i8"), fold.astype("i4"), label.astype("i4"), codes.astype("u2"))],
                names=["key", "fold", "label", "codes"])

    return rows.select("line_id", "fold", "label", *features).mapInArrow(
        pack, "key binary, fold binary, label binary, codes binary")


def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """The arrays of each block of ``packed``."""
    for batch in batches:
        for block in zip(*batch.columns):
            key, fold, label, codes = (np.frombuffer(a.as_buffer(), t) for a, t in zip(block, ("i8", "i4", "i4", "u2")))
            yield key, fold, label, codes.reshape(-1, len(key))


def best_split(counts: np.ndarray) -> tuple[int, int, np.ndarray, np.ndarray]:
    """Feature, last bin on the left and class counts of both sides, from counts by feature, bin and class.

    The feature is -1 and all rows are on the left when no split lowers the Gini impurity.
    """
    left = counts.cumsum(axis=1)
    total = left[0, -1]
    right = total - left
    a, b = left.sum(axis=2), right.sum(axis=2)
    # Rows times one minus impurity; a split gains what both sides have more than the whole.
    pure = (left ** 2.0).sum(axis=2) / np.maximum(a, 1) + (right ** 2.0).sum(axis=2) / np.maximum(b, 1)
    gain = np.where((a > 0) & (b > 0), pure - (total ** 2.0).sum() / max(total.sum(), 1), 0.0)
    feature, last = np.unravel_index(gain.argmax(), gain.shape)
    if gain[feature, last] <= 1e-12 * total.sum():
        return -1, 0, total, total * 0
    return int(feature), int(last), left[feature, last], right[feature, last]


def fit_folds(rows: DataFrame, classes: int, spec, folds: int, features: list[str] = FEATURES) -> FoldTrees:
    """The trees of each fold, fitted on all rows outside it, and last those of all rows.

    ``rows`` has ``line_id``, the features, ``label`` and ``fold``. The levels
    read a packed copy, which is kept until the trees are grown.
    """
    forest = spec.family == "random_forest"
    trees = spec.num_trees if forest else 1
    tried = math.ceil(math.sqrt(len(features))) if trees > 1 else len(features)
    cuts = cut_points(rows, folds, features)
    grid = [np.unique(np.concatenate([c[f] for c in cuts])) for f in range(len(features))]
    bin_of = [[np.r_[0, np.searchsorted(c[f], g, side="right")].astype("u1") for f, g in enumerate(grid)] for c in cuts]
    grown = FoldTrees(folds + 1, trees, classes, 0, grid, bin_of)
    rng = np.random.default_rng(spec.seed)
    nodes = np.arange((folds + 1) * trees)
    blocks = packed(rows, grid, features).persist()
    try:
        for depth in range(spec.max_depth):
            grown.depth = depth
            choice = np.sort(rng.permuted(np.tile(np.arange(len(features)), (len(nodes), 1)), axis=1)[:, :tried], axis=1)
            parts = math.ceil(len(nodes) * tried * BINS * classes / MOST_COUNTS)
            splits = [s for part in np.array_split(np.arange(len(nodes)), parts)
                      for s in _pass(blocks, grown, nodes[part], choice[part], spec.seed if forest else None)]
            found, feature, last, left, right = (np.array(c) for c in zip(*sorted(splits)))
            place = np.searchsorted(nodes, found)
            feature = np.where(feature < 0, -1, choice[place, feature])
            nodes = grown.split(found, feature, last, left, right)
            if not len(nodes):
                break
    finally:
        blocks.unpersist()
    grown.depth = spec.max_depth
    grown.prune()
    return grown


def _pass(blocks: DataFrame, grown: FoldTrees, nodes: np.ndarray, choice: np.ndarray, seed: int | None) -> list[tuple]:
    """The best split of each of ``nodes``; ``choice`` has the features it may use, ``seed`` draws a forest's rows."""
    classes, tried = grown.counts.shape[1], choice.shape[1]
    slot = np.full(len(grown.left), -1)
    slot[nodes] = np.arange(len(nodes))
    trees = np.unique(grown.tree[nodes]).tolist()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(nodes), tried * BINS * classes))
        flat = counts.reshape(-1)
        for key, fold, label, codes in unpacked(batches):
            drawn, model = {}, -1
            for tree in trees:
                if tree // grown.trees != model:
                    model = tree // grown.trees
                    bins, fitted = grown.bins(codes, model), fold != model
                number = tree % grown.trees
                if number not in drawn:
                    times = np.ones(len(key)) if seed is None else times_drawn(key, number, seed).astype("f8")
                    drawn[number] = times, times > 0
                times, used = drawn[number]
                at = np.flatnonzero(fitted & used)
                place = slot.take(grown.leaves(tree, bins, at))
                open_rows = np.flatnonzero(place >= 0)
                at, place = at.take(open_rows), place.take(open_rows)
                weight, own, start = times.take(at), label.take(at), at * len(codes)
                for k in range(tried):
                    b = bins.take(start + choice[:, k].take(place))
                    np.add.at(flat, ((place * tried + k) * BINS + b) * classes + own, weight)
        seen = np.flatnonzero(counts.any(axis=1))
        for some in np.array_split(seen, len(seen) // 1000 + 1):
            yield pa.RecordBatch.from_arrays(
                [pa.array(nodes[some].astype("i4")), pa.array([c.tobytes() for c in counts[some]], pa.binary())],
                names=["node", "counts"])

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = {}
        for batch in batches:
            for node, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                part = np.frombuffer(counts.as_buffer(), "f8")
                total[node] = total[node] + part if node in total else part.copy()
        if total:
            best = [best_split(c.reshape(tried, BINS, classes)) for c in total.values()]
            feature, last, left, right = zip(*best)
            yield pa.RecordBatch.from_arrays(
                [pa.array([*total], pa.int32()), pa.array(feature, pa.int32()), pa.array(last, pa.int32()),
                 pa.array([c.tolist() for c in left]), pa.array([c.tolist() for c in right])],
                names=["node", "feature", "last_bin", "left", "right"])

    counted = blocks.mapInArrow(count, "node int, counts binary")
    return [tuple(r) for r in counted.repartition("node").mapInArrow(
        choose, "node int, feature int, last_bin int, left array<double>, right array<double>").collect()]


def with_predictions(rows: DataFrame, grown: FoldTrees, features: list[str] = FEATURES) -> DataFrame:
    """Fold and label of each row, its ``prediction`` by the model of its fold and its ``refit_prediction``."""
    shares = grown.counts / np.maximum(grown.counts.sum(axis=1, keepdims=True), 1)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, fold, label, codes in unpacked(batches):
            def by(model: int, at: np.ndarray) -> np.ndarray:
                bins = grown.bins(codes, model)
                first = model * grown.trees
                return sum(shares[grown.leaves(t, bins, at)] for t in range(first, first + grown.trees)).argmax(axis=1)

            own = np.empty(len(fold))
            for k in np.unique(fold):
                at = np.flatnonzero(fold == k)
                own[at] = by(k, at)
            refit = by(grown.models - 1, np.arange(len(fold))).astype("f8")
            yield pa.RecordBatch.from_arrays([pa.array(a) for a in (fold, label.astype("f8"), own, refit)],
                                             names=["fold", "label", "prediction", "refit_prediction"])

    return packed(rows, grown.grid, features).mapInArrow(
        predict, "fold int, label double, prediction double, refit_prediction double")
