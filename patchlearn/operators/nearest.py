"""The nearest rows of one table for every row of another, exactly.

The reference rows are cut into cells of similar size by a k-d tree, built from
a sample. Every query first looks into the cell that lies nearest to it. The
distance of the k-th row found there is a bound: only cells that come closer
than that can hold better ones, and the query visits just those. The sample
decides how even the cells are, never what is found.

The driver holds the tree and the cells' bounds, a few numbers for every
``CELL_ROWS`` reference rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patchlearn.session import table_path, write_table

CELL_ROWS = 20_000
SAMPLE_PER_CELL = 16
# A cell that more queries visit is searched by several tasks.
QUERIES_PER_TASK = 20_000
# Distances computed at once.
PAIRS = 2_000_000

_FOUND = "query long, distance double, id long"


def _points(column: pa.Array, dims: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, dims)


@dataclass(frozen=True)
class Cells:
    """A complete binary tree that cuts space into cells, and the bounds of the rows in each."""

    axis: np.ndarray
    cut: np.ndarray
    low: np.ndarray | None = None
    high: np.ndarray | None = None
    rows: np.ndarray | None = None

    @classmethod
    def split(cls, sample: np.ndarray, levels: int) -> Cells:
        """Halve the sample ``levels`` times, each part along the axis where it is widest."""
        axis, cut, parts = [0], [0.0], [sample]
        for _ in range(levels):
            halves = []
            for part in parts:
                widest = int(np.ptp(part, axis=0).argmax()) if len(part) else 0
                middle = float(np.median(part[:, widest])) if len(part) else 0.0
                axis.append(widest)
                cut.append(middle)
                above = part[:, widest] > middle
                halves += [part[~above], part[above]]
            parts = halves
        return cls(np.array(axis), np.array(cut))

    def of(self, points: np.ndarray) -> np.ndarray:
        """The cell of each point."""
        node = np.ones(len(points), np.int64)
        for _ in range(len(self.axis).bit_length() - 1):
            node = 2 * node + (points[np.arange(len(points)), self.axis[node]] > self.cut[node])
        return node - len(self.axis)

    def distances(self, points: np.ndarray) -> np.ndarray:
        """Squared distance from each point to the bounds of each cell; infinite to empty cells."""
        total = np.zeros((len(points), len(self.rows)))
        for j in range(points.shape[1]):
            p = points[:, j, None]
            total += np.maximum(np.maximum(self.low[:, j] - p, p - self.high[:, j]), 0) ** 2
        return np.where(self.rows > 0, total, np.inf)


def _build_cells(references: DataFrame, dims: int, cell_rows: int) -> tuple[DataFrame, Cells]:
    """``references`` with the ``cell`` of each row, and the cells."""
    n = references.count()
    levels = max(0, -(-n // cell_rows) - 1).bit_length()
    wanted = SAMPLE_PER_CELL << levels
    sample = references.select("point").sample(min(1.0, wanted / n), seed=1).collect() if levels else []
    tree = Cells.split(np.array([r.point for r in sample], "f8").reshape(-1, dims), levels)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            cells = tree.of(_points(batch.column("point"), dims))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells)], names=[*batch.schema.names, "cell"])

    placed = write_table(references.select("id", "point").mapInArrow(place, "id long, point array<double>, cell long"),
                         table_path(references.sparkSession, "nearest-cells"))
    bounds = placed.groupBy("cell").agg(F.count("*").alias("n"), *[
        f(F.get("point", F.lit(j))).alias(f"{name}{j}") for j in range(dims) for name, f in (("low", F.min), ("high", F.max))])
    low, high, rows = np.zeros((1 << levels, dims)), np.zeros((1 << levels, dims)), np.zeros(1 << levels, np.int64)
    for r in bounds.collect():
        rows[r.cell] = r.n
        low[r.cell], high[r.cell] = ([r[f"{name}{j}"] for j in range(dims)] for name in ("low", "high"))
    return placed, Cells(tree.axis, tree.cut, low, high, rows)


def _visits(queries: DataFrame, cells: Cells, dims: int, k: int) -> DataFrame:
    """The cells each query has to visit: with a ``bound``, all others that come as close; without, the nearest one.

    ``bound`` is the squared distance within which the query has its rows so far, ``seen`` the cell they are from.
    """
    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        full = np.where(cells.rows >= min(k, cells.rows.max()), 0.0, np.inf)
        for batch in filter(len, batches):
            points = _points(batch.column("point"), dims)
            step = max(1, PAIRS // len(full))
            for start in range(0, len(points), step):
                part = batch.slice(start, step)
                away = cells.distances(points[start:start + step])
                if "bound" in part.schema.names:
                    near = away <= part.column("bound").to_numpy()[:, None] * (1 + 1e-9)
                    near[np.arange(len(near)), part.column("seen").to_numpy()] = False
                    query, cell = np.nonzero(near)
                else:
                    query, cell = np.arange(len(away)), (away + full).argmin(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id").take(pa.array(query)), part.column("point").take(pa.array(query)), pa.array(cell)],
                    names=["id", "point", "cell"])

    return queries.mapInArrow(choose, "id long, point array<double>, cell long")


def _search(visits: DataFrame, references: DataFrame, dims: int, k: int) -> DataFrame:
    """The ``k`` nearest references of the visited cell, for every visit."""
    # Cells with many visitors are copied for several tasks, each with a share of them.
    tasks = visits.groupBy("cell").agg(F.ceil(F.count("*") / QUERIES_PER_TASK).cast("int").alias("tasks"))
    share = F.pmod(F.xxhash64("id"), F.col("tasks")).cast("int").alias("task")
    asking = visits.join(tasks, "cell").select("cell", share, "id", "point")
    holding = references.join(tasks, "cell").select("cell", F.explode(F.sequence(F.lit(0), F.col("tasks") - 1)).alias("task"), "id", "point")

    def nearest(asked: pa.Table, held: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64))]
        if asked.num_rows and held.num_rows:
            # In order of their ids, so that a stable sort settles ties.
            held = held.sort_by("id")
            rows, ids = _points(held["point"].combine_chunks(), dims), held["id"].to_numpy()
            points, names = _points(asked["point"].combine_chunks(), dims), asked["id"].to_numpy()
            last, step = min(k, len(ids)) - 1, max(1, PAIRS // len(ids))
            for start in range(0, len(points), step):
                part = points[start:start + step]
                away = sum((part[:, j, None] - rows[:, j]) ** 2 for j in range(dims))
                limits = np.partition(away, last, axis=1)[:, last]
                for name, row, limit in zip(names[start:start + step], away, limits):
                    close = np.flatnonzero(row <= limit)
                    close = close[np.argsort(row[close], kind="stable")[:k]]
                    found.append((np.full(len(close), name), np.sqrt(row[close]), ids[close]))
        query, distance, ident = (np.concatenate(c) for c in zip(*found))
        return pa.table({"query": query, "distance": distance, "id": ident})

    return asking.groupBy("cell", "task").cogroup(holding.groupBy("cell", "task")).applyInArrow(nearest, _FOUND)


def nearest_rows(queries: DataFrame, references: DataFrame, k: int, cell_rows: int = CELL_ROWS) -> DataFrame:
    """The ``k`` nearest ``references`` of each query: ``query``, ``rank`` from 1, ``id``, ``distance``.

    Both tables have ``id`` (long, unique) and ``point`` (array of double, all
    of one length, no nulls). Distances are straight lines; ties go to the
    smaller id. With fewer than ``k`` references all are returned.
    """
    spark = queries.sparkSession
    first = references.select(F.size("point").alias("dims")).first()
    if first is None:
        return spark.createDataFrame([], "query long, rank int, id long, distance double")
    dims = first.dims
    placed, cells = _build_cells(references, dims, cell_rows)
    nearest_cell = write_table(_visits(queries.select("id", "point"), cells, dims, k), table_path(spark, "nearest-visits"))
    found = write_table(_search(nearest_cell, placed, dims, k), table_path(spark, "nearest-found"))
    if len(cells.rows) > 1:
        bounds = found.groupBy("query").agg(
            F.when(F.count("*") >= k, F.pow(F.max("distance"), 2)).otherwise(float("inf")).alias("bound"))
        again = nearest_cell.join(bounds, F.col("id") == F.col("query")).select(
            "id", "point", "bound", F.col("cell").alias("seen"))
        visits = write_table(_visits(again, cells, dims, k), table_path(spark, "nearest-visits"))
        found = found.union(_search(visits, placed, dims, k))
    # At most k rows from each of the few cells that a query visited.
    best = found.groupBy("query").agg(F.slice(F.array_sort(F.collect_list(F.struct("distance", "id"))), 1, k).alias("best"))
    return best.select("query", F.posexplode("best").alias("_i", "_row")).select(
        "query", (F.col("_i") + 1).alias("rank"), "_row.id", "_row.distance")
