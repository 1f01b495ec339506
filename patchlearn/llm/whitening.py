"""Whitening of embeddings with exact integer statistics.

Entries are rounded down to whole 64ths, so all sums are whole numbers and do
not depend on how rows are split or added. Sums of products come from bits: in
a block of rows, the k-th bits of one dimension's shifted values are packed
into machine words, its bit planes. ANDing two planes and counting the ones
says how many rows have both bits; weighted by the bits' values these counts
add up to the exact sum of products. The covariance is centred as integers,
and only then turned into floating point to find its eigenvectors.

Only sums over dimensions reach the driver: a square matrix as wide as a vector.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patchlearn.llm.words import replace_columns, schema_with

SCALE = 64
ORIGIN = 1_000_000
# Rounded entries beyond this, far outside any embedding, count as this.
LARGEST = 1 << 40
MAX_DECIMAL = 10 ** 38


def usable_vectors(column: pa.Array, dims: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and whole-number entries of the vectors with ``dims`` finite entries."""
    rows = np.flatnonzero(pc.fill_null(pc.equal(pc.list_value_length(column), dims), False).to_numpy(zero_copy_only=False))
    entries = column.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).astype("f8").reshape(-1, dims)
    finite = np.isfinite(entries).all(axis=1)
    whole = np.clip(np.floor(SCALE * np.clip(entries[finite], -LARGEST, LARGEST)), -LARGEST, LARGEST)
    return rows[finite], whole.astype("i8") + ORIGIN


def product_sums(x: np.ndarray) -> np.ndarray:
    """Exact sums over the rows of ``x`` of the products of each two columns, as Python integers."""
    rows, dims = x.shape
    low = x.min(axis=0)
    shifted = np.ascontiguousarray((x - low).T)
    bits = int(shifted.max()).bit_length()
    padded = -(-rows // 64) * 8
    planes = np.zeros((bits, dims, padded), "u1")
    for k in range(bits):
        packed = np.packbits((shifted >> k & 1).astype("u1"), axis=1)
        planes[k, :, :packed.shape[1]] = packed
    planes = planes.view("u8")
    # Python integers where 64 bits could overflow.
    sums = np.zeros((dims, dims), "i8" if 2 * bits + rows.bit_length() < 63 else object)
    for a in range(bits):
        for b in range(a, bits):
            both = np.array([np.bitwise_count(plane & planes[b]).sum(axis=1, dtype="i8") for plane in planes[a]])
            both = both.astype(sums.dtype) * (1 << a + b)
            sums += both if a == b else both + both.T
    low, total = low.astype(object), shifted.astype(object if bits > 40 else "i8").sum(axis=1).astype(object)
    return sums.astype(object) + np.outer(low, total) + np.outer(total, low) + rows * np.outer(low, low)


def _add_up(vectors: DataFrame, matrices, kind: str) -> dict[tuple[int, int], object]:
    """Sum the upper triangles of the square matrices that ``matrices`` yields for each partition."""
    value = pa.decimal128(38, 0) if kind.startswith("decimal") else pa.float64()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(matrices(batches))
        if isinstance(total, np.ndarray):
            i, j = np.triu_indices(len(total))
            yield pa.RecordBatch.from_arrays(
                [pa.array(i.astype("i4")), pa.array(j.astype("i4")), pa.array(total[i, j].tolist(), value)],
                names=["i", "j", "v"])

    rows = vectors.mapInArrow(run, f"i int, j int, v {kind}").groupBy("i", "j").agg(F.sum("v").cast(kind).alias("v"))
    return {(r.i, r.j): r.v for r in rows.collect()}


def _square(entries: dict[tuple[int, int], object], dtype) -> np.ndarray:
    size = 1 + max(i for i, _ in entries)
    out = np.zeros((size, size), dtype)
    for (i, j), v in entries.items():
        out[i, j] = out[j, i] = int(v) if dtype is object else v
    return out


@dataclass(frozen=True)
class Whitening:
    """Sums and leading components of the vectors that a whitening was fitted on."""

    dims: int
    n: int
    sums: list[int]
    variances: np.ndarray
    components: np.ndarray  # one unit vector a column, by falling variance
    explained: np.ndarray

    def centred(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``x`` less the whole part of the mean, and less the mean itself."""
        near = x - np.array([s // self.n for s in self.sums])
        return near, near - np.array([s % self.n / self.n for s in self.sums])

    def whiten(self, x: np.ndarray) -> np.ndarray:
        """Components without variance give NaN."""
        with np.errstate(invalid="ignore", divide="ignore"):
            return self.centred(x)[1] @ self.components / np.sqrt(np.where(self.variances > 0, self.variances, np.nan))

    def deviations(self, x: np.ndarray) -> list[int]:
        """For each row the exact sum over dimensions of (n * x - sum)^2."""
        near, rest, n = self.centred(x)[0], [s % self.n for s in self.sums], self.n
        largest = int(np.abs(near).max(initial=0))
        if self.dims * largest * max(largest, n) >= 1 << 62:
            near = near.astype(object)
        squares, products = (near * near).sum(axis=1), near @ np.array(rest, near.dtype)
        constant = sum(r * r for r in rest)
        return [n * n * int(a) - 2 * n * int(b) + constant for a, b in zip(squares, products)]


def fit_whitening(vectors: DataFrame, column: str, components: int = 32) -> Whitening | None:
    """Fit on all usable vectors: those that are not null and hold only finite entries.

    If lengths differ, vectors of the most common length count (of several,
    the longest). None if there is no usable vector.
    """
    vectors = vectors.select(column)
    length = vectors.where(F.size(column) > 0).groupBy(F.size(column).alias("dims")).count().orderBy(
        F.desc("count"), F.desc("dims")).first()
    if length is None:
        return None
    dims = length.dims

    def matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            _, x = usable_vectors(batch.column(0), dims)
            if len(x):
                # A column of ones adds the number of rows and the plain sums.
                yield product_sums(np.column_stack([np.ones(len(x), "i8"), x]))

    found = _add_up(vectors, matrices, "decimal(38,0)")
    if not found:
        return None
    products = _square(found, object)
    n, sums = products[0, 0], products[0, 1:]
    covariance = (n * products[1:, 1:] - np.outer(sums, sums)) / (n * n)
    values, axes = np.linalg.eigh(covariance.astype("f8"))
    values, axes = values[::-1], axes[:, ::-1]
    trace = float(np.trace(covariance))
    values = np.where(values > dims * np.finfo("f8").eps * values[0], values, 0.0)[:components]
    return Whitening(dims, n, list(sums), values, axes[:, :components], values / trace if trace else values * np.nan)


def identity_error(vectors: DataFrame, column: str, model: Whitening) -> float | None:
    """How far the covariance of the whitened vectors is from the identity: its largest difference.

    Measured on the whitened values of all rows. None if nothing varies.
    """
    varying = model.variances > 0

    def matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            white = model.whiten(usable_vectors(batch.column(0), model.dims)[1])[:, varying]
            yield white.T @ white

    if not varying.any():
        return None
    found = _square(_add_up(vectors.select(column), matrices, "double"), "f8")
    return float(np.abs(found / model.n - np.eye(len(found))).max())


def whiten(vectors: DataFrame, column: str, model: Whitening) -> DataFrame:
    """Replace ``column`` by ``whitened`` and ``deviation``; rows without a usable vector go.

    ``whitened`` (array of double) holds the components of each vector scaled
    to variance 1, null where the fitted vectors do not vary. ``deviation``
    (decimal) is the exact sum over dimensions of (n * x - sum of x)^2 of the
    whole-number entries x, null beyond 38 digits. Other columns are kept.
    """
    keep, schema = schema_with(vectors.drop(column), {
        "whitened": T.ArrayType(T.DoubleType()), "deviation": T.DecimalType(38, 0)})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, x = usable_vectors(batch.column(column), model.dims)
            white = model.whiten(x)
            values = pa.array(white.ravel(), from_pandas=True)
            lists = pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype="i4") * white.shape[1], values)
            deviations = [d if d < MAX_DECIMAL else None for d in model.deviations(x)]
            yield replace_columns(batch.take(pa.array(rows)), keep, {
                "whitened": lists, "deviation": pa.array(deviations, pa.decimal128(38, 0))})

    return vectors.mapInArrow(run, schema)
