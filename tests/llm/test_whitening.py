"""Whitening against exact sums with Python integers. All vectors are made up."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from patchlearn.llm import whitening
from patchlearn.llm.queries import whitened_embeddings
from tests.llm.tables import data_folder

VECTORS = "vec_id long, embedding array<float>, n string, deviation string, whitened int"


def test_sums_of_products_are_exact():
    rng = np.random.default_rng(1)
    for rows, high in ((1, 5), (63, 1), (64, 300), (1000, 1 << 20), (70, 1 << 41)):
        x = rng.integers(-high, high, (rows, 5)) + whitening.ORIGIN
        want = x.astype(object).T @ x.astype(object)
        assert (whitening.product_sums(x) == want).all()


def given_vectors():
    rng = np.random.default_rng(5)
    good = (rng.normal(size=(300, 40)) @ rng.normal(size=(40, 40)) / 20).astype("f4")
    good[7] = good[8] = good[9]
    rows = [(i, v.tolist()) for i, v in enumerate(good)]
    bad = [None, [], [1.0] * 39, [None] + [0.5] * 39, [math.nan] * 40, [0.0] * 39 + [math.inf]]
    return good, rows + [(1000 + i, v) for i, v in enumerate(bad)]


def test_query_equals_brute_force(spark, tmp_path):
    good, rows = given_vectors()
    folder = data_folder(spark, tmp_path, embeddings=([(*r, "a", "b", 1) for r in rows], VECTORS))
    got = whitened_embeddings(spark, folder)
    assert got.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    table = {(r.vec_id, r.component): r for r in got.collect()}
    assert set(table) == {(i, c) for i in range(300) for c in range(1, 33)}

    x = [[math.floor(64 * float(c)) + 1_000_000 for c in v] for v in good]
    sums, n = [sum(c) for c in zip(*x)], len(x)
    centred = np.array([[(n * a - s) / n for a, s in zip(v, sums)] for v in x])
    variances, axes = np.linalg.eigh(centred.T @ centred / n)
    white = centred @ axes[:, ::-1][:, :32] / np.sqrt(variances[::-1][:32])
    for i in range(300):
        assert table[i, 1].deviation == sum((n * a - s) ** 2 for a, s in zip(x[i], sums))
    for c in range(32):
        column = np.array([table[i, c + 1].whitened for i in range(300)])
        sign = np.sign(column @ white[:, c])
        assert np.allclose(column, sign * white[:, c], atol=1e-8)
        assert table[0, c + 1].explained == pytest.approx(variances[::-1][c] / variances.sum(), rel=1e-9)
    assert table[0, 1].n == 300 and table[0, 1].identity_error < 1e-9


def test_parts_of_the_table_do_not_matter(spark):
    _, rows = given_vectors()
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    one, many = (whitening.fit_whitening(vectors.repartition(k, F.xxhash64("vec_id")), "embedding") for k in (1, 13))
    assert one.sums == many.sums and (one.components == many.components).all()


def test_vectors_that_do_not_vary(spark, tmp_path):
    rows = [(i, [0.5, float(i % 2), 0.25], "a", "b", 1) for i in range(10)]
    got = whitened_embeddings(spark, data_folder(spark, tmp_path, embeddings=(rows, VECTORS))).collect()
    assert len(got) == 30
    for r in got:
        assert r.whitened is None if r.component > 1 else abs(abs(r.whitened) - 1) < 1e-12
    assert got[0].identity_error < 1e-9


@pytest.mark.parametrize("rows", [[], [(1, None, "a", "b", 1)], [(1, [math.nan], "a", "b", 1)]])
def test_nothing_usable(spark, tmp_path, rows):
    assert whitened_embeddings(spark, data_folder(spark, tmp_path, embeddings=(rows, VECTORS))).count() == 0


def test_huge_entries(spark, tmp_path):
    rows = [(i, [3e38 * (i % 2), 0.1 * i], "a", "b", 1) for i in range(5)]
    got = whitened_embeddings(spark, data_folder(spark, tmp_path, embeddings=(rows, VECTORS))).collect()
    assert len(got) == 10 and got[0].deviation is None
