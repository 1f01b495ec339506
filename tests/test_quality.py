"""Laws of the approximate and delivery reports, checked against exact counts."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from patchlearn.config import FEATURES
from patchlearn.plans import quality
from patchlearn.session import table_in


def test_approx_distinct_within_five_percent(spark, sf001):
    est = {r["scene_id"]: r for r in quality.approx_distinct_patches(spark, sf001).collect()}
    patches = spark.read.parquet(table_in(sf001, "scene_patches"))
    exact = {r["scene_id"]: (r["rows"], r["d"]) for r in patches.groupBy("scene_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("patch_id").alias("d")).collect()}
    exact[None] = (patches.count(), patches.select("patch_id").distinct().count())
    assert set(est) == set(exact)
    for key, (rows, distinct) in exact.items():
        assert est[key]["rows"] == rows
        assert abs(est[key]["distinct_patches"] - distinct) <= 0.05 * distinct


def test_feature_quantiles_rank_bounds(spark, sf001):
    out = quality.approx_feature_quantiles(spark, sf001).collect()
    valid = quality.scene_patch_latest(spark, sf001).where("valid")
    n = valid.count()
    for f in FEATURES:
        values = sorted(r[0] for r in valid.select(F.col(f).cast("double")).collect())
        rows = sorted((r for r in out if r["feature"] == f), key=lambda r: r["q"])
        assert [r["value"] for r in rows] == sorted(r["value"] for r in rows)
        for r in rows:
            assert r["n"] == n
            lo = values.index(r["value"]) + 1
            hi = len(values) - values[::-1].index(r["value"])
            target = math.ceil(r["q"] * n)
            assert lo - 0.001 * n - 1 <= target <= hi + 0.001 * n + 1


def test_lag_quantiles_and_late_report(spark, sf001):
    lags = quality.ingestion_lag_quantiles(spark, sf001).collect()
    assert lags and all(r["lag_p50"] <= r["lag_p95"] <= r["lag_p99"] for r in lags)
    for r in quality.late_patch_report(spark, sf001).collect():
        assert r["late_patches"] <= r["late_rows"] <= r["rows"]
