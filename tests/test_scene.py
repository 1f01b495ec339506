"""Scene scoring laws: shares, schema checks, model publishing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from patchlearn.config import FEATURES
from patchlearn.plans import quality, scene
from patchlearn.sources import scene_patches as sp


def test_classify_scene_shares_laws(spark, sf001):
    shares = scene.classify_scene_shares(spark, sf001).collect()
    latest = quality.scene_patch_latest(spark, sf001)
    valid = latest.where((F.col("scene_id") == 99001) & F.col("valid")).count()
    assert sum(r["count"] for r in shares) == valid
    for r in shares:
        assert r["percentage"] == float(int(r["count"] * 100 / valid + 0.5))


def test_all_scene_shares_agree_with_single_scene(spark, sf001):
    one = {r["predicted_label"]: r["count"] for r in scene.classify_scene_shares(spark, sf001).collect()}
    rows = scene.all_scene_shares(spark, sf001).collect()
    mine = {r["predicted_label"]: r["count"] for r in rows if r["scene_id"] == 99001}
    assert one == mine
    totals = {}
    for r in rows:
        totals[r["scene_id"]] = totals.get(r["scene_id"], 0.0) + r["share"]
    assert all(abs(v - 1) < 1e-9 for v in totals.values())


def test_scene_schema_check_refuses_missing_or_text_features(spark):
    good = spark.createDataFrame([tuple([1.0] * 8)], ", ".join(f"{f} float" for f in FEATURES))
    assert all(r["ok_to_score"] for r in scene.check_scene_schema(good).collect())
    missing = good.drop("asm").withColumn("extra", F.lit(1))
    rows = scene.check_scene_schema(missing).collect()
    assert not rows[0]["ok_to_score"] and not rows[3]["present"] and rows[3]["scene_type"] is None
    with pytest.raises(ValueError):
        scene.require_scoreable(missing)
    text = good.withColumn("energy", F.col("energy").cast("string"))
    assert not scene.check_scene_schema(text).first()["ok_to_score"]
    with pytest.raises(ValueError):
        scene.require_scoreable(text)


def test_final_model_publish_round_trip(spark, sf0001):
    rows = scene.final_model_publish(spark, sf0001).orderBy("label").collect()
    assert [r["label"] for r in rows] == [float(i) for i in range(len(rows))]
    names = [r["string_label"] for r in rows]
    assert names == sorted(names)


def test_low_confidence_laws(spark, sf001):
    for r in scene.low_confidence_patches(spark, sf001).collect():
        assert 0.2 - 1e-12 <= r["top_probability"] < 0.5
        assert r["second_label"] != r["predicted_label"]


def test_model_agreement_bounds(spark, sf0001):
    for r in scene.model_scene_agreement(spark, sf0001).collect():
        assert r["all_three"] <= min(r["tree_forest"], r["tree_bayes"], r["forest_bayes"]) + 1e-12


def test_reprocessing_shift_matches_window_formulation(spark, sf001):
    from pyspark.sql import Window

    from patchlearn.functions.validity import all_features_valid
    from patchlearn.plans.training import load_labelled
    from patchlearn.session import table_in

    got = {(r["scene_id"], r["first_label"], r["latest_label"]): r["patches"]
           for r in scene.reprocessing_label_shift(spark, sf001).collect()}
    rows = spark.read.parquet(table_in(sf001, "scene_patches"))
    multi = rows.groupBy("patch_id").agg(F.count_distinct("processing_version").alias("v")).where("v > 1")
    rows = rows.join(multi, "patch_id")
    order = [F.col("ingested_at"), F.col("processing_version"), all_features_valid()] + \
        [F.col(c) for c in (*FEATURES, "tile_row", "tile_col", "scene_id")]
    w_first = Window.partitionBy("patch_id").orderBy(*[c.asc_nulls_first() for c in order])
    w_last = Window.partitionBy("patch_id").orderBy(*[c.desc_nulls_last() for c in order])
    first = rows.withColumn("r", F.row_number().over(w_first)).where("r = 1")
    last = rows.withColumn("r", F.row_number().over(w_last)).where("r = 1")
    model = scene.final_model(load_labelled(spark, sf001))

    def labels(df):
        ok = df.where(all_features_valid())
        return {r["patch_id"]: (r["scene_id"], r["predicted_label"])
                for r in scene.score_patches(model, ok).collect()}

    a, b = labels(first), labels(last)
    want = {}
    for pid in set(a) & set(b):
        key = (b[pid][0], a[pid][1], b[pid][1])
        want[key] = want.get(key, 0) + 1
    assert got == want


def test_share_change_ends_at_the_current_shares(spark, sf0001):
    first, *_, last = [r[0] for r in sp.read_scene_patches(spark, sf0001).select(
        "processing_version").distinct().orderBy("processing_version").collect()]
    change = scene.scene_share_change(spark, sf0001, first, last).collect()
    current = {(r["scene_id"], r["predicted_label"]): r["count"]
               for r in scene.all_scene_shares(spark, sf0001, write=False).collect()}
    total = {}
    for r in change:
        assert r["patches_after"] == current.get((r["scene_id"], r["predicted_label"]), 0)
        total[r["scene_id"]] = total.get(r["scene_id"], 0) + (r["share_change"] or 0)
    assert change and all(abs(t) < 1e-9 for t in total.values())


def test_one_scene_equals_the_same_rows_of_all(spark, sf0001, tmp_path):
    given = sp.read_scene_patches(spark, sf0001)
    some = given.where("patch_id % 5 = 0")
    # Made up: the same deliveries again for another scene, at the same time and an hour later.
    tied = some.where("patch_id % 2 = 0").withColumns({"scene_id": F.lit(7).cast("long"), "contrast": F.col("contrast") + F.rand(1) - 0.5})
    moved = some.where("patch_id % 2 = 1").withColumns({"scene_id": F.lit(7).cast("long"), "ingested_at": F.expr("ingested_at + INTERVAL 1 HOUR")})
    given.union(tied).union(moved).write.parquet(str(tmp_path / "patches"))
    patches = spark.read.parquet(str(tmp_path / "patches"))
    current = sp.latest_patches(patches).drop("deliveries").cache()
    for scene_id in (scene.DEFAULT_SCENE, 7, 8):
        want = current.where(F.col("scene_id") == scene_id)
        got = scene.patches_of_scene(patches, scene_id).drop("deliveries").select(want.columns)
        assert got.count() == want.count() and got.exceptAll(want).count() == 0
    assert current.where("scene_id = 7").count() > 0


def test_features_are_read_for_one_scene_only(spark, sf0001, capsys):
    patches = sp.read_scene_patches(spark, sf0001)
    sp.latest_patches(patches.where(F.col("scene_id") == 5)).explain("formatted")
    assert "EqualTo(scene_id,5)" in capsys.readouterr().out


def test_many_tasks_write_the_scene_folders(spark, sf001, tmp_path):
    """One task would write thousands of scenes one after another."""
    spark.conf.set("spark.patchlearn.outputDir", str(tmp_path))
    try:
        rows = scene.all_scene_shares(spark, sf001).collect()
    finally:
        spark.conf.unset("spark.patchlearn.outputDir")
    files = list(tmp_path.glob("all_scene_shares-*/scene_id=*/part-*.parquet"))
    assert {int(f.parent.name.split("=")[1]) for f in files} == {r["scene_id"] for r in rows}
    assert len({f.name.split("-")[1] for f in files}) > 1
