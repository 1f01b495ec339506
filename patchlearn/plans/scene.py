"""Scene classification jobs: fit the final model on all labelled rows and
score the current, valid patch rows of radar scenes.

Scoring is a narrow projection over the scene table (MLlib models are
evaluated inside the scan's tasks), followed by small partial aggregates; a
scene is never cached, collected or counted in a separate pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patchlearn.config import FEATURES, SEED
from patchlearn.operators import features as feat
from patchlearn.operators import models
from patchlearn.operators.appended import append_batch, newest_per_key
from patchlearn.operators.naive_bayes import fit_naive_bayes
from patchlearn.operators.shares import class_shares
from patchlearn.operators.splits import arrival_ranges
from patchlearn.plans.training import LabelledData, load_labelled
from patchlearn.session import table_path, write_table
from patchlearn.sources import scene_patches as sp

DEFAULT_SCENE = 99001


def final_model(data: LabelledData, family: str = "decision_tree") -> models.FittedModel:
    """The chosen model (a depth-10 tree by default) fitted on every labelled row."""
    return models.fit(models.ModelSpec(family, seed=SEED), data.rows, data.labels)


def check_scene_schema(scene: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """One row per model feature: is it present by name, and castable?

    ``ok_to_score`` is true on every row only when all features are present
    and numeric. Extra columns and column order do not matter.
    """
    spark = scene.sparkSession
    types = {f.name: f.dataType for f in scene.schema.fields}
    numeric = ("ByteType", "ShortType", "IntegerType", "LongType", "FloatType", "DoubleType",
               "DecimalType")
    rows = []
    for i, name in enumerate(features):
        dtype = types.get(name)
        present = dtype is not None
        castable = present and type(dtype).__name__ in numeric
        rows.append((i, name, present, dtype.simpleString().upper() if present else None, castable))
    ok = all(r[4] for r in rows)
    return spark.createDataFrame(
        [(*r, ok) for r in rows],
        "position int, feature string, present boolean, scene_type string, castable boolean, "
        "ok_to_score boolean",
    )


def require_scoreable(scene: DataFrame, features: list[str] = FEATURES) -> None:
    """Refuse to score a table that lacks a model feature or holds it as text."""
    types = {f.name: f.dataType for f in scene.schema.fields}
    missing = [f for f in features if f not in types]
    if missing:
        raise ValueError(f"scene lacks model features {missing}")
    bad = [f for f in features if types[f].typeName() not in
           ("byte", "short", "integer", "long", "float", "double", "decimal")]
    if bad and any(not types[f].typeName().startswith("decimal") for f in bad):
        raise ValueError(f"scene features are not numeric: {bad}")


def patches_of_scene(patches: DataFrame, scene_id: int) -> DataFrame:
    """Current rows of the patches whose newest delivery is for this scene.

    Features are read for the scene alone, by a filter pushed to the Parquet
    scan. Whether a patch has moved since shows in the times and versions of its
    deliveries elsewhere. Only where those are equal do all values decide, so
    just such patches are read in full.
    """
    spark, here, when = patches.sparkSession, F.col("scene_id") == F.lit(scene_id), F.struct("ingested_at", "processing_version")
    own = write_table(sp.latest_patches(patches.where(here)), table_path(spark, "scene_current"))
    elsewhere = patches.where(~here).select("patch_id", when.alias("_when")).join(
        own.select("patch_id"), "patch_id", "left_semi").groupBy("patch_id").agg(F.max("_when").alias("_elsewhere"))
    compared = write_table(own.select("patch_id", when.alias("_when")).join(elsewhere, "patch_id").where("_elsewhere >= _when").select(
        "patch_id", (F.col("_elsewhere") == F.col("_when")).alias("_tied")), table_path(spark, "scene_rivals"))
    current = own.join(compared, "patch_id", "left_anti")
    tied = compared.where("_tied").select("patch_id")
    if tied.isEmpty():
        return current
    return current.unionByName(sp.latest_patches(patches.join(tied, "patch_id", "left_semi")).where(here).select(*current.columns))


def current_valid_patches(spark: SparkSession, data_dir: str,
                          scene_id: int | None = None) -> DataFrame:
    """Valid current row of each patch, features matched by name and cast to FLOAT.

    With ``scene_id``, only that scene's patches, see ``patches_of_scene``.
    """
    patches = sp.read_scene_patches(spark, data_dir)
    require_scoreable(patches)
    current = sp.latest_patches(patches) if scene_id is None else patches_of_scene(patches, scene_id)
    current = current.where("valid")
    return current.select(
        "patch_id", "scene_id", "tile_row", "tile_col", *feat.select_features(current)
    )


def score_patches(model: models.FittedModel, patches: DataFrame) -> DataFrame:
    """Add ``prediction``, ``predicted_label`` and ``top_probability``."""
    scored = model.transform(patches)
    return scored.withColumn("predicted_label", feat.label_name(F.col("prediction"), model.labels))


def classify_scene_shares(spark: SparkSession, data_dir: str,
                          scene_id: int = DEFAULT_SCENE) -> DataFrame:
    """What share of one scene is each land-cover class?

    Fits the final depth-10 tree on all labelled rows, scores every valid
    current patch of the scene, and reports count and whole percentage per
    predicted class.
    """
    data = load_labelled(spark, data_dir)
    model = final_model(data)
    scored = score_patches(model, current_valid_patches(spark, data_dir, scene_id))
    shares = class_shares(scored, extra_keys=["prediction"])
    return shares.select("prediction", "predicted_label", "count", "percentage")


def predicted_patches(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    """Position, predicted class and confidence of every classifiable patch, and all classes."""
    model = final_model(load_labelled(spark, data_dir))
    return score_patches(model, current_valid_patches(spark, data_dir)).select(
        "patch_id", "scene_id", "tile_row", "tile_col", "prediction", "predicted_label",
        "top_probability",
    ), model.labels


def scene_patch_predictions(spark: SparkSession, data_dir: str, write: bool = True) -> DataFrame:
    """Position, predicted class and confidence of every classifiable patch,
    written partitioned by scene so results can be mapped per scene."""
    scored, _ = predicted_patches(spark, data_dir)
    if write:
        # Few files per scene, while a large scene is still written by many tasks.
        balanced = scored.hint("rebalance", F.col("scene_id"))
        return write_table(balanced, table_path(spark, "scene_patch_predictions"), ["scene_id"])
    return scored


def all_scene_shares(spark: SparkSession, data_dir: str, write: bool = True) -> DataFrame:
    """Class counts and shares of every scene, written partitioned by scene.

    The rows are few but the scenes, each a folder of its own, may be many: all
    cores write them. What is returned reads the same rows from one folder.
    """
    data = load_labelled(spark, data_dir)
    model = final_model(data)
    scored = score_patches(model, current_valid_patches(spark, data_dir).select(
        "patch_id", "scene_id", *FEATURES))
    shares = class_shares(scored, by=["scene_id"])
    names = sp.read_scenes(spark, data_dir).select("scene_id", "scene_name")
    out = shares.join(names, "scene_id", "left").select(
        "scene_id", "scene_name", "predicted_label", "count", "percentage", "share"
    )
    if write:
        out = write_table(out, table_path(spark, "scene_share_rows"))
        out.repartition(spark.sparkContext.defaultParallelism, "scene_id").write.partitionBy("scene_id").parquet(
            table_path(spark, "all_scene_shares"))
    return out


def naive_bayes_scene_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-scene class counts from closed-form Naive Bayes fitted on all
    labelled rows; exactly reproducible."""
    data = load_labelled(spark, data_dir)
    model = models.FittedModel(
        models.ModelSpec("naive_bayes"), data.labels, FEATURES,
        naive_bayes=fit_naive_bayes(data.rows, data.labels),
    )
    scored = score_patches(model, current_valid_patches(spark, data_dir).select(
        "patch_id", "scene_id", *FEATURES))
    return class_shares(scored, by=["scene_id"]).select(
        "scene_id", "predicted_label", "count", "percentage"
    )


def scene_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Does the scene table offer every model feature by name and numeric type?"""
    return check_scene_schema(sp.read_scene_patches(spark, data_dir))


def scene_class_grid(spark: SparkSession, data_dir: str, block: int = 32) -> DataFrame:
    """Majority predicted class of each ``block`` x ``block`` tile block per scene."""
    preds = scene_patch_predictions(spark, data_dir, write=False)
    per_class = preds.groupBy(
        "scene_id",
        F.floor(F.col("tile_row") / block).cast("int").alias("block_row"),
        F.floor(F.col("tile_col") / block).cast("int").alias("block_col"),
        "prediction", "predicted_label",
    ).agg(F.count(F.lit(1)).alias("n"))
    keys = ["scene_id", "block_row", "block_col"]
    # Per block at most one row per class; the majority is the largest count,
    # ties going to the smaller label index.
    return per_class.groupBy(*keys).agg(
        F.sum("n").alias("patches"),
        F.max_by(F.struct("predicted_label", "n"), F.struct("n", -F.col("prediction"))).alias("_top"),
    ).select(
        *keys, "patches",
        F.col("_top.predicted_label").alias("majority_label"),
        (F.col("_top.n") / F.col("patches")).alias("majority_share"),
    )


def scene_ground_truth_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agreement of the final tree with merged reference labels, per scene."""
    from patchlearn.plans.labels import merged_labels

    preds = scene_patch_predictions(spark, data_dir, write=False)
    joined = preds.join(merged_labels(spark, data_dir), "patch_id")
    correct = F.col("predicted_label") == F.col("label")
    unanimous = F.col("agreeing") == F.col("judgements")
    return joined.groupBy("scene_id").agg(
        F.count(F.lit(1)).alias("labelled"),
        F.count_if(correct).alias("correct"),
        F.avg(correct.cast("double")).alias("accuracy"),
        F.avg(F.when(unanimous, correct.cast("double"))).alias("unanimous_accuracy"),
    )


def doubtful_patches(spark: SparkSession, data_dir: str, data: LabelledData) -> DataFrame:
    """Features and scores of the patches whose random-forest top class probability is below one half."""
    scored = score_patches(final_model(data, "random_forest"), current_valid_patches(spark, data_dir).select(
        "patch_id", "scene_id", *FEATURES))
    return scored.where(F.col("top_probability") < 0.5)


def low_confidence_patches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patches for review or relabelling, with the two classes that the forest wavers between."""
    data = load_labelled(spark, data_dir)
    ranked = F.array_sort(F.transform(
        F.col("probability"), lambda p, i: F.struct((-p).alias("neg_p"), i.alias("c"))))
    return doubtful_patches(spark, data_dir, data).select(
        "patch_id", "scene_id", "predicted_label", "top_probability",
        feat.label_name(ranked[1]["c"], data.labels).alias("second_label"),
    )


def model_scene_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the final tree, the random forest and Naive Bayes agree, per scene.

    The three models score the same scan in one projection; nothing is
    joined back together.
    """
    data = load_labelled(spark, data_dir).persist()
    try:
        tree = final_model(data, "decision_tree")
        forest = final_model(data, "random_forest")
        bayes = fit_naive_bayes(data.rows, data.labels)
    finally:
        data.unpersist()
    patches = current_valid_patches(spark, data_dir).select("patch_id", "scene_id", *FEATURES)
    t = tree.transform(patches).select("patch_id", "scene_id", *FEATURES,
                                       F.col("prediction").alias("p_tree"))
    f = forest.transform(t).select("scene_id", *FEATURES, "p_tree",
                                   F.col("prediction").alias("p_forest"))
    from patchlearn.operators.naive_bayes import with_scores

    b = with_scores(f, bayes.score_columns()).select(
        "scene_id", "p_tree", "p_forest", F.col("prediction").alias("p_bayes"))

    def share(cond):
        return F.avg(cond.cast("double"))

    tf = F.col("p_tree") == F.col("p_forest")
    tb = F.col("p_tree") == F.col("p_bayes")
    fb = F.col("p_forest") == F.col("p_bayes")
    return b.groupBy("scene_id").agg(
        F.count(F.lit(1)).alias("patches"),
        share(tf).alias("tree_forest"),
        share(tb).alias("tree_bayes"),
        share(fb).alias("forest_bayes"),
        share(tf & tb).alias("all_three"),
    )


def scene_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per scene and feature: mean of valid patches, in training standard
    deviations from the training mean."""
    rows = load_labelled(spark, data_dir).rows
    # Sixteen training statistics (one aggregate row), used as literals.
    stats = rows.agg(*[x for f in FEATURES for x in (
        F.avg(F.col(f).cast("double")).alias(f"mu_{f}"),
        F.stddev_samp(F.col(f).cast("double")).alias(f"sd_{f}"))]).first()
    joined = current_valid_patches(spark, data_dir).groupBy("scene_id").agg(
        F.count(F.lit(1)).alias("patches"),
        *[F.avg(F.col(f).cast("double")).alias(f"m_{f}") for f in FEATURES])

    def drift(f):
        mu, sd = stats[f"mu_{f}"], stats[f"sd_{f}"]
        if sd is None or sd == 0 or mu is None:
            return F.lit(None).cast("double")
        return (F.col(f"m_{f}") - F.lit(mu)) / F.lit(sd)

    long = F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f"m_{f}").alias("scene_mean"),
                 drift(f).alias("drift"))
        for f in FEATURES]))
    return joined.select("scene_id", "patches", long.alias("_d")).select(
        "scene_id", "_d.feature", "patches", "_d.scene_mean", "_d.drift")


def utc_month(ts, spark: SparkSession):
    """First day of the UTC calendar month of an instant, whatever the session time zone."""
    zone = spark.conf.get("spark.sql.session.timeZone")
    return F.to_date(F.date_trunc("month", F.to_utc_timestamp(ts, zone)))


def site_share_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted class shares per site and month of acquisition."""
    preds = scene_patch_predictions(spark, data_dir, write=False).select(
        "scene_id", "predicted_label")
    scenes = sp.read_scenes(spark, data_dir).select(
        "scene_id",
        F.lower(F.trim(F.regexp_replace("site", r"^[\s\p{IsWhite_Space}]+|[\s\p{IsWhite_Space}]+$", "")))
        .alias("site"),
        utc_month(F.col("acquired_at"), spark).alias("month"),
    )
    per_scene = preds.groupBy("scene_id", "predicted_label").agg(F.count(F.lit(1)).alias("n"))
    joined = per_scene.join(scenes, "scene_id")
    grouped = joined.groupBy("site", "month", "predicted_label").agg(
        F.count_distinct("scene_id").alias("scenes"), F.sum("n").alias("patches"))
    return grouped.withColumn(
        "share", F.col("patches") / F.sum("patches").over(Window.partitionBy("site", "month")))


def tree_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised impurity-decrease importance of each feature, per model."""
    data = load_labelled(spark, data_dir).persist()
    try:
        rows = []
        for name in ("decision_tree", "random_forest"):
            clf = final_model(data, name).classifier
            imp = clf.featureImportances.toArray()
            for f, v in zip(FEATURES, imp):
                rows.append((name, f, float(v)))
    finally:
        data.unpersist()
    df = spark.createDataFrame(rows, "model string, feature string, importance double")
    rank = F.row_number().over(Window.partitionBy("model").orderBy(F.desc("importance"), "feature"))
    return df.withColumn("rank", rank)


def final_model_publish(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Fit the final tree on all labelled rows, save it with its preparation
    and label dictionary, reload it, check it predicts identically, and
    return the dictionary with the training rows per class."""
    from patchlearn.operators.publish import publish_model

    data = load_labelled(spark, data_dir).persist()
    try:
        target = path or table_path(spark, "final_model")
        publish_model(data.rows, data.labels, FEATURES, target)
        counts = data.rows.groupBy("string_label").agg(F.count(F.lit(1)).alias("train_rows"))
        out = counts.select(feat.label_index(F.col("string_label"), data.labels).alias("label"),
                            "string_label", "train_rows")
        from patchlearn.session import materialize_small
        return materialize_small(out)
    finally:
        data.unpersist()


def scored_deliveries(model: models.FittedModel, deliveries: DataFrame) -> DataFrame:
    """Delivered patch rows with the model's class name, or null when a
    feature is null, NaN, infinite or negative.

    Invalid rows are scored on zeroed features (the assembler rejects nulls)
    and their prediction is then discarded, so valid and invalid rows flow
    through one projection.
    """
    from patchlearn.functions.validity import all_features_valid

    flagged = deliveries.withColumn("valid", all_features_valid())
    safe = flagged.select(
        *[c for c in flagged.columns if c not in FEATURES],
        *[F.when(F.col("valid"), F.col(f).cast("float")).otherwise(F.lit(0.0).cast("float")).alias(f)
          for f in FEATURES],
    )
    scored = model.transform(safe)
    return scored.withColumn(
        "predicted_label",
        F.when(F.col("valid"), feat.label_name(F.col("prediction"), model.labels)),
    )


UPSERT_COLUMNS = ["patch_id", "scene_id", "tile_row", "tile_col", "processing_version",
                  "ingested_at", "predicted_label"]


def upsert_predictions(deliveries: DataFrame, model: models.FittedModel, table_dir: str,
                       writer: str | None = None) -> None:
    """Merge one batch of deliveries into the per-patch prediction table.

    The newest delivery of a patch (latest ingested_at, then the higher
    processing_version) wins, whichever batch it came in, so re-applying a
    batch changes nothing and an older delivery never replaces a newer one.
    Only the batch's own newest rows are scored and written.
    """
    ordered = deliveries.withColumn("_order", sp.delivery_order(deliveries))
    newest = newest_per_key(ordered, "patch_id", F.col("_order"))
    append_batch(scored_deliveries(model, newest).select(*UPSERT_COLUMNS, "_order"), table_dir, writer)


def current_predictions(spark: SparkSession, table_dir: str) -> DataFrame:
    """The prediction of each patch's newest delivery."""
    rows = spark.read.parquet(table_dir).select(*UPSERT_COLUMNS, "_order")
    return newest_per_key(rows, "patch_id", F.col("_order")).drop("_order")


def scene_prediction_upsert(spark: SparkSession, data_dir: str, batches: int = 4) -> DataFrame:
    """Keep the per-patch prediction table current as deliveries arrive.

    Deliveries are applied in ``batches`` consecutive ranges of ingested_at,
    each merged into the table by ``patch_id``.
    """
    model = final_model(load_labelled(spark, data_dir))
    deliveries = sp.read_scene_patches(spark, data_dir)
    require_scoreable(deliveries)
    table_dir = table_path(spark, "scene_predictions")
    for batch in arrival_ranges(deliveries, "ingested_at", batches):
        upsert_predictions(batch, model, table_dir)
    return current_predictions(spark, table_dir)


def shares_from_saved_model(spark: SparkSession, model_path: str, scene: DataFrame,
                            by: list[str] | None = None) -> DataFrame:
    """Class counts and shares of ``scene`` scored by a published model.

    The saved pipeline selects its features by name, casts them to 32-bit
    floats, predicts and decodes class names, so any table holding the named
    feature columns can be scored in one pass.
    """
    from pyspark.ml import PipelineModel

    model = PipelineModel.load(model_path)
    return class_shares(model.transform(scene), by=by)


def reprocessing_label_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How reprocessing moved predictions: for every patch delivered under more
    than one processing version, the final tree's class for its earliest and
    for its latest delivery, counted per scene and pair of classes.

    Only patches whose earliest and latest deliveries are both valid count.
    One aggregate per patch keeps its earliest and latest delivery (map-side
    combined, so copies cost nothing); both are scored in the same pass.
    """
    from patchlearn.functions.validity import all_features_valid

    data = load_labelled(spark, data_dir)
    model = final_model(data)
    deliveries = sp.read_scene_patches(spark, data_dir)
    require_scoreable(deliveries)
    carried = ["scene_id", *FEATURES]
    order = sp.delivery_order(deliveries)
    per_patch = deliveries.groupBy("patch_id").agg(
        F.min_by(F.struct(*carried), order).alias("first"),
        F.max_by(F.struct(*carried), order).alias("last"),
        F.count_distinct("processing_version").alias("versions"),
    ).where(F.col("versions") > 1)
    both = per_patch.select(
        "patch_id",
        F.explode(F.array(
            F.struct(F.lit("first").alias("which"), F.col("first").alias("row")),
            F.struct(F.lit("last").alias("which"), F.col("last").alias("row")),
        )).alias("_d"),
    ).select("patch_id", "_d.which", *[F.col(f"_d.row.{c}").alias(c) for c in carried])
    valid = both.where(all_features_valid()).select(
        "patch_id", "which", "scene_id", *feat.select_features(both))
    scored = score_patches(model, valid).groupBy("patch_id").agg(
        F.max_by("scene_id", F.col("which") == "last").alias("scene_id"),
        F.max(F.when(F.col("which") == "first", F.col("predicted_label"))).alias("first_label"),
        F.max(F.when(F.col("which") == "last", F.col("predicted_label"))).alias("latest_label"),
        F.count(F.lit(1)).alias("_n"),
    ).where(F.col("_n") == 2)
    return scored.groupBy("scene_id", "first_label", "latest_label").agg(
        F.count(F.lit(1)).alias("patches"))


def scene_share_change(spark: SparkSession, data_dir: str, from_version: str = "v1",
                       to_version: str = "v2") -> DataFrame:
    """How each class's share of a scene changed between two processing versions.

    The scene's map as of a version takes each patch's newest valid row among
    those processed up to that version. Scenes with rows of both versions
    count; each has a row for every class.
    """
    from patchlearn.functions.validity import all_features_valid

    model = final_model(load_labelled(spark, data_dir))
    deliveries = sp.read_scene_patches(spark, data_dir)
    require_scoreable(deliveries)
    version = F.col("processing_version")
    maps = deliveries.withColumn("_map", F.explode(F.array_compact(F.array(
        F.when(version <= from_version, "before"), F.when(version <= to_version, "after")))))
    newest = newest_per_key(maps, ["patch_id", "_map"], sp.delivery_order(maps))
    valid = newest.where(all_features_valid()).select("scene_id", "_map", *feat.select_features(newest))
    counts = score_patches(model, valid).groupBy("scene_id", "predicted_label").agg(
        F.count_if(F.col("_map") == "before").alias("_before"), F.count_if(F.col("_map") == "after").alias("_after"))
    both = deliveries.groupBy("scene_id").agg(
        F.count_if(version == from_version).alias("_from"),
        F.count_distinct(F.when(version == to_version, F.col("patch_id"))).alias("reprocessed"),
    ).where("_from > 0 AND reprocessed > 0")
    classes = F.explode(F.array(*[F.lit(c) for c in model.labels]))
    rows = both.select("scene_id", classes.alias("predicted_label"), "reprocessed").join(
        counts, ["scene_id", "predicted_label"], "left").select(
        "scene_id", "predicted_label", "reprocessed",
        F.coalesce("_before", F.lit(0)).alias("patches_before"), F.coalesce("_after", F.lit(0)).alias("patches_after"))

    def share(patches: str):
        return F.try_divide(F.col(patches), F.sum(patches).over(Window.partitionBy("scene_id")))

    return rows.select("*", share("patches_before").alias("share_before"), share("patches_after").alias("share_after")
                       ).withColumn("share_change", F.col("share_after") - F.col("share_before"))
