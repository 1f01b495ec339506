"""Cross-validation jobs over the labelled table with hash-assigned folds.

The prepared table (labelled rows, their fold and feature vector) is persisted
once for all fits. Naive Bayes folds come from a single grouped sum (fold k's model is the
totals minus fold k), so ten folds cost one pass. Logistic regressions that run to
their optimum are fitted for all folds together, in about ten passes, and so are
trees and forests over large tables, in about a pass per level. For MLlib models every fold
fit (and refit) of every compared model runs in one pool of concurrent fits;
each fold's held-out rows are scored by its own model. MLlib keeps its own copy
of the training rows for each fit, so many fits run at once over a small table
and few over a large one, whose fits fill the cluster by themselves.
``concurrent_fits`` sets another number.
"""

from __future__ import annotations

import statistics
import time
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patchlearn import config
from patchlearn.config import MODEL_ORDER, NUM_FOLDS
from patchlearn.functions.reporting import report_line
from patchlearn.operators import features as feat
from patchlearn.operators import logistic, models, splits, trees
from patchlearn.operators import naive_bayes as nb
from patchlearn.plans.scene import current_valid_patches, score_patches
from patchlearn.plans.training import LabelledData, coverage_counts, load_labelled, union_all
from patchlearn.session import materialize_small, table_path, write_table

# Most fits that run at once, and the training rows they may hold for each core
# (a forest of 50 trees keeps just under 1 kB a row).
CONCURRENT_FITS = 16
ROWS_PER_CORE = 1_500_000
# From so many training rows on, the trees of all folds grow together. MLlib is
# quick enough below, and considers every value of up to 10,000 rows as a split.
SHARED_TREE_ROWS = 100_000


class Folds:
    """Labelled rows with their fold, persisted for the duration of the job."""

    def __init__(self, spark: SparkSession, data_dir: str, folds: int = NUM_FOLDS):
        self.spark = spark
        self.folds = folds
        data = load_labelled(spark, data_dir)
        self.labels = data.labels
        prepared = feat.assembler(output_col="feature_vector").transform(splits.kfold_assign(data.rows, folds=folds))
        self.data = LabelledData(prepared, data.labels).persist()
        self.rows = self.data.rows
        self._check_coverage()

    def _check_coverage(self) -> None:
        """Stop before fitting when some fold's fitting rows lack a class."""
        parts = coverage_counts(self.rows, self.folds).where(
            F.col("part").endswith("_fit") & (F.col("rows") > 0))
        present = parts.groupBy("part").agg(
            F.count_distinct("string_label").alias("k"), F.sum("rows").alias("rows")).collect()
        short = [r["part"] for r in present if r["k"] < len(self.labels)]
        if short or len(present) < self.folds:
            raise ValueError(f"fold fitting parts lack classes: {short or 'empty folds'}")
        self.fit_rows = max(r["rows"] for r in present)

    def fits_at_once(self) -> int:
        """How many fits run together without their copies of the rows outgrowing memory."""
        room = ROWS_PER_CORE * self.spark.sparkContext.defaultParallelism
        return max(1, min(CONCURRENT_FITS, room // self.fit_rows))

    def predictions(self, spec: models.ModelSpec, concurrent_fits: int | None = None,
                    extra: tuple[str, ...] = ()) -> DataFrame:
        """Out-of-fold predictions: line_id, fold, label, prediction and ``extra`` columns of the scores."""
        if spec.family == "naive_bayes":
            fitted = nb.fold_models(self.rows, self.labels, folds=self.folds,
                                    smoothing=spec.smoothing)
            scored = nb.with_scores(self.rows, nb.fold_score_columns(fitted))
            return scored.select("line_id", "fold", "label", "prediction", *extra)

        def fit_fold(k: int) -> models.FittedModel:
            return models.fit(spec, self.rows.where(F.col("fold") != k), self.labels)

        with ThreadPoolExecutor(max_workers=concurrent_fits or self.fits_at_once()) as pool:
            fitted = list(pool.map(fit_fold, range(self.folds)))
        parts = [
            m.transform(self.rows.where(F.col("fold") == k)).select(
                "line_id", "fold", "label", "prediction", *extra)
            for k, m in enumerate(fitted)
        ]
        return union_all(parts)

    def close(self) -> None:
        self.data.unpersist()

    def __enter__(self) -> "Folds":
        return self

    def __exit__(self, *exc) -> None:
        self.close()


def fold_accuracy(predictions: DataFrame, *counts: Column) -> DataFrame:
    """score_rows and accuracy per fold (one grouped count), and other ``counts``."""
    return predictions.groupBy("fold").agg(
        F.count(F.lit(1)).alias("score_rows"),
        F.count_if(F.col("prediction") == F.col("label")).alias("correct"),
        *counts,
    ).withColumn("accuracy", F.col("correct") / F.col("score_rows"))


def _mean_std(values: list[float]) -> tuple[float, float | None]:
    mean = sum(values) / len(values)
    std = statistics.stdev(values) if len(values) > 1 else None
    return mean, std


def naive_bayes_cv_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-fold Naive Bayes in closed form: fit and score rows per fold."""
    cv = Folds(spark, data_dir)
    try:
        acc = fold_accuracy(cv.predictions(models.ModelSpec("naive_bayes")))
        total = F.sum("score_rows").over(Window.partitionBy())
        out = acc.select(
            "fold", (total - F.col("score_rows")).alias("fit_rows"), "score_rows", "correct",
            "accuracy",
        )
        return materialize_small(out)
    finally:
        cv.close()


def cv_fold_scores(spark: SparkSession, data_dir: str, concurrent_fits: int | None = None) -> DataFrame:
    """Accuracy of each standard classifier on every fold (logistic: 300 iterations)."""
    cv = Folds(spark, data_dir)
    try:
        specs = models.standard_models(config.LOGISTIC_CV_ITER)
        results = compare_models(cv, specs, refit=False, concurrent_fits=concurrent_fits)
        rows = [
            (name, k, int(results[name]["fold_rows"][k]), float(results[name]["fold_accuracy"][k]))
            for name in MODEL_ORDER for k in range(cv.folds)
        ]
        return spark.createDataFrame(rows, "model string, fold int, score_rows bigint, accuracy double")
    finally:
        cv.close()


def compare_models(cv: Folds, specs: dict[str, models.ModelSpec], refit: bool = True,
                   concurrent_fits: int | None = None) -> dict[str, dict]:
    """Cross-validate several models at once.

    Every fold fit and refit of every model goes into one pool of concurrent
    fits, so the cluster stays busy while short fits finish and long ones
    iterate. Per model: fold accuracies, refit training accuracy and the wall
    time from its first fit starting to its last score finishing.
    """
    def fit_fold(name: str, k: int):
        spec = specs[name]
        start = time.perf_counter()
        if spec.family == "naive_bayes":
            preds = cv.predictions(spec).where(F.col("fold") == k)
        else:
            m = models.fit(spec, cv.rows.where(F.col("fold") != k), cv.labels)
            preds = m.transform(cv.rows.where(F.col("fold") == k))
        acc = preds.agg(F.count(F.lit(1)).alias("n"),
                        F.count_if(F.col("prediction") == F.col("label")).alias("c")).first()
        return start, time.perf_counter(), acc["c"] / acc["n"], acc["n"]

    def fit_all(name: str):
        start = time.perf_counter()
        m = models.fit(specs[name], cv.rows, cv.labels)
        acc = m.transform(cv.rows).agg(
            F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
        return start, time.perf_counter(), float(acc)

    def fit_shared_trees(name: str):
        start = time.perf_counter()
        fitted = trees.fit_folds(cv.rows, len(cv.labels), specs[name], cv.folds)
        folds = fold_accuracy(
            trees.with_predictions(cv.rows, fitted),
            F.count_if(F.col("refit_prediction") == F.col("label")).alias("refit_correct")).collect()
        acc = sum(r["refit_correct"] for r in folds) / sum(r["score_rows"] for r in folds)
        return start, time.perf_counter(), acc, folds

    def fit_shared(name: str):
        start = time.perf_counter()
        fitted = logistic.fit_folds(cv.rows, len(cv.labels), specs[name], cv.folds)
        by_fold = nb.with_scores(cv.rows, logistic.score_columns(fitted, F.col("fold")))
        folds = fold_accuracy(by_fold).collect()
        acc = None
        if refit:
            acc = nb.with_scores(cv.rows, logistic.score_columns(fitted[-1:], F.lit(0))).agg(
                F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
        return start, time.perf_counter(), acc, folds

    shared = {n: fit_shared for n, spec in specs.items() if logistic.has_shared_fit(spec, len(cv.labels))}
    if cv.fit_rows >= SHARED_TREE_ROWS:
        shared |= {n: fit_shared_trees for n, spec in specs.items() if trees.has_shared_fit(spec, len(cv.labels))}
    jobs = {}
    with ThreadPoolExecutor(max_workers=concurrent_fits or cv.fits_at_once()) as pool:
        # Longest fits first, so they never wait behind short ones.
        order = sorted(specs, key=lambda n: specs[n].family != "logistic_regression")
        for name in order:
            if name in shared:
                jobs[(name, "shared")] = pool.submit(shared[name], name)
                continue
            if refit:
                jobs[(name, "refit")] = pool.submit(fit_all, name)
            if specs[name].family == "naive_bayes":
                jobs[(name, "folds")] = pool.submit(
                    lambda n=name: fold_accuracy(cv.predictions(specs[n])).collect())
            else:
                for k in range(cv.folds):
                    jobs[(name, k)] = pool.submit(fit_fold, name, k)
        done = {key: f.result() for key, f in jobs.items()}
    out = {}
    for name in specs:
        spans = []
        if name in shared or specs[name].family == "naive_bayes":
            folds = done[(name, "shared")][3] if name in shared else done[(name, "folds")]
            folds = sorted(folds, key=lambda r: r["fold"])
            accs = [r["accuracy"] for r in folds]
            sizes = [r["score_rows"] for r in folds]
        else:
            runs = [done[(name, k)] for k in range(cv.folds)]
            accs = [r[2] for r in runs]
            sizes = [r[3] for r in runs]
            spans += [(r[0], r[1]) for r in runs]
        result = {"fold_accuracy": accs, "fold_rows": sizes}
        if refit:
            r = done[(name, "shared" if name in shared else "refit")]
            spans.append((r[0], r[1]))
            result["refit_accuracy"] = r[2]
        result["seconds"] = (max(e for _, e in spans) - min(s for s, _ in spans)) if spans else 0.0
        out[name] = result
    return out


def cv_model_comparison(spark: SparkSession, data_dir: str, write: bool = True,
                        concurrent_fits: int | None = None) -> DataFrame:
    """Out-of-fold accuracy, its spread, refit training accuracy and wall time per model."""
    cv = Folds(spark, data_dir)
    try:
        specs = models.standard_models(config.LOGISTIC_CV_ITER)
        start = time.perf_counter()
        results = compare_models(cv, specs, concurrent_fits=concurrent_fits)
        rows = []
        for name in MODEL_ORDER:
            r = results[name]
            mean, std = _mean_std(r["fold_accuracy"])
            seconds = r["seconds"] if r["seconds"] > 0 else time.perf_counter() - start
            rows.append((name, mean, std, r["refit_accuracy"], seconds))
        out = spark.createDataFrame(
            rows, "model string, cv_accuracy double, cv_std double, refit_accuracy double, "
                  "seconds double")
        if write:
            return write_table(out, table_path(spark, "cv_model_comparison"))
        return out
    finally:
        cv.close()


def model_report_lines(spark: SparkSession, data_dir: str, concurrent_fits: int | None = None) -> DataFrame:
    """One printable line per model: refit accuracy and time, in the printed comparison format."""
    cmp = cv_model_comparison(spark, data_dir, write=False, concurrent_fits=concurrent_fits)
    names = F.create_map(*[x for k, v in config.DISPLAY_NAMES.items() for x in (F.lit(k), F.lit(v))])
    return cmp.select(
        "model",
        names[F.col("model")].alias("display_name"),
        F.col("refit_accuracy").alias("accuracy"),
        "seconds",
    ).withColumn("line", report_line(F.col("display_name"), F.col("accuracy"), F.col("seconds")))


def out_of_fold_predictions(spark: SparkSession, data_dir: str,
                            concurrent_fits: int | None = None) -> DataFrame:
    """Every labelled row predicted by the depth-10 tree of the fold that held it out."""
    cv = Folds(spark, data_dir)
    try:
        preds = cv.predictions(models.ModelSpec("decision_tree"), concurrent_fits).select(
            "line_id", "fold", "label", "prediction",
            feat.label_name(F.col("prediction"), cv.labels).alias("predicted_label"),
            (F.col("prediction") == F.col("label")).alias("correct"),
        )
        return write_table(preds, table_path(spark, "out_of_fold_predictions"))
    finally:
        cv.close()


def confidence_calibration(spark: SparkSession, data_dir: str,
                           concurrent_fits: int | None = None) -> DataFrame:
    """What share of predictions is right at the final tree's confidence in each scene patch.

    The evidence, written as ``calibration_evidence``, is each labelled row's
    prediction by the tree of the fold that held it out. The calibration is the
    never falling function of confidence with the least squared error on it.
    Rows of equal confidence count as one with their number as weight, so the
    fit sees no more rows than the trees have leaves.
    """
    with Folds(spark, data_dir) as cv:
        evidence = write_table(
            cv.predictions(models.ModelSpec("decision_tree"), concurrent_fits, ("top_probability",)).select(
                "line_id", F.col("top_probability").alias("confidence"), (F.col("prediction") == F.col("label")).alias("correct")),
            table_path(spark, "calibration_evidence"))
        tree = models.fit(models.ModelSpec("decision_tree"), cv.rows.drop("fold", "feature_vector"), cv.labels)
    calibration = fit_calibration(evidence)
    scored = score_patches(tree, current_valid_patches(spark, data_dir)).select(
        "patch_id", "scene_id", "predicted_label", "top_probability")
    return calibration.transform(scored)


def fit_calibration(evidence: DataFrame) -> IsotonicRegressionModel:
    """Isotonic regression of ``correct`` on ``confidence``, applied to ``top_probability``."""
    per_confidence = evidence.groupBy("confidence").agg(
        F.avg(F.col("correct").cast("double")).alias("share"), F.count("*").cast("double").alias("rows"))
    model = IsotonicRegression(featuresCol="confidence", labelCol="share", weightCol="rows").fit(per_confidence)
    return model.setFeaturesCol("top_probability").setPredictionCol("calibrated_probability")


def read_candidates(spark: SparkSession, data_dir: str) -> list:
    """The model settings to compare (a small, fixed table)."""
    from patchlearn.session import table_in
    return spark.read.parquet(table_in(data_dir, "model_candidates")).orderBy("candidate_id").collect()


def param_grid_search(spark: SparkSession, data_dir: str, concurrent_fits: int | None = None) -> DataFrame:
    """Ten-fold mean and spread of out-of-fold accuracy for every listed setting."""
    candidates = read_candidates(spark, data_dir)
    cv = Folds(spark, data_dir)
    try:
        specs = {str(r["candidate_id"]): models.spec_from_candidate(r) for r in candidates}
        results = compare_models(cv, specs, refit=False, concurrent_fits=concurrent_fits)
        rows = []
        for r in candidates:
            mean, std = _mean_std(results[str(r["candidate_id"])]["fold_accuracy"])
            rows.append((int(r["candidate_id"]), r["model_family"], mean, std))
        return spark.createDataFrame(
            rows, "candidate_id bigint, model_family string, cv_accuracy double, cv_std double")
    finally:
        cv.close()


def best_model_selection(spark: SparkSession, data_dir: str, concurrent_fits: int | None = None) -> DataFrame:
    """The setting with the highest cross-validated accuracy (ties: smaller id).

    The grid has one row per listed setting (a small, fixed table), so the
    choice is made on its collected rows.
    """
    grid = param_grid_search(spark, data_dir, concurrent_fits).collect()
    ranked = sorted(grid, key=lambda r: (-r["cv_accuracy"], r["candidate_id"]))
    best = ranked[0]
    others = [r["cv_accuracy"] for r in ranked[1:]]
    return spark.createDataFrame(
        [(best["candidate_id"], best["model_family"], best["cv_accuracy"],
          max(others) if others else None)],
        "candidate_id bigint, model_family string, cv_accuracy double, runner_up_accuracy double")
