"""Jobs over the per-class training files: scanning, validation, the labelled
feature table, its profiles, and the splits and folds models are fitted on."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patchlearn.config import FEATURES, NUM_FOLDS
from patchlearn.operators import features as feat
from patchlearn.operators import splits
from patchlearn.session import table_path, write_table
from patchlearn.sources import class_files as cf

# Fewer training lines than this are not worth a partition of their own.
LINES_PER_PARTITION = 50_000


@dataclass
class LabelledData:
    """The labelled feature rows and their label dictionary.

    ``rows`` has ``line_id``, ``string_label``, the eight FLOAT features and
    ``label`` (DOUBLE, with nominal metadata for MLlib).
    """

    rows: DataFrame
    labels: list[str]

    def persist(self) -> "LabelledData":
        self.rows = self.rows.persist(StorageLevel.MEMORY_AND_DISK)
        return self

    def unpersist(self) -> None:
        self.rows.unpersist()


def parsed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return cf.parse_class_lines(cf.read_class_lines(spark, data_dir))


def spread_lines(lines: DataFrame) -> DataFrame:
    """Deal a large line table evenly to all cores, whatever the layout of its files.

    A Parquet row group is read by one task, so a million lines may arrive in a
    single partition. Sorted partitions keep forests, which draw rows by
    partition, the same in every run.
    """
    cores = lines.sparkSession.sparkContext.defaultParallelism
    parts = min(cores, lines.count() // LINES_PER_PARTITION)
    return lines.repartition(parts, "line_id").sortWithinPartitions("line_id") if parts > 1 else lines


def load_labelled(spark: SparkSession, data_dir: str) -> LabelledData:
    """Valid training lines as labelled rows.

    The validated rows are written once to the shared output folder and read
    back: every model fit, fold and score then starts from that small table
    instead of re-parsing text lines, and the lineage is cut, so a lost
    executor never forces the parse to run again. Large tables are dealt out
    evenly first, as the parse and every pass of a fit run on these partitions.
    """
    valid = cf.valid_rows(cf.parse_class_lines(spread_lines(cf.read_class_lines(spark, data_dir))))
    stored = write_table(valid, table_path(spark, "labelled_rows"))
    labels = feat.label_dictionary(stored)
    rows = feat.index_labels(stored, labels)
    return LabelledData(rows.select("line_id", "string_label", *FEATURES, "label"), labels)


def valid_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid training lines for jobs that read them once: nothing is written, labels aren't indexed."""
    return cf.valid_rows(parsed_lines(spark, data_dir))


def stored_lines(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """``valid_lines`` for jobs that read them twice: these columns are written, so lines are parsed once."""
    return write_table(valid_lines(spark, data_dir).select(*columns), table_path(spark, "valid_lines"))


def class_file_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positional, schema-less view of every training line: _c0.._c7 as written."""
    return cf.scan_class_lines(cf.read_class_lines(spark, data_dir))


def class_file_width_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per class file and field count, to catch files of unequal width
    before they are stacked."""
    lines = cf.read_class_lines(spark, data_dir)
    counted = lines.select(
        "class_file", "line_no", F.size(F.split(F.regexp_replace("line", "\r+$", ""), ",", -1))
        .cast("int").alias("field_count")
    )
    return counted.groupBy("class_file", "field_count").agg(
        F.count(F.lit(1)).alias("lines"),
        F.min("line_no").alias("first_line_no"),
        F.max("line_no").alias("last_line_no"),
    )


def class_line_quarantine(spark: SparkSession, data_dir: str, write: bool = True) -> DataFrame:
    """Every training line that cannot become a feature row, with the first
    reason it fails; written as the quarantine table."""
    bad = cf.quarantined_rows(parsed_lines(spark, data_dir))
    if write:
        return write_table(bad, table_path(spark, "class_line_quarantine"))
    return bad


def labelled_training_load(spark: SparkSession, data_dir: str, write: bool = True) -> DataFrame:
    """Validate every training line and write the labelled feature table.

    The lines are parsed once; valid rows go to the labelled table and invalid
    ones, with their reason, to the quarantine table. The label index is the
    rank of the class name among the valid classes.
    """
    parsed = parsed_lines(spark, data_dir)
    if write:
        parsed = write_table(parsed, table_path(spark, "class_lines_parsed"))
        write_table(cf.quarantined_rows(parsed), table_path(spark, "class_line_quarantine"))
    labelled = feat.rank_labels(cf.valid_rows(parsed)).select(
        "line_id", "string_label", *FEATURES, "label"
    )
    if write:
        return write_table(labelled, table_path(spark, "labelled_training"))
    return labelled


def class_file_batch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines received and rejected per delivered batch folder and class."""
    parsed = parsed_lines(spark, data_dir)
    return parsed.groupBy(
        cf.batch_of_file(F.col("class_file")).alias("batch"), "string_label"
    ).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("reason").isNull()).alias("valid_lines"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected_lines"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid rows, share and contributing files per class."""
    parsed = parsed_lines(spark, data_dir).where(F.col("reason").isNull())
    per_class = parsed.groupBy("string_label").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("class_file").alias("files"),
    )
    total = F.sum("rows").over(Window.partitionBy())
    return per_class.select(
        feat.label_rank().alias("label"),
        "string_label",
        "rows",
        (F.col("rows") / total).alias("share"),
        "files",
    )


def assembled_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each labelled row's eight features, in order, as one dense DOUBLE array."""
    valid = valid_lines(spark, data_dir)
    return feat.rank_labels(valid).select("line_id", feat.feature_array().alias("features"), "string_label", "label")


def _long_features(rows: DataFrame, keys: list[str]) -> DataFrame:
    """One row per input row and feature: ``feature`` and DOUBLE ``value``."""
    stacked = F.explode(
        F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value"))
                  for f in FEATURES])
    )
    return rows.select(*keys, stacked.alias("_fv")).select(*keys, "_fv.feature", "_fv.value")


def feature_class_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, min, max, mean and sample standard deviation of each feature per class.

    One grouped aggregate per class computes all statistics of all features
    at once; the result (K rows) is then unpivoted to one row per feature.
    """
    stats = valid_lines(spark, data_dir).groupBy("string_label").agg(
        F.count(F.lit(1)).alias("rows"),
        *[agg(F.col(f).cast("double")).alias(f"{name}_{f}")
          for f in FEATURES
          for name, agg in (("min", F.min), ("max", F.max), ("mean", F.avg),
                            ("sd", F.stddev_samp))],
    )
    long = F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f"min_{f}").alias("min_value"),
                 F.col(f"max_{f}").alias("max_value"), F.col(f"mean_{f}").alias("mean_value"),
                 F.col(f"sd_{f}").alias("stddev_value"))
        for f in FEATURES]))
    return stats.select("string_label", "rows", long.alias("_s")).select(
        "string_label", "_s.feature", "rows", "_s.min_value", "_s.max_value", "_s.mean_value",
        "_s.stddev_value")


def feature_histograms(spark: SparkSession, data_dir: str, bins: int = 32) -> DataFrame:
    """Rows per class in ``bins`` equal-width bins of each feature.

    The feature ranges come from one global aggregate (a single row); the
    binning and counting is then one partial-aggregated group-by.
    """
    rows = stored_lines(spark, data_dir, "string_label", *FEATURES)
    long = _long_features(rows, ["string_label"])
    ranges = long.groupBy("feature").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    width = F.col("hi") - F.col("lo")
    raw_bin = F.floor((F.col("value") - F.col("lo")) / width * bins).cast("int")
    binned = long.join(F.broadcast(ranges), "feature").select(
        "feature",
        "string_label",
        F.when(width == 0, F.lit(0)).otherwise(F.least(raw_bin, F.lit(bins - 1))).alias("bin"),
        "lo",
        "hi",
    )
    return binned.groupBy("feature", "bin", "string_label").agg(
        F.count(F.lit(1)).alias("rows"), F.first("lo").alias("lo"), F.first("hi").alias("hi")
    ).select(
        "feature",
        "bin",
        (F.col("lo") + F.col("bin") * (F.col("hi") - F.col("lo")) / bins).alias("bin_low"),
        "string_label",
        "rows",
    )


def training_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature vectors that occur more than once, and the classes they carry."""
    rows = valid_lines(spark, data_dir)
    return (
        rows.groupBy(*FEATURES)
        .agg(
            F.count(F.lit(1)).alias("occurrences"),
            F.array_sort(F.collect_set("string_label")).alias("labels"),
        )
        .where(F.col("occurrences") > 1)
        .select(*FEATURES, "occurrences", F.size("labels").cast("bigint").alias("classes"), "labels")
    )


def keyed_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """80/20 split by the seeded hash of ``line_id``."""
    rows = valid_lines(spark, data_dir)
    return splits.keyed_split(rows).select("line_id", "string_label", "b", "side")


def kfold_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten folds by the seeded hash of ``line_id``."""
    rows = valid_lines(spark, data_dir)
    return splits.kfold_assign(rows).select("line_id", "string_label", "fold")


def random_split_80_20(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unstratified random 80/20 split with seed 42 (partitioning-dependent)."""
    rows = stored_lines(spark, data_dir, "line_id", "string_label")
    return splits.random_split(rows).select("line_id", "string_label", "side")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact 80/20 split within every class."""
    rows = stored_lines(spark, data_dir, "line_id", "string_label")
    return splits.stratified_split(rows).select("line_id", "string_label", "side")


def coverage_counts(rows: DataFrame, folds: int = NUM_FOLDS) -> DataFrame:
    """Rows per part and class, for the train/test parts and every fold's
    fit and score parts.

    Rows are first counted per (side, fold, class), a partial-aggregated
    count of at most 2 x folds x K groups; the parts are formed from those
    counts, so no row is repeated once per part.
    """
    tagged = splits.kfold_assign(splits.keyed_split(rows))
    base = tagged.groupBy("side", "fold", "string_label").agg(F.count(F.lit(1)).alias("_n"))
    parts = F.array(
        F.col("side"),
        *[F.when(F.col("fold") == k, F.lit(f"fold_{k}_score")).otherwise(F.lit(f"fold_{k}_fit"))
          for k in range(folds)],
    )
    return base.select("string_label", "_n", F.explode(parts).alias("part")).groupBy(
        "part", "string_label").agg(F.sum("_n").alias("rows"))


def class_coverage_check(spark: SparkSession, data_dir: str, folds: int = NUM_FOLDS) -> DataFrame:
    """Rows of every class in every training and scoring part; ``missing`` when none.

    Each class brings its counts by part (22 at most), and gets a row for every part.
    """
    counts = coverage_counts(valid_lines(spark, data_dir), folds)
    part_names = ["train", "test"] + [f"fold_{k}_{s}" for k in range(folds) for s in ("fit", "score")]
    per_class = counts.groupBy("string_label").agg(
        F.map_from_entries(F.collect_list(F.struct("part", "rows"))).alias("_rows"))
    rows = F.coalesce(F.col("_rows")[F.col("part")], F.lit(0)).cast("bigint")
    return per_class.select("string_label", "_rows", F.explode(F.array(*map(F.lit, part_names))).alias("part")).select(
        "part", "string_label", rows.alias("rows"), (rows == 0).alias("missing"))


def require_coverage(coverage: DataFrame) -> None:
    """Stop before fitting when a fitting part (train or a fold's fit part) lacks a class."""
    fitting = coverage.where(F.col("missing") & ((F.col("part") == "train") | F.col("part").endswith("_fit")))
    gaps = fitting.limit(20).collect()
    if gaps:
        listed = ", ".join(f"{r['part']}:{r['string_label']}" for r in gaps)
        raise ValueError(f"fitting parts lack classes: {listed}")


def union_all(dfs: list[DataFrame]) -> DataFrame:
    """Stack tables by column name, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b), dfs)


# Reference SQL (DuckDB dialect) for the exactly defined training-file jobs.
# Each statement reads the raw tables by name and restates the rules
# independently of the Spark code above; the tests compare the two.

PARSED_LINES_SQL = r"""
raw AS (
  SELECT line_id, class_file, line_no, line, loaded_at,
         regexp_replace(regexp_replace(class_file, '^.*/', ''), '\.csv$', '') AS string_label,
         string_split(regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '\r+$', ''), ',') AS f
  FROM class_file_lines),
stripped AS (
  SELECT *, list_transform(f, lambda x: trim(x, ' ' || chr(9))) AS t FROM raw),
converted AS (
  SELECT *, list_transform(t, lambda x: TRY_CAST(x AS FLOAT)) AS n FROM stripped),
parsed AS (
  SELECT *, CASE
    WHEN len(t) = 8 AND list_transform(t, lambda x: lower(x)) =
         ['contrast', 'dissimilarity', 'homogeneity', 'asm', 'energy', 'entropy',
          'glcm_mean', 'glcm_variance'] THEN 'header'
    WHEN len(t) <> 8 THEN 'field_count'
    WHEN NOT list_bool_and(list_transform(t, lambda x: coalesce(regexp_full_match(x,
         '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'), false))) THEN 'not_a_number'
    WHEN list_bool_or(list_transform(n, lambda x: isinf(x) OR isnan(x))) THEN 'not_finite'
    WHEN list_bool_or(list_transform(n, lambda x: x < 0)) THEN 'negative'
  END AS reason
  FROM converted),
labelled AS (
  SELECT line_id, string_label,
         n[1] AS contrast, n[2] AS dissimilarity, n[3] AS homogeneity, n[4] AS asm,
         n[5] AS energy, n[6] AS entropy, n[7] AS glcm_mean, n[8] AS glcm_variance,
         CAST(dense_rank() OVER (ORDER BY string_label) - 1 AS DOUBLE) AS label
  FROM parsed WHERE reason IS NULL),
hashed AS (
  SELECT *, CAST(('0x' || substr(md5('42:' || CAST(line_id AS VARCHAR)), 1, 8)) AS BIGINT) AS b
  FROM labelled)
"""

LABELLED_TRAINING_LOAD_SQL = f"WITH {PARSED_LINES_SQL} SELECT * FROM labelled"

CLASS_LINE_QUARANTINE_SQL = f"""WITH {PARSED_LINES_SQL}
SELECT line_id, class_file, line_no, reason, line FROM parsed WHERE reason IS NOT NULL"""

CLASS_FILE_SCAN_SQL = r"""
WITH s AS (
  SELECT line_id, regexp_replace(regexp_replace(class_file, '^.*/', ''), '\.csv$', '') AS string_label,
         string_split(regexp_replace(line, '\r+$', ''), ',') AS f
  FROM class_file_lines)
SELECT line_id, string_label, CAST(len(f) AS INTEGER) AS field_count,
       f[1] AS _c0, f[2] AS _c1, f[3] AS _c2, f[4] AS _c3, f[5] AS _c4, f[6] AS _c5, f[7] AS _c6,
       f[8] AS _c7
FROM s"""

CLASS_FILE_WIDTH_PROFILE_SQL = r"""
SELECT class_file, CAST(len(string_split(regexp_replace(line, '\r+$', ''), ',')) AS INTEGER) AS field_count,
       count(*) AS lines, min(line_no) AS first_line_no, max(line_no) AS last_line_no
FROM class_file_lines GROUP BY 1, 2"""

CLASS_FILE_BATCH_REPORT_SQL = f"""WITH {PARSED_LINES_SQL}
SELECT regexp_replace(class_file, '/[^/]*$', '') AS batch, string_label, count(*) AS lines,
       count(*) FILTER (WHERE reason IS NULL) AS valid_lines,
       count(*) FILTER (WHERE reason IS NOT NULL) AS rejected_lines,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM parsed GROUP BY 1, 2"""

CLASS_BALANCE_SQL = f"""WITH {PARSED_LINES_SQL}
SELECT CAST(dense_rank() OVER (ORDER BY string_label) - 1 AS DOUBLE) AS label, string_label,
       count(*) AS rows, count(*) / sum(count(*)) OVER () AS share,
       count(DISTINCT class_file) AS files
FROM parsed WHERE reason IS NULL GROUP BY string_label"""

KEYED_SPLIT_SQL = f"""WITH {PARSED_LINES_SQL}
SELECT line_id, string_label, b, CASE WHEN b % 100 < 80 THEN 'train' ELSE 'test' END AS side
FROM hashed"""

KFOLD_ASSIGNMENT_SQL = f"""WITH {PARSED_LINES_SQL}
SELECT line_id, string_label, CAST(b % 10 AS INTEGER) AS fold FROM hashed"""

STRATIFIED_SPLIT_SQL = f"""WITH {PARSED_LINES_SQL},
ranked AS (
  SELECT line_id, string_label,
         row_number() OVER (PARTITION BY string_label ORDER BY b, line_id) AS r,
         count(*) OVER (PARTITION BY string_label) AS n
  FROM hashed)
SELECT line_id, string_label,
       CASE WHEN r <= floor(0.8 * n + 0.5) THEN 'train' ELSE 'test' END AS side
FROM ranked"""

FEATURE_CLASS_SUMMARY_SQL = f"""WITH {PARSED_LINES_SQL},
long AS (
  UNPIVOT labelled ON contrast, dissimilarity, homogeneity, asm, energy, entropy, glcm_mean,
  glcm_variance INTO NAME feature VALUE v)
SELECT string_label, feature, count(*) AS rows, min(CAST(v AS DOUBLE)) AS min_value,
       max(CAST(v AS DOUBLE)) AS max_value, avg(CAST(v AS DOUBLE)) AS mean_value,
       stddev_samp(CAST(v AS DOUBLE)) AS stddev_value
FROM long GROUP BY 1, 2"""

FEATURE_HISTOGRAMS_SQL = f"""WITH {PARSED_LINES_SQL},
long AS (
  SELECT string_label, feature, CAST(v AS DOUBLE) AS v FROM (
    UNPIVOT labelled ON contrast, dissimilarity, homogeneity, asm, energy, entropy, glcm_mean,
    glcm_variance INTO NAME feature VALUE v)),
r AS (SELECT feature, min(v) AS lo, max(v) AS hi FROM long GROUP BY 1),
binned AS (
  SELECT l.feature, l.string_label, r.lo, r.hi,
         CAST(CASE WHEN r.hi = r.lo THEN 0
                   ELSE least(floor((l.v - r.lo) / (r.hi - r.lo) * 32), 31) END AS INTEGER) AS bin
  FROM long l JOIN r USING (feature))
SELECT feature, bin, any_value(lo) + bin * (any_value(hi) - any_value(lo)) / 32 AS bin_low,
       string_label, count(*) AS rows
FROM binned GROUP BY feature, bin, string_label"""

TRAINING_DUPLICATE_ROWS_SQL = f"""WITH {PARSED_LINES_SQL}
SELECT contrast, dissimilarity, homogeneity, asm, energy, entropy, glcm_mean, glcm_variance,
       count(*) AS occurrences, count(DISTINCT string_label) AS classes,
       list_sort(list_distinct(list(string_label))) AS labels
FROM labelled
GROUP BY contrast, dissimilarity, homogeneity, asm, energy, entropy, glcm_mean, glcm_variance
HAVING count(*) > 1"""
