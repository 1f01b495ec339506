"""Per-class training files read straight from CSV, and scene tables from Parquet.

A class file is a headerless CSV of the eight texture features; its class is
the file's base name. The files are read by Spark's CSV reader with a
declared schema of eight string columns (no inference), tagged with the
class taken from each row's source file, and validated with the same rules
as the line table: fields are stripped and must be plain decimal numbers
whose 32-bit value is finite and not negative.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patchlearn.config import FEATURES
from patchlearn.sources.class_files import PLAIN_NUMBER, POSITIONAL, class_of_file

# Eight positional fields, plus one more that is non-null only when a row has
# more than eight fields (the reader cuts the rest), so such rows are caught.
CSV_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in [*POSITIONAL, "_c8"]])


def read_class_csv(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Headerless CSV files as positional strings ``_c0``..``_c7`` plus
    ``string_label`` (the file's base name without '.csv') and ``too_long``
    (the row had more than eight fields).

    Short rows are padded with null and long rows cut, as Spark's positional
    CSV reader does; values are not converted.
    """
    reader = spark.read.schema(CSV_SCHEMA).option("header", False).option("mode", "PERMISSIVE")
    df = reader.csv(paths)
    return df.select(*POSITIONAL, class_of_file(F.col("_metadata.file_path")).alias("string_label"),
                     F.col("_c8").isNotNull().alias("too_long"))


def cast_features(scanned: DataFrame) -> DataFrame:
    """Validate and convert the positional fields of :func:`read_class_csv`.

    Adds the eight FLOAT features (named in feature order) and ``valid``:
    every field present, stripped of spaces and tabs, a plain decimal
    number, and finite and not negative as a 32-bit float. A byte-order mark
    counts as padding at the start of the line only.
    """
    first, *others = POSITIONAL
    fields = [F.regexp_replace(first, "^\\ufeff", ""), *map(F.col, others)]
    stripped = [F.trim(field, F.lit(" \t")) for field in fields]
    values = [s.try_cast("float") for s in stripped]
    ok = ~F.col("too_long") & reduce(lambda a, b: a & b, [
        F.coalesce(s.rlike(PLAIN_NUMBER) & ~F.isnan(v) & (F.abs(v) != float("inf")) & (v >= 0),
                   F.lit(False))
        for s, v in zip(stripped, values)
    ])
    return scanned.select(
        "string_label", *[v.alias(name) for v, name in zip(values, FEATURES)], ok.alias("valid"))


def load_class_csvs(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Valid labelled feature rows of per-class CSV files: string_label and
    the eight FLOAT features (label indices are assigned by the caller)."""
    return cast_features(read_class_csv(spark, paths)).where("valid").drop("valid")


def read_scene(spark: SparkSession, path: str) -> DataFrame:
    """A scene table with its stored Parquet schema."""
    return spark.read.parquet(path)
