"""Per-class training files, delivered as one row per raw text line.

Each class file is a headerless CSV of the eight texture features; its class
is the file's base name. The functions here read those lines without any
schema inference, split them positionally, validate every field, and produce
the labelled feature table plus a quarantine of the lines that cannot be used.
Everything is a column expression over the line table, so the work is one
narrow, codegen'd scan whatever the number of files.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patchlearn.config import FEATURES
from patchlearn.session import table_in

# Declared schema of the raw line table: no inference anywhere.
LINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("class_file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

# A plain decimal number: optional sign, digits with an optional point (or a
# leading point), and an optional exponent. Words such as NaN or inf fail.
PLAIN_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

POSITIONAL = [f"_c{i}" for i in range(len(FEATURES))]

# Quarantine reasons, in the order they are checked.
REASONS = ["header", "field_count", "not_a_number", "not_finite", "negative"]


def read_class_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw training lines, read with their declared schema."""
    return spark.read.schema(LINE_SCHEMA).parquet(table_in(data_dir, "class_file_lines"))


def class_of_file(class_file: Column) -> Column:
    """Base name of the file without its '.csv' suffix."""
    base = F.element_at(F.split(class_file, "/", -1), -1)
    return F.regexp_replace(base, r"\.csv$", "")


def batch_of_file(class_file: Column) -> Column:
    """The folder of a class file: its path without the final '/' part."""
    return F.regexp_replace(class_file, r"/[^/]*$", "")


def _raw_fields(line: Column) -> Column:
    """Fields of a line, after trailing carriage returns are dropped."""
    return F.split(F.regexp_replace(line, "\r+$", ""), ",", -1)


def scan_class_lines(lines: DataFrame) -> DataFrame:
    """Headerless, schema-less CSV view of the lines: eight string fields.

    Fields are kept exactly as written (spaces and a leading byte-order mark
    included); short lines are padded with null and long lines cut, as a
    positional CSV reader does. ``field_count`` is the count before padding.
    """
    split = lines.select(
        "line_id",
        class_of_file(F.col("class_file")).alias("string_label"),
        _raw_fields(F.col("line")).alias("_fields"),
    )
    return split.select(
        "line_id",
        "string_label",
        F.size("_fields").cast("int").alias("field_count"),
        *[F.get("_fields", i).alias(c) for i, c in enumerate(POSITIONAL)],
    )


def _computed_once(value: Column) -> Column:
    """``value`` as a generated column, which the optimizer never copies into later expressions."""
    return F.explode(F.array(value))


def parse_class_lines(lines: DataFrame) -> DataFrame:
    """Validate every line and convert its fields.

    Returns the input's ``line_id``, ``class_file``, ``line_no``, ``line`` and
    ``loaded_at`` plus ``string_label``, the eight FLOAT features (null unless
    the line is valid) and ``reason``, the first check the line fails, or
    null for a valid line.

    The line is split, stripped, converted and checked once each. Every step
    is a generated column (:func:`_computed_once`), because a filter on
    ``reason`` would otherwise repeat the steps below it for each mention.
    """
    keep = ["line_id", "class_file", "line_no", "line", "loaded_at"]
    cleaned = F.regexp_replace(F.regexp_replace(F.col("line"), "^\ufeff", ""), "\r+$", "")
    stage = lines.select(
        *keep,
        class_of_file(F.col("class_file")).alias("string_label"),
        _computed_once(F.transform(F.split(cleaned, ",", -1), lambda f: F.trim(f, F.lit(" \t")))).alias("_fields"),
    ).select(
        *keep, "string_label", "_fields",
        _computed_once(F.transform("_fields", lambda f: f.try_cast("float"))).alias("_values"),
    )
    fields, values = F.col("_fields"), F.col("_values")
    header = F.array(*[F.lit(name) for name in FEATURES])
    reason = (
        F.when((F.size(fields) == len(FEATURES))
               & (F.transform(fields, lambda f: F.lower(f)) == header), "header")
        .when(F.size(fields) != len(FEATURES), "field_count")
        .when(F.exists(fields, lambda f: ~F.coalesce(f.rlike(PLAIN_NUMBER), F.lit(False))),
              "not_a_number")
        .when(F.exists(values, lambda v: F.isnan(v) | (F.abs(v) == float("inf"))), "not_finite")
        .when(F.exists(values, lambda v: v < 0), "negative")
    )
    checked = stage.select(*keep, "string_label", "_values", _computed_once(reason).alias("reason"))
    # Features of rejected lines are never exposed.
    return checked.select(
        *keep, "string_label", "reason",
        *[F.when(F.col("reason").isNull(), F.get("_values", i)).alias(name)
          for i, name in enumerate(FEATURES)],
    )


def valid_rows(parsed: DataFrame) -> DataFrame:
    """Rows of :func:`parse_class_lines` that became feature rows."""
    return parsed.where(F.col("reason").isNull()).select(
        "line_id", "string_label", *FEATURES
    )


def quarantined_rows(parsed: DataFrame) -> DataFrame:
    """Rows of :func:`parse_class_lines` that failed, with their reason."""
    return parsed.where(F.col("reason").isNotNull()).select(
        "line_id", "class_file", "line_no", "reason", "line"
    )
