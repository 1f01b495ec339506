"""Class counts and shares of scored rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patchlearn.functions.reporting import whole_percentage


def class_shares(scored: DataFrame, by: list[str] | None = None,
                 label_col: str = "predicted_label", extra_keys: list[str] | None = None) -> DataFrame:
    """Count rows per group and predicted class, with whole and exact shares.

    One grouped count (partial aggregation, so a huge scene or class costs no
    more than a small one), then a window over the few grouped rows gives
    each group's total: the data is scanned once, never counted separately.
    Adds ``count``, ``percentage`` (whole number, half up) and ``share``.
    """
    keys = list(by or [])
    grouped = scored.groupBy(*keys, *(extra_keys or []), label_col).agg(
        F.count(F.lit(1)).alias("count")
    )
    total = F.sum("count").over(Window.partitionBy(*keys))
    return grouped.withColumn("_total", total).select(
        *keys,
        *(extra_keys or []),
        label_col,
        "count",
        whole_percentage(F.col("count"), F.col("_total")).alias("percentage"),
        (F.col("count") / F.col("_total")).alias("share"),
    )
