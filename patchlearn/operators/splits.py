"""Train/test splits and cross-validation folds.

The keyed forms hash a row id with a seed, so a row's side or fold never
depends on partitioning or order. The stratified split ranks rows within
their class by that hash and cuts each class at an exact 80% count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patchlearn.config import NUM_FOLDS, SEED, TRAIN_PERCENT
from patchlearn.functions.hashing import fold_of, keyed_hash, split_side


def with_key_hash(df: DataFrame, key: str = "line_id", seed: int = SEED) -> DataFrame:
    """Add ``b``, the seeded md5 hash of ``key``."""
    return df.withColumn("b", keyed_hash(key, seed))


def keyed_split(df: DataFrame, key: str = "line_id", seed: int = SEED,
                train_percent: int = TRAIN_PERCENT) -> DataFrame:
    """Add ``b`` and ``side``: 'train' when ``b % 100 < train_percent``."""
    return with_key_hash(df, key, seed).withColumn("side", split_side(F.col("b"), train_percent))


def kfold_assign(df: DataFrame, key: str = "line_id", seed: int = SEED,
                 folds: int = NUM_FOLDS) -> DataFrame:
    """Add ``fold`` = ``b % folds`` from the seeded hash of ``key``."""
    return df.withColumn("fold", fold_of(keyed_hash(key, seed), folds))


def random_split(df: DataFrame, weights=(0.8, 0.2), seed: int = SEED) -> DataFrame:
    """Unstratified random 80/20 split, as ``DataFrame.randomSplit`` does it.

    Returns one table with ``side``: the parts come from ``randomSplit`` with
    the given seed, so they depend on partitioning like it does.
    """
    train, test = df.randomSplit(list(weights), seed)
    return train.withColumn("side", F.lit("train")).unionByName(
        test.withColumn("side", F.lit("test"))
    )


def stratified_split(df: DataFrame, label: str = "string_label", key: str = "line_id",
                     seed: int = SEED, train_fraction: float = 0.8,
                     bucket_bits: int = 12) -> DataFrame:
    """Split each class separately at exactly ``round(train_fraction * n)`` rows.

    Within a class, rows are ordered by their seeded hash ``b``, then ``key``;
    the first ``round(train_fraction * n)`` (half rounding up) train. The rank
    is computed without sorting a whole class in one task: ``b`` is cut into
    ``2**bucket_bits`` buckets by its leading bits, rows are ranked inside
    their (class, bucket) window, and a small per-bucket table of cumulative
    counts turns that into the rank within the class. A class holding a third
    of all rows is still spread over thousands of window partitions.
    """
    hashed = with_key_hash(df, key, seed).withColumn(
        "_bucket", F.shiftright(F.col("b"), 32 - bucket_bits)
    )
    counts = hashed.groupBy(label, "_bucket").agg(F.count(F.lit(1)).alias("_cnt"))
    per_class = Window.partitionBy(label)
    running = per_class.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        label,
        "_bucket",
        F.coalesce(F.sum("_cnt").over(running), F.lit(0)).alias("_before"),
        F.floor(F.sum("_cnt").over(per_class) * train_fraction + 0.5).alias("_cut"),
    )
    in_bucket = Window.partitionBy(label, "_bucket").orderBy("b", key)
    ranked = hashed.withColumn("_rank", F.row_number().over(in_bucket))
    return (
        ranked.join(offsets, [label, "_bucket"])
        .withColumn(
            "side",
            F.when(F.col("_before") + F.col("_rank") <= F.col("_cut"), "train").otherwise("test"),
        )
        .drop("_bucket", "_rank", "_before", "_cut")
    )


def arrival_ranges(df: DataFrame, column: str, parts: int) -> list[DataFrame]:
    """Cut ``df`` into consecutive ranges of the timestamp ``column``, about equal in size.

    The cuts are approximate quantiles, computed once, so every row is in
    exactly one range; rows without a time are in the first.
    """
    probs = [i / parts for i in range(1, parts)]
    cuts = df.select(F.unix_micros(column).alias("t")).agg(
        F.percentile_approx("t", probs, 10_000).alias("c")).first()["c"] if parts > 1 else None
    if not cuts:
        return [df]
    # Timestamp literals, so that the bounds reach the Parquet scan.
    time, at = F.col(column), [F.timestamp_micros(F.lit(c)) for c in cuts]
    return [df.where(time.isNull() | (time <= at[0])),
            *[df.where((time > lo) & (time <= hi)) for lo, hi in zip(at, at[1:])],
            df.where(time > at[-1])]
