"""Seeded, partitioning-independent row hashes for splits and folds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from patchlearn.config import NUM_FOLDS, SEED, TRAIN_PERCENT


def keyed_hash(key: Column | str, seed: int = SEED) -> Column:
    """Integer value of the first 8 hex digits of md5('<seed>:<key>').

    The value lies in 0..4294967295 and depends on the key alone, so any
    split or fold derived from it survives repartitioning and reordering.
    """
    key_col = F.col(key) if isinstance(key, str) else key
    text = F.concat(F.lit(f"{seed}:"), key_col.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def split_side(b: Column, train_percent: int = TRAIN_PERCENT) -> Column:
    """'train' when ``b % 100 < train_percent``, else 'test'."""
    return F.when(b % 100 < train_percent, F.lit("train")).otherwise(F.lit("test"))


def fold_of(b: Column, folds: int = NUM_FOLDS) -> Column:
    """Cross-validation fold ``b % folds`` as an INT."""
    return (b % folds).cast("int")
