"""Validity tests on feature columns."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from patchlearn.config import FEATURES


def finite_non_negative(c: Column) -> Column:
    """True when ``c`` is non-null, not NaN, finite and not below zero.

    NaN compares above +infinity in Spark, so both fail ``c < inf``; nulls
    are turned into false rather than left unknown.
    """
    ok = c.isNotNull() & ~F.isnan(c) & (c < F.lit(float("inf"))) & (c >= 0)
    return F.coalesce(ok, F.lit(False))


def all_features_valid(features: list[str] = FEATURES) -> Column:
    """True when every feature column passes :func:`finite_non_negative`."""
    return reduce(lambda a, b: a & b, [finite_non_negative(F.col(c)) for c in features])


def invalid_reason(features: list[str] = FEATURES) -> Column:
    """First reason a feature row cannot be scored, or null when it can.

    Checked in order: a null feature, a NaN, an infinity, then a negative
    value (which covers the no-data marker -9999).
    """
    cols = [F.col(c) for c in features]
    any_null = reduce(lambda a, b: a | b, [c.isNull() for c in cols])
    any_nan = reduce(lambda a, b: a | b, [F.isnan(c) for c in cols])
    any_inf = reduce(lambda a, b: a | b, [F.abs(c) == float("inf") for c in cols])
    any_neg = reduce(lambda a, b: a | b, [c < 0 for c in cols])
    return (
        F.when(any_null, "null_features")
        .when(any_nan, "nan_features")
        .when(any_inf, "infinite_features")
        .when(any_neg, "no_data")
    )
