"""Rounding and formatting used in reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def whole_percentage(count: Column, total: Column) -> Column:
    """``count * 100 / total`` rounded half up to a whole number, as a DOUBLE."""
    return F.round(count.cast("double") * 100 / total.cast("double"), 0)


def report_line(display_name: Column, accuracy: Column, seconds: Column) -> Column:
    """'<name>: Accuracy = <acc*100, 2 dp>% | Time = <seconds, 2 dp>s'.

    Decimals are rounded half up before formatting, so the text matches the
    numbers in the row exactly.
    """
    acc = F.format_number(F.round(accuracy * 100, 2), 2)
    secs = F.format_number(F.round(seconds, 2), 2)
    return F.concat(
        display_name,
        F.lit(": Accuracy = "),
        F.regexp_replace(acc, ",", ""),
        F.lit("% | Time = "),
        F.regexp_replace(secs, ",", ""),
        F.lit("s"),
    )
