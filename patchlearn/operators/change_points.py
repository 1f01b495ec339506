"""Lasting changes in short series, such as a share per month."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame

TIE = 1e-12


def best_cuts(values: list[float]) -> tuple[int, ...]:
    """Where to cut a series into runs of equal level.

    The cuts minimise the squared differences from each run's mean plus a
    penalty for every cut of 3 v ln(n), v being half the mean squared
    difference between neighbours: the noise that a steady series would have.
    Ties go to fewer cuts, then to earlier ones.
    """
    n = len(values)
    if n < 2:
        return ()
    noise = sum((b - a) ** 2 for a, b in zip(values, values[1:])) / (n - 1) / 2
    penalty = 3 * noise * math.log(n)
    # The cheapest way to cut each beginning of the series, and its cuts.
    best: list[tuple[float, tuple[int, ...]]] = [(0.0, ())]
    for end in range(1, n + 1):
        choice, mean, error = None, 0.0, 0.0
        for start in range(end - 1, -1, -1):
            # Welford's update: the run grows by one value at its front.
            delta = values[start] - mean
            mean += delta / (end - start)
            error += delta * (values[start] - mean)
            cost, cuts = best[start]
            if start:
                cost, cuts = cost + penalty, (*cuts, start)
            cost += error
            if choice is None or cost < choice[0] - TIE or (
                    cost <= choice[0] + TIE and (len(cuts), cuts) < (len(choice[1]), choice[1])):
                choice = cost, cuts
        best.append(choice)
    return best[n][1]


def change_points(shares: DataFrame) -> DataFrame:
    """The months in which a class's share of a site changed lastingly.

    ``shares`` has ``site``, ``month``, ``predicted_label`` and ``share``. All
    months with a row of the site count the same; a class without one that
    month had a share of 0. One row per cut: ``month``, the first after it, and
    the mean shares of the runs before and after. A site has one row per month
    and class, so it fits in a task whatever the number of its patches.
    """
    def cut(rows: pd.DataFrame) -> pd.DataFrame:
        table = rows.pivot(index="month", columns="predicted_label", values="share").fillna(0.0).sort_index()
        out = []
        for label, series in table.items():
            values = series.tolist()
            edges = [0, *best_cuts(values), len(values)]
            means = [sum(values[a:b]) / (b - a) for a, b in zip(edges, edges[1:])]
            out += [(rows["site"].iloc[0], label, table.index[at], *pair)
                    for at, pair in zip(edges[1:-1], zip(means, means[1:]))]
        return pd.DataFrame(out, columns=["site", "predicted_label", "month", "share_before", "share_after"])

    return shares.select("site", "month", "predicted_label", "share").groupBy("site").applyInPandas(
        cut, "site string, predicted_label string, month date, share_before double, share_after double")
