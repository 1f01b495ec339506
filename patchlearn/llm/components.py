"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patchlearn.session import table_path, write_table


def _to_least(pairs: DataFrame) -> DataFrame:
    """Replace each node's links by links from its neighbours to the least node among them all."""
    least = pairs.groupBy("a").agg(F.min(F.least("a", "b")).alias("least"))
    return pairs.join(least, "a")


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node connected to it, for every node of ``links`` (``a``, ``b``).

    Alternates two steps until nothing changes: every node links its greater
    neighbours to its least one, then its lesser ones. Each step keeps the
    components and shortens the paths in them, so the number of rounds grows
    with the logarithm of the longest path. Nodes may have any orderable type;
    links of a node to itself are ignored, and null nodes too.
    """
    spark = links.sparkSession
    links, state = links.select("a", "b").where("a <> b"), None
    while True:
        both = links.union(links.select("b", "a"))
        greater = _to_least(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        down = greater.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
        lesser = _to_least(down)
        links = write_table(
            lesser.select("a", F.col("least").alias("b"))
            .union(lesser.where("b <> least").select("b", "least")).distinct(),
            table_path(spark, "component-links"))
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            break
        state = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        links.select("b", "b").distinct())
