"""Assigning records to weighted shards by rendezvous hashing.

Every shard draws a number for a record's key, and the highest draw wins. A
shard's draws depend on the key and the shard alone, so adding a shard moves
only the records that the new shard wins, and removing one moves only its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patchlearn.session import table_path, write_table

# Records numbered together when positions inside shards are given out.
BLOCK_BITS = 17


def shard_draw(key: Column, shard: int, weight: float = 1.0) -> Column:
    """The draw of one shard: -weight / ln(u), u uniform in (0, 1) by the hash of key and shard.

    The highest of such draws belongs to each shard with a probability in
    proportion to its weight.
    """
    u = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    return -F.lit(float(weight)) / F.log(u)


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard (0 to len(weights) - 1) of a key. A null key is a key like any other.

    A shard of weight 0 gets no records.
    """
    draws = [F.struct(shard_draw(key, i, w).alias("draw"), F.lit(-i).alias("shard"))
             for i, w in enumerate(weights) if w > 0]
    if not draws:
        raise ValueError("at least one shard needs a weight above 0")
    best = F.greatest(*draws) if len(draws) > 1 else draws[0]
    return (-best["shard"]).cast("int")


def assign_shards(df: DataFrame, key: str, weights: Sequence[float]) -> DataFrame:
    """Add ``shard`` and ``slot``, the record's position in its shard (gapless from 0).

    Equal keys share a shard. Positions come from sums over blocks of at most
    2**17 records, so no task sees a whole shard. Columns of those names are
    replaced. The table is written once, as positions need a fixed order; pass
    only the columns that are needed.
    """
    placed = write_table(
        # The given columns travel in one, so that no name clashes.
        df.drop("shard", "slot").select(F.struct("*").alias("given"), rendezvous_shard(F.col(key), weights).alias("shard"),
                                        F.monotonically_increasing_id().alias("record")),
        table_path(df.sparkSession, "shards"),
    ).withColumn("block", F.shiftright("record", BLOCK_BITS))
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    bases = placed.groupBy("shard", "block").count().select(
        "shard", "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("base"))
    inside = Window.partitionBy("shard", "block").orderBy("record")
    return placed.withColumn("row", F.row_number().over(inside)).join(bases, ["shard", "block"]).select(
        "given.*", "shard", (F.col("base") + F.col("row") - 1).alias("slot"))
