"""How document filters overlap, whatever order they run in.

With n filters there are n! orders, but what a filter removes depends only on
the set of filters before it. So the audit works on the lattice of such sets:
2^n states, and an edge for each filter that may come next. Counting forward
how many orders reach a state, and backward how many ways lead on from it,
gives the number of orders that use an edge. Weighted by it, the removals of a
filter's edges sum to its Shapley value; and each order's steps are read from
the edges on its path.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD_GAP = r"[ \t-\r]+"
RULES = "ABCDE"


def lattice(filters: int) -> list[tuple[int, int, int]]:
    """The edges (filters before, next filter, orders through it); sets are bit masks."""
    states = range(1 << filters)
    bits = [1 << i for i in range(filters)]
    reach, leave = [0] * len(states), [0] * len(states)
    reach[0] = leave[-1] = 1
    for state in states:
        for bit in bits:
            if state & bit:
                reach[state] += reach[state ^ bit]
    for state in reversed(states):
        for bit in bits:
            if not state & bit:
                leave[state] += leave[state | bit]
    return [(state, bit, reach[state] * leave[state | bit]) for state in states for bit in bits if not state & bit]


def audit_filters(failed: DataFrame, names: Sequence[str], groups: list[str], losses: Sequence[str] = ()) -> DataFrame:
    """What each filter does at each step of every order, per group of rows.

    ``failed`` has the ``groups`` columns, ``failed`` (bit i is set for rows
    that fail the filter ``names[i]``), ``rows`` (how many such rows there
    are) and for each name in ``losses`` how many of them are of that kind.
    Rows with the same values add up, so it may hold single rows or counts.

    Returns the groups, ``filter_order`` (the names in their order), ``step``
    (from 1) and, for the filter of that step, ``kept`` (rows left after it),
    ``removed``, ``redundant`` (failing it, but removed earlier),
    ``unique_fails`` (failing it alone), ``removed_NAME`` for each loss, and
    ``shapley``, its removals summed over all orders. Every group has all
    steps, zeros included; an empty table gives no rows. The result has n * n!
    rows per group, so this is meant for up to about eight filters.
    """
    spark = failed.sparkSession
    edges = F.array(*[
        F.struct(F.lit(before).alias("before"), F.lit(bit).alias("bit"), F.lit(orders).cast("long").alias("orders"))
        for before, bit, orders in lattice(len(names))])
    sums = [F.sum(c).alias(c) for c in ("rows", *losses)]
    # At most 2^n rows a group are left before each meets every edge.
    states = failed.groupBy(*groups, "failed").agg(*sums).select("*", F.inline(edges))
    fails, earlier = F.col("failed").bitwiseAND(F.col("bit")) != 0, F.col("failed").bitwiseAND(F.col("before")) != 0

    def total(condition: Column, value: str = "rows") -> Column:
        return F.sum(F.when(condition, F.col(value)).otherwise(0))

    steps = states.groupBy(*groups, "before", "bit", "orders").agg(
        total(~fails & ~earlier).alias("kept"),
        total(fails & ~earlier).alias("removed"),
        total(fails & earlier).alias("redundant"),
        total(F.col("failed") == F.col("bit")).alias("unique_fails"),
        *[total(fails & ~earlier, c).alias(f"removed_{c}") for c in losses],
    ).withColumn("shapley", F.sum(F.col("removed") * F.col("orders")).over(Window.partitionBy(*groups, "bit")))
    paths = [("".join(names[i] for i in order), step + 1, sum(1 << i for i in order[:step]), 1 << order[step])
             for order in permutations(range(len(names))) for step in range(len(names))]
    orders = spark.createDataFrame(paths, "filter_order string, step int, before int, bit int")
    return steps.join(orders, ["before", "bit"]).select(
        *groups, "filter_order", "step", "kept", "removed", "redundant", "unique_fails",
        *[f"removed_{c}" for c in losses], "shapley")


def measure_rules(docs: DataFrame) -> DataFrame:
    """Replace ``text`` by ``digest``, its SHA-256, and ``failed``, the rules that the text itself fails.

    The rules, as bits from the lowest: A, under 100 words; B, under 80
    distinct words in 100; C, more than 10 capitals A-Z in 100 characters; D,
    any of ``#$%&*|``. Words are what space, tab and line breaks separate.
    Null texts count as empty. Columns called ``digest`` or ``failed`` are
    replaced, all others kept. Nothing is shuffled, so joins can follow that
    don't carry the texts.
    """
    text = F.coalesce("text", F.lit(""))
    kept = [c for c in docs.columns if c.lower() not in ("text", "digest", "failed")]
    measured = docs.select(*kept, F.unhex(F.sha2(text, 256)).alias("digest"), F.struct(
        F.array_remove(F.split(text, WORD_GAP), "").alias("words"), F.char_length(text).cast("long").alias("chars"),
        (F.octet_length(text) - F.octet_length(F.regexp_replace(text, "[A-Z]+", ""))).cast("long").alias("capitals"),
        text.rlike("[#$%&*|]").alias("symbols")).alias("failed"))
    words, distinct = (F.size(w).cast("long") for w in ("failed.words", F.array_distinct("failed.words")))
    rules = [words < 100, 100 * distinct < 80 * words, 100 * F.col("failed.capitals") > 10 * F.col("failed.chars"),
             F.col("failed.symbols")]
    return measured.withColumn("failed", sum((F.when(rule, 1 << i).otherwise(0) for i, rule in enumerate(rules)), F.lit(0)))


def count_failures(measured: DataFrame, groups: list[str], losses: Sequence[str] = ()) -> DataFrame:
    """Count the documents of ``measure_rules`` as ``audit_filters`` takes them, with one more rule.

    Rule E fails for documents with the same text as one with a smaller
    ``doc_id``, in any group. Documents without an id come after all others;
    of several with the smallest id one is the original. The ``losses`` are
    true for documents of that kind; null counts as false.

    Equal texts are counted where they lie before they are brought together,
    so a text that fills much of the table is no burden on one task.
    """
    copy_bit, kinds = 1 << RULES.index("E"), [*groups, *losses, "failed"]
    alike = measured.select("doc_id", "digest", *groups, "failed", *[F.coalesce(c, F.lit(False)).alias(c) for c in losses])
    alike = alike.groupBy("digest", *kinds).agg(F.count("*").alias("_n"), F.min("doc_id").alias("_first"))
    # One row per text, group and kind meets in a window.
    rank = F.row_number().over(Window.partitionBy("digest").orderBy(F.asc_nulls_last("_first"), *kinds))
    counts = alike.withColumn("_original", F.when(rank == 1, 1).otherwise(0)).select(*groups, *losses, F.inline(F.array(
        F.struct(F.col("failed"), F.col("_original").cast("long").alias("rows")),
        F.struct((F.col("failed") + copy_bit).alias("failed"), (F.col("_n") - F.col("_original")).alias("rows")))))
    return counts.select(*groups, "failed", "rows", *[F.when(F.col(c), F.col("rows")).otherwise(0).alias(c) for c in losses])
