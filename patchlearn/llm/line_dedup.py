"""Removing boilerplate: lines that many different sites carry.

How often a line occurs says little, as one site may repeat its own menu a
million times. What marks boilerplate is the number of distinct sites. A
HyperLogLog sketch per line estimates it and merges across tasks, whatever
the number of pages. Lines whose estimate is close to the limit are counted
exactly before anything is removed.

One rule holds for lines of every length, as menus are short and notices long.
A one-word sentence that many sites use goes like a menu entry of one word:
nothing in the line tells them apart.

Everything here is DataFrame expressions; lines travel as hashes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patchlearn.session import table_path, write_table

# log2 of a sketch's registers: a relative error of about 1.6 %.
SKETCH_BITS = 12
# Estimates within this share of the limit (about six standard errors) are checked exactly.
NEAR_SHARE = 0.1


def _row_key() -> list:
    return [F.col("doc_id").alias("_doc"), F.xxhash64("text").alias("_text")]


def hashed_lines(docs: DataFrame, site_col: str) -> DataFrame:
    """One row per line: the document's keys, site, position, and the trimmed line's hash
    and length (null where the line is blank)."""
    line = F.trim(F.col("_line"), F.lit(" \t\r"))
    judged = F.char_length(line) > 0
    return docs.select(
        *_row_key(), F.coalesce(F.col(site_col).cast("string"), F.lit("")).alias("_site"),
        F.posexplode(F.split("text", "\n")).alias("_pos", "_line"),
    ).select("_doc", "_text", "_site", "_pos", F.when(judged, F.xxhash64(line)).alias("_hash"),
             F.when(judged, F.char_length(line)).alias("_size"))


def widespread_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """The lines found at ``min_sites`` distinct sites or more: ``_hash``, ``_size``, and the
    least document id that has the line, ``_first``."""
    key = ["_hash", "_size"]
    estimated = lines.where("_hash IS NOT NULL").groupBy(*key).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("_site", F.lit(SKETCH_BITS))).alias("_sites"),
        F.min("_doc").alias("_first"))
    margin = max(1.0, NEAR_SHARE * min_sites)
    candidates = write_table(estimated.where(F.col("_sites") >= min_sites - margin),
                             table_path(lines.sparkSession, "line-spread"))
    sure = F.col("_sites") > min_sites + margin
    exact = (
        lines.join(candidates.where(~sure).select(*key), key, "left_semi")
        .groupBy(*key).agg(F.count_distinct("_site").alias("_exact")).where(F.col("_exact") >= min_sites))
    return candidates.where(sure).select(*key, "_first").union(
        candidates.where(~sure).join(exact, key, "left_semi").select(*key, "_first"))


def remove_boilerplate(docs: DataFrame, site_col: str = "source", min_sites: int = 10) -> DataFrame:
    """Remove from ``text`` the lines that ``min_sites`` distinct sites or more carry.

    The document with the least id keeps the line, so no text is lost
    altogether. Adds ``n_removed_lines``; other columns stay as they are.
    Lines are compared without surrounding spaces; blank ones always stay.
    Null sites count as one site. Null and empty texts stay as they are. Documents without an id keep a line only if no document
    with an id has it.
    """
    spark = docs.sparkSession
    lines = write_table(hashed_lines(docs, site_col), table_path(spark, "lines"))
    boilerplate = widespread_lines(lines, min_sites)
    drop = F.col("_first").isNotNull() & ~F.col("_doc").eqNullSafe(F.col("_first"))
    # Repeated rows have the same positions and flags, which the set holds once.
    flags = (
        lines.join(boilerplate, ["_hash", "_size"], "left")
        .groupBy("_doc", "_text").agg(
            F.sort_array(F.collect_set(F.struct("_pos", drop.alias("drop")))).alias("_flags"),
            F.max(drop).alias("_any"))
        .where("_any").select("_doc", "_text", "_flags").hint("shuffle_hash"))
    # Columns are named with their table, as ``docs`` may have any names.
    found, text = flags["_flags"], docs["text"]
    kept = F.zip_with(F.split(text, "\n"), found, lambda line, flag: F.when(~flag["drop"], line))
    same = docs["doc_id"].eqNullSafe(flags["_doc"]) & (F.xxhash64(text) == flags["_text"])
    removed = F.size(F.filter(found, lambda flag: flag["drop"]))
    return docs.join(flags, same, "left").select(
        *[(F.when(found.isNull(), text).otherwise(F.array_join(kept, "\n")).alias("text") if c == "text" else docs[c])
          for c in docs.columns if c != "n_removed_lines"],
        F.when(found.isNull(), 0).otherwise(removed).cast("long").alias("n_removed_lines"))
