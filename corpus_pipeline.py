"""From raw documents to training tokens, in five stages.

Each stage takes the session, the documents that the stage before it kept and
the folder of the input tables, and returns a DataFrame. All but the last
return the columns they were given. ``run`` writes each stage's result as
Parquet and hands the stored table to the next, so a lost executor costs at
most the current stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patchlearn.llm import benchmark_leaks, bpe, line_dedup, near_duplicates, quality
from patchlearn.llm.queries import WORD_BPE, documents, tokenizer_file
from patchlearn.session import table_in, table_path, write_table

USED = ("doc_id", "text", "source")


def on_documents(docs: DataFrame, operator: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply ``operator`` and return the columns of ``docs``.

    Columns that no operator reads get other names meanwhile, so they can't
    clash with those an operator adds.
    """
    names = {c: c if c in USED else f"_given_{i}" for i, c in enumerate(docs.columns)}
    return operator(docs.toDF(*names.values())).select(*[F.col(own).alias(c) for c, own in names.items()])


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    return on_documents(docs, lambda d: quality.judge_quality(d).where("kept"))


def without_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that many sources share, and documents that had no others.

    ``n_chars``, where there is one, follows the text.
    """
    left = on_documents(docs, lambda d: line_dedup.remove_boilerplate(d).where(
        "n_removed_lines = 0 OR text RLIKE '\\\\S'"))
    if "n_chars" in left.columns:
        kind = left.schema["n_chars"].dataType
        left = left.withColumn("n_chars", F.coalesce(F.char_length("text"), F.lit(0)).cast(kind))
    return left


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return on_documents(docs, near_duplicates.keep_one_of_each)


def without_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    benchmark = spark.read.parquet(table_in(sf_dir, "benchmark"))
    return on_documents(docs, lambda d: benchmark_leaks.find_leaks(d, benchmark).where(F.size("leaks") == 0))


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, their number, and the text they decode to."""
    return bpe.bpe_round_trip(docs.select("doc_id", "text"), tokenizer_file(WORD_BPE)).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids", "decoded")


STAGES = [
    ("quality rules", good_quality),
    ("line dedup", without_boilerplate),
    ("near duplicates", one_of_each),
    ("benchmark decontamination", without_leaks),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; return the last one's result."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), table_path(spark, f"corpus-{name.replace(' ', '-')}"))
    return docs
