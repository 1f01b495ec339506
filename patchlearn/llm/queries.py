"""The text operators applied to whole tables, with production settings.

Each query takes the session and the folder of the input tables. Tokenizer
files come from the folder in the TOKENIZER_DIR environment variable.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patchlearn.llm import (benchmark_leaks, bpe, byte_bpe, chat, filter_audit, language, line_dedup, near_duplicates,
                            quality, shards, token_counts, token_files, whitening)
from patchlearn.session import table_in, table_path

WORD_BPE = "word_bpe_49k.json"
CHAT_BPE = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
END_OF_DOCUMENT = 1
NUM_SHARDS = 40


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_in(data_dir, "documents"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document: token count and digests of ids and decoded text."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    return bpe.bpe_round_trip(docs, tokenizer_file(WORD_BPE)).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of every document and whether the rules keep it."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    return quality.judge_quality(docs).drop("text")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from four fifths of the labelled ones."""
    docs = documents(spark, data_dir).select(
        "doc_id", "text", "lang", (F.crc32(F.col("doc_id").cast("string")) % 5 == 0).alias("held_out"))
    model = language.train_language_model(docs.where("NOT held_out"), tokenizer_file(PIECES))
    rows = language.identify_language(docs.select("doc_id", "held_out", "text"), model)
    return rows.select("doc_id", "held_out", "lang_pred", "score")


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document's token ids to flat files, and describe what the files hold."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    folder = table_path(spark, "token-files")
    manifest = token_files.write_token_files(docs, folder, tokenizer_file(WORD_BPE), END_OF_DOCUMENT)
    return token_files.read_token_files(manifest, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of unigram tokens of every document."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    return token_counts.count_tokens(docs, tokenizer_file(PIECES)).drop("text")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Put every document into one of 40 equal shards by its id; show its shard if there were 41."""
    text = F.coalesce("text", F.lit(""))
    docs = documents(spark, data_dir).select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    weights = [1.0] * NUM_SHARDS
    return shards.assign_shards(docs, "doc_id", weights).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot",
        shards.rendezvous_shard(F.col("doc_id"), [*weights, 1.0]).alias("grown_shard"))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations for training and describe what can be read back from the result."""
    path = tokenizer_file(CHAT_BPE)
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join("loss_texts", "")
    return chat.read_chats(chat.format_chats(conversations, path), path).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
        F.char_length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
        "formatted_chars")


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the lines that ten sources or more share."""
    return line_dedup.remove_boilerplate(documents(spark, data_dir))


def documents_with_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document: one row per document and item."""
    benchmark = spark.read.parquet(table_in(data_dir, "benchmark"))
    docs = documents(spark, data_dir).select("doc_id", "text")
    return benchmark_leaks.find_leaks(docs, benchmark).select("doc_id", F.inline("leaks"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document and how many documents it is linked to."""
    return near_duplicates.near_duplicates(documents(spark, data_dir).select("doc_id", "text"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every order of the five text rules and each language: what each step removes and loses."""
    labels = spark.read.parquet(table_in(data_dir, "labels")).groupBy("doc_id").agg(
        (F.max("quality") == 1).alias("good"), (F.max("toxic") == 1).alias("toxic"))
    docs = documents(spark, data_dir).select("doc_id", "text", F.coalesce("lang", F.lit("")).alias("part"))
    measured = filter_audit.measure_rules(docs).join(labels, "doc_id", "left")
    failed = filter_audit.count_failures(measured, ["part"], ["good", "toxic"])
    return filter_audit.audit_filters(failed, filter_audit.RULES, ["part"], ["good", "toxic"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails",
        F.col("removed_good").alias("good_lost"), F.col("removed_toxic").alias("toxic_lost"), "shapley")


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document by byte-level BPE: token count and digests of ids and bytes."""
    path = tokenizer_file(BYTE_RANKS)
    ids = byte_bpe.encode_bytes(documents(spark, data_dir).select("doc_id", "text"), path).drop("text")
    return byte_bpe.decode_bytes(ids, path).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable embedding on up to 32 uncorrelated components of equal variance, one row for each.

    ``deviation`` is null where it exceeds a 64-bit integer.
    """
    vectors = spark.read.parquet(table_in(data_dir, "embeddings")).select("vec_id", "embedding")
    model = whitening.fit_whitening(vectors, "embedding")
    if model is None:
        columns = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
                   "identity_error double")
        return spark.createDataFrame([], columns)
    error = whitening.identity_error(vectors, "embedding", model)
    explained = F.array(*[F.lit(None if e != e else float(e)).cast("double") for e in model.explained])
    return whitening.whiten(vectors, "embedding", model).select(
        "vec_id", "deviation", F.posexplode("whitened").alias("_i", "whitened")).select(
        "vec_id", (F.col("_i") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"), "whitened",
        F.get(explained, F.col("_i")).alias("explained"), F.lit(error).cast("double").alias("identity_error"))
