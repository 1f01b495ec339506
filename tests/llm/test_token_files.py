"""Token files against the tokenizers library. All texts are made up."""

from __future__ import annotations

import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from patchlearn.llm import token_files
from patchlearn.llm.queries import END_OF_DOCUMENT, WORD_BPE, document_token_files, tokenizer_file
from tests.llm.tables import data_folder

DOCS = "doc_id long, text string, shard int, start string, tokens int"
TEXTS = [None, "", " \n", "a<|endoftext|>b <|endoftext|> c", "<|startoftext|>", "É 中文🙂 it's", "same", "same", "w " * 50_000, "x" * 90_000]


def test_files_hold_what_the_library_gives(spark, tmp_path):
    rng = random.Random(6)
    texts = TEXTS + [" ".join(f"{rng.choice('abcé')}{rng.randrange(10**6)}" for _ in range(300)) for _ in range(50)]
    ids = rng.sample(range(-1000, 1000), len(texts))
    folder = data_folder(spark, tmp_path, documents=([(i, t, 1, "x", 2) for i, t in zip(ids, texts)], DOCS))
    library, want, start = Tokenizer.from_file(tokenizer_file(WORD_BPE)), [], 0
    for i, text in sorted(zip(ids, texts), key=lambda r: r[0]):
        tokens = [*library.encode(text or "", add_special_tokens=False).ids, END_OF_DOCUMENT]
        want.append((i, start, len(tokens), zlib.crc32(np.array(tokens, "<u4").tobytes())))
        start += len(tokens)
    assert sorted(map(tuple, document_token_files(spark, folder).collect())) == want


def test_every_shard_is_read_by_its_own_task(spark, tmp_path):
    docs = spark.createDataFrame([(i, "a b") for i in range(1000)], "doc_id long, text string").repartition(8)
    folder = str(tmp_path / "files")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        manifest = token_files.write_token_files(docs, folder, tokenizer_file(WORD_BPE), 1)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert manifest.count() > 1
    assert token_files.read_token_files(manifest, folder).rdd.getNumPartitions() == manifest.count()


def test_no_documents(spark, tmp_path):
    assert document_token_files(spark, data_folder(spark, tmp_path, documents=([], DOCS))).count() == 0
