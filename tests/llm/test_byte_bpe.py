"""Byte-level BPE against the library on whole texts. All texts are made up."""

from __future__ import annotations

import base64
import hashlib
import random

import tiktoken

from patchlearn.llm import byte_bpe
from patchlearn.llm.queries import BYTE_RANKS, byte_bpe_round_trip, tokenizer_file
from tests.llm.tables import data_folder

DOCS = "doc_id long, text string, ids string, decoded int"
TEXTS = [None, "", " ", "a", "it's  <|endoftext|> 中文 🙂é\x85x", "\x00\x1c\x1f a", "same", "same", "word " * 60_000,
         "x" * 250_000, "tail" + " " * 150_000, " " * 150_000 + "head", "\n 　" * 50_000 + " mid " + "\t" * 200_000 + "é"]


def library():
    with open(tokenizer_file(BYTE_RANKS), "rb") as f:
        ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, f)}
    return tiktoken.Encoding("whole", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_round_trip_equals_the_library(spark, tmp_path):
    whole = library()
    folder = data_folder(spark, tmp_path, documents=([(i, t, "x", 1) for i, t in enumerate(TEXTS)], DOCS))
    rows = {r.doc_id: r for r in byte_bpe_round_trip(spark, folder).collect()}
    assert len(rows) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        ids = whole.encode_ordinary(text or "")
        assert tuple(rows[i]) == (i, len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
                                  hashlib.sha256((text or "").encode()).hexdigest())


def test_short_parts_change_nothing():
    whole, cut = library(), byte_bpe.ByteEncoder(tokenizer_file(BYTE_RANKS), part_chars=4)
    rng = random.Random(7)
    pieces = [" ", "  ", "\n", "\n\n", "\t", " ", "\x85", "\x1c", "a", "Zeit", "'ll", "'", "12", "é", "🙂", "...", "the"]
    for _ in range(5000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randrange(30)))
        assert cut.encode(text).tolist() == whole.encode_ordinary(text), repr(text)


def test_white_space_that_the_library_refuses():
    encoder = byte_bpe.byte_encoder(tokenizer_file(BYTE_RANKS))
    text = "a" + "\n" * 2_000_000 + "b"
    assert encoder.decode(encoder.encode(text).tolist()) == text.encode()


def test_no_documents(spark, tmp_path):
    assert byte_bpe_round_trip(spark, data_folder(spark, tmp_path, documents=([], DOCS))).count() == 0


def test_ids_may_end_inside_a_character(spark):
    rows = spark.createDataFrame([(1, [240]), (2, None)], "doc_id int, ids array<int>")
    decoded = {r.doc_id: bytes(r.decoded) for r in byte_bpe.decode_bytes(rows, tokenizer_file(BYTE_RANKS)).collect()}
    assert decoded == {1: library().decode_bytes([240]), 2: b""}
