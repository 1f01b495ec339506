"""Exact byte-pair encoding and decoding by dynamic programming over prefixes.

Merging pairs step by step revisits a word once per merge. Here every prefix
of a word stores one number instead: the last token of that prefix's encoding.
It is unique, so it can be found from left to right: an automaton over the
vocabulary lists the tokens that are suffixes of the prefix, and the right one
is the token that stays separate from the last token of the prefix before it.
Following the stored tokens back from the end gives exactly the ids that
merging would give.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from tokenizers import Tokenizer

from patchlearn.llm.words import WordCache, chunks, replace_columns, schema_with, text_slices

WORD_END = "</w>"
# A word's last symbol is another symbol than the same byte inside the word;
# it is written as the byte's letter moved up by this many code points.
END_SHIFT = 0x1000
NEVER = 1 << 60

# Text made only of printable ASCII and Latin-1 letters needs no Unicode
# normalisation and is split by this pattern as by the tokenizer's own.
_PLAIN = re.compile(r"[!-~À-ÖØ-öø-ÿ]+")
_PLAIN_PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-z0-9ß-öø-ÿ]+")


def _byte_letters() -> dict[int, str]:
    """Byte-level BPE writes printable bytes as themselves and the others, in order, from U+0100."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {b: chr(b) for b in printable}
    for n, b in enumerate(b for b in range(256) if b not in letters):
        letters[b] = chr(256 + n)
    return letters


class PrefixEncoder:
    """BPE encoder and decoder for a tokenizer file with ``</w>`` word ends."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        if spec["model"]["type"] != "BPE" or spec["model"]["end_of_word_suffix"] != WORD_END:
            raise ValueError(f"{path} holds no BPE vocabulary with {WORD_END} word ends")
        library = Tokenizer.from_file(path)
        self.normalize = library.normalizer.normalize_str
        self.split = library.pre_tokenizer.pre_tokenize_str
        self.letters = _byte_letters()
        vocab: dict[str, int] = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = re.compile(
            "(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.tokens = [""] * (max([*vocab.values(), *self.special.values()]) + 1)
        for token, i in [*vocab.items(), *self.special.items()]:
            self.tokens[i] = token
        self._read_merges(vocab, spec["model"]["merges"])
        self._build_automaton(vocab)
        self.separate: dict[int, bool] = {}
        self.words = WordCache(self._encode_chunk)

    def _read_merges(self, vocab: dict[str, int], merges: list) -> None:
        size = len(self.tokens)
        self.merge_rank: dict[int, int] = {}
        self.formed, self.left, self.right = [-1] * size, [0] * size, [0] * size
        for rank, pair in enumerate(merges):
            a, b = pair if isinstance(pair, list) else pair.split(" ")
            a, b, whole = vocab[a], vocab[b], vocab[a.removesuffix(WORD_END) + b]
            if self.formed[whole] >= 0 or max(self.formed[a], self.formed[b]) >= rank:
                raise ValueError("merges must build every token once, from earlier tokens")
            self.merge_rank[a << 32 | b] = rank
            self.formed[whole], self.left[whole], self.right[whole] = rank, a, b

    def _build_automaton(self, vocab: dict[str, int]) -> None:
        self.automaton = ahocorasick.Automaton()
        whole: dict[int, bool] = {}

        def stays_whole(t: int) -> bool:
            """Whether encoding the token's own text gives the token back."""
            if t not in whole:
                rank, a, b = self.formed[t], self.left[t], self.right[t]
                whole[t] = rank < 0 or stays_whole(a) and stays_whole(b) and self._apart(a, b, rank)
            return whole[t]

        self.single: dict[str, int] = {}
        for token, i in vocab.items():
            if token in self.special or not stays_whole(i):
                continue
            symbols = self._symbols(token[: -len(WORD_END)]) if (
                token.endswith(WORD_END) and token != WORD_END) else token
            self.automaton.add_word(symbols, (i, len(symbols)))
            self.single[symbols] = i
        self.automaton.make_automaton()

    @staticmethod
    def _symbols(word: str) -> str:
        return word[:-1] + chr(ord(word[-1]) + END_SHIFT)

    def _apart(self, a: int, b: int, until: int = NEVER) -> bool:
        """Whether tokens ``a`` and ``b`` side by side never merge across their border.

        Walks back through the merges that built both. ``a_used`` and
        ``b_used`` are the ranks at which the two pieces at the border were
        merged into larger ones: a merge across the border happened if it came
        first. Equal ranks are applied from left to right.
        """
        a_used = b_used = until
        formed, ranks = self.formed, self.merge_rank
        while True:
            across = ranks.get(a << 32 | b)
            if across is not None and across < a_used and across <= b_used:
                return False
            if formed[a] > formed[b]:
                a_used, a = formed[a], self.right[a]
            elif formed[b] >= 0:
                b_used, b = formed[b], self.left[b]
            else:
                return True

    def _encode_piece(self, piece: str) -> list[int]:
        """Token ids of one pre-token in byte letters."""
        text = self._symbols(piece)
        if text in self.single:
            return [self.single[text]]
        last, start_of = [0] * (len(text) + 1), [-1] * (len(text) + 1)
        separate = self.separate
        for end, (token, length) in self.automaton.iter(text):
            end += 1
            start = end - length
            if start_of[end] >= 0 or start and start_of[start] < 0:
                continue
            if start:
                key = last[start] << 32 | token
                apart = separate.get(key)
                if apart is None:
                    if len(separate) >= 300_000:
                        separate.clear()
                    apart = separate[key] = self._apart(last[start], token)
                if not apart:
                    continue
            last[end], start_of[end] = token, start
        ids, at = [], len(text)
        while at > 0:
            if start_of[at] < 0:
                raise ValueError(f"the vocabulary cannot spell {piece!r}")
            ids.append(last[at])
            at = start_of[at]
        return ids[::-1]

    def _pieces(self, chunk: str) -> list[str]:
        if _PLAIN.fullmatch(chunk):
            chunk = chunk.lower()
            pieces = _PLAIN_PIECES.findall(chunk)
            if chunk.isascii():
                return pieces
            return [p.encode().decode("latin-1").translate(self.letters) for p in pieces]
        return [p for p, _ in self.split(self.normalize(chunk))]

    def _encode_chunk(self, chunk: str) -> bytes:
        parts = self.special_pattern.split(chunk) if self.special and "<|" in chunk else [chunk]
        ids: list[int] = []
        for part in parts:
            if part in self.special:
                ids.append(self.special[part])
            elif part:
                for piece in self._pieces(part):
                    ids += self._encode_piece(piece)
        return np.array(ids, dtype="<u4").tobytes()

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text as little-endian unsigned 32-bit integers; null counts as empty."""
        return b"".join(map(self.words.__getitem__, chunks(text or "")))

    def decode(self, ids: bytes) -> str:
        """The tokens' text. The vocabulary has no decoder, so tokens are joined by spaces."""
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


@lru_cache(maxsize=2)
def load_encoder(path: str) -> PrefixEncoder:
    """The encoder of a tokenizer file, built once per worker process."""
    return PrefixEncoder(path)


def bpe_encode(docs: DataFrame, tokenizer_path: str, text_col: str = "text") -> DataFrame:
    """Add ``ids`` (binary, little-endian unsigned 32-bit token ids) to every row.

    Null and empty texts get no ids. Special tokens written in a text become
    their ids. An existing column ``ids`` is replaced; all others are kept.
    """
    keep, schema = schema_with(docs, {"ids": T.BinaryType()})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(tokenizer_path)
        for batch in text_slices(batches, text_col):
            ids = [encoder.encode(t) for t in batch.column(text_col).to_pylist()]
            yield replace_columns(batch, keep, {"ids": pa.array(ids, pa.binary())})

    return docs.mapInArrow(run, schema)


def bpe_decode(docs: DataFrame, tokenizer_path: str, ids_col: str = "ids") -> DataFrame:
    """Add ``decoded``: the text that the ids of each row stand for (null ids: empty)."""
    keep, schema = schema_with(docs, {"decoded": T.StringType()})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(tokenizer_path)
        for batch in text_slices(batches, ids_col):
            texts = [encoder.decode(i or b"") for i in batch.column(ids_col).to_pylist()]
            yield replace_columns(batch, keep, {"decoded": pa.array(texts, pa.string())})

    return docs.mapInArrow(run, schema)


def bpe_round_trip(docs: DataFrame, tokenizer_path: str, text_col: str = "text") -> DataFrame:
    """Replace the text of every row by ``ids`` and by ``decoded``, what those ids stand for.

    Same values as ``bpe_encode`` followed by ``bpe_decode``, but in one pass,
    so a task needs one Python worker and one encoder instead of two.
    """
    keep, schema = schema_with(docs.drop(text_col), {"ids": T.BinaryType(), "decoded": T.StringType()})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(tokenizer_path)
        for batch in text_slices(batches, text_col):
            ids = [encoder.encode(t) for t in batch.column(text_col).to_pylist()]
            yield replace_columns(batch, keep, {
                "ids": pa.array(ids, pa.binary()), "decoded": pa.array(map(encoder.decode, ids), pa.string())})

    return docs.mapInArrow(run, schema)
