"""Byte-level BPE with the tiktoken library and a local rank file.

The library splits a text by a pattern and encodes each match on its own. Its
splitter needs memory for the whole text and gives up on white space of about
a million characters, so long texts are cut first, only where the pattern
always ends one match and begins the next:

* before a space or line feed that follows another kind of character;
* around a very long run of white space, which is a single match but for its
  last character when something follows it.

The ids of the parts, end to end, are those of the whole text.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from patchlearn.llm.words import replace_columns, schema_with, text_slices

# How the texts of these rank files are split.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Texts are cut into parts of about this many characters.
PART_CHARS = 100_000

# Unicode white space, as the pattern's \s has it.
_BLANK = r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
_CUT = re.compile(r"\S(?=[ \n])")


class ByteEncoder:
    """Encoder and decoder for a file of base64 tokens and their ranks."""

    def __init__(self, path: str, pattern: str = PATTERN, part_chars: int = PART_CHARS):
        with open(path, "rb") as f:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        self.ranks = ranks
        self.library = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        self.part_chars = part_chars
        self.long_blank = re.compile(f"{_BLANK}{{{part_chars},}}")

    @cached_property
    def single(self) -> tiktoken.Encoding:
        """Takes its whole input as one match."""
        return tiktoken.Encoding("single", pat_str=r"[\s\S]+", mergeable_ranks=self.ranks, special_tokens={})

    def _cut(self, text: str, start: int, end: int) -> Iterator[str]:
        while end - start > self.part_chars:
            border = _CUT.search(text, start + self.part_chars, end)
            if border is None:
                break
            yield text[start:border.end()]
            start = border.end()
        yield text[start:end]

    def encode(self, text: str | None) -> np.ndarray:
        """Token ids of a whole text; null counts as empty."""
        text = text or ""
        if len(text) <= self.part_chars:
            return self.library.encode_to_numpy(text, disallowed_special=())
        ids, start = [], 0
        for blank in self.long_blank.finditer(text):
            end = blank.end() if blank.end() == len(text) else blank.end() - 1
            ids += map(self._encode_part, self._cut(text, start, blank.start()))
            ids.append(self.single.encode_to_numpy(text[blank.start():end], disallowed_special=()))
            start = end
        ids += map(self._encode_part, self._cut(text, start, len(text)))
        return np.concatenate(ids)

    def _encode_part(self, part: str) -> np.ndarray:
        return self.library.encode_to_numpy(part, disallowed_special=())

    def decode(self, ids: list[int]) -> bytes:
        """The bytes that the ids stand for, valid UTF-8 or not."""
        return self.library.decode_bytes(ids)


@lru_cache(maxsize=2)
def byte_encoder(path: str) -> ByteEncoder:
    """The encoder of a rank file, built once per worker process."""
    return ByteEncoder(path)


def encode_bytes(docs: DataFrame, ranks_path: str, text_col: str = "text") -> DataFrame:
    """Add ``ids`` (array of int), the tokens of each row's whole text.

    Null and empty texts get an empty array, and an empty table stays empty.
    Strings that look like special tokens are ordinary text. An existing
    column ``ids`` is replaced; all others are kept.
    """
    keep, schema = schema_with(docs, {"ids": T.ArrayType(T.IntegerType(), False)})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_encoder(ranks_path)
        for batch in text_slices(batches, text_col):
            ids = [encoder.encode(t) for t in batch.column(text_col).to_pylist()]
            offsets = np.cumsum([0, *map(len, ids)], dtype="i4")
            lists = pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(ids).astype("i4")))
            yield replace_columns(batch, keep, {"ids": lists})

    return docs.mapInArrow(run, schema)


def decode_bytes(docs: DataFrame, ranks_path: str, ids_col: str = "ids") -> DataFrame:
    """Add ``decoded`` (binary), the bytes that each row's ids stand for.

    They are not turned into text, as tokens may end inside a character. Null
    ids give no bytes. An existing column ``decoded`` is replaced.
    """
    keep, schema = schema_with(docs, {"decoded": T.BinaryType()})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_encoder(ranks_path)
        for batch in filter(len, batches):
            column = batch.column(ids_col)
            ends = np.cumsum(pc.fill_null(pc.list_value_length(column), 0))
            # Python numbers for one row at a time, as they take much more memory.
            decoded = [encoder.decode(ids.tolist()) for ids in np.split(column.flatten().to_numpy(), ends[:-1])]
            yield replace_columns(batch, keep, {"decoded": pa.array(decoded, pa.binary())})

    return docs.mapInArrow(run, schema)
