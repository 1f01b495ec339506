"""Helpers shared by the text operators: word caches and bounded Arrow batches."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Runs of characters that are not Unicode white space, as tokenizers split them.
_CHUNK = re.compile(r"[^\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")

# Words cached per worker process; the longest word that is kept.
CACHED_WORDS = 300_000
LONGEST_CACHED = 64


def chunks(text: str) -> list[str]:
    """The parts of a text between white space.

    ``str.split`` is faster, but also splits at four control characters that
    tokenizers keep.
    """
    if any(c in text for c in "\x1c\x1d\x1e\x1f"):
        return _CHUNK.findall(text)
    return text.split()


class WordCache(dict):
    """Results of ``compute(word)`` for the words seen lately.

    Text repeats its words, so most lookups cost one dictionary access. The
    cache holds at most ``limit`` words in two halves: when the newer half is
    full, the older one is dropped, and words still in use move over.
    """

    def __init__(self, compute: Callable[[str], object], limit: int = CACHED_WORDS):
        super().__init__()
        self.compute, self.half, self.older = compute, limit // 2, {}

    def __missing__(self, word: str):
        value = self.older.get(word)
        if value is None:
            value = self.compute(word)
        self.keep(word, value)
        return value

    def keep(self, word: str, value: object) -> None:
        if len(word) <= LONGEST_CACHED:
            if len(self) >= self.half:
                self.older = dict(self)
                self.clear()
            self[word] = value


def text_slices(
    batches: Iterable[pa.RecordBatch], column: str = "text", max_chars: int = 4_000_000
) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each holds about ``max_chars`` bytes of text.

    A text longer than that is a slice of its own; texts are never cut.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        start = held = 0
        for row, size in enumerate(sizes.to_pylist()):
            if held and held + size > max_chars:
                yield batch.slice(start, row - start)
                start, held = row, 0
            held += size
        yield batch.slice(start)


def replace_columns(batch: pa.RecordBatch, keep: list[str], added: dict[str, pa.Array]) -> pa.RecordBatch:
    """The columns ``keep`` of a batch, followed by ``added``."""
    return pa.RecordBatch.from_arrays(
        [batch.column(name) for name in keep] + list(added.values()), names=keep + list(added)
    )


def schema_with(df: DataFrame, columns: dict[str, T.DataType]) -> tuple[list[str], T.StructType]:
    """The columns of ``df`` that ``columns`` don't replace, and the schema of both together."""
    taken = {c.lower() for c in columns}
    kept = [f for f in df.schema.fields if f.name.lower() not in taken]
    return [f.name for f in kept], T.StructType(kept + [T.StructField(c, t) for c, t in columns.items()])
