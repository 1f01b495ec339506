"""Quality rules for documents, among them repetition found with a suffix array.

A suffix array sorts all the places where a text's words can be read from.
Places whose continuations agree stand next to each other, and the length of
the agreement with the nearer neighbour is the longest passage from that place
that occurs elsewhere in the text. Those passages cover exactly what the
text's maximal repeated passages cover.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from patchlearn.llm.words import replace_columns, schema_with, text_slices

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYMBOL = re.compile(r"[#*$%&|<>]")
REPEAT_WINDOW = 3

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            "n_covered_words", "longest_repeat"]


@dataclass(frozen=True)
class QualityRules:
    """Limits of a document that is kept.

    ``min_words``; ``max_repeat_percent``: words inside 3-word windows found
    twice or more; ``passage_words``: the least length of a repeated passage
    that counts; ``max_covered_percent``: words that such passages cover, first
    occurrence included; ``max_longest_percent``: the longest repeated passage;
    ``max_symbol_percent``: symbols typical of markup and junk, against the
    characters in words.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    passage_words: int = 10
    max_covered_percent: int = 40
    max_longest_percent: int = 30
    max_symbol_percent: int = 20


def repeated_lengths(words: np.ndarray) -> np.ndarray:
    """For each position of a word id array, the length of the longest passage
    from there that also occurs at another position (overlaps allowed)."""
    n = len(words)
    if n < 2:
        return np.zeros(n, np.int64)
    # Ranks of the passages of 1, 2, 4, ... words; equal passages share a rank.
    # A passage cut short by the end of the text is followed by rank 0.
    ranks, span = [words.astype(np.int64) + 1], 1
    while True:
        now = ranks[-1]
        after = np.zeros(n, np.int64)
        after[:-span] = now[span:]
        keys = now * (int(now.max()) + 1) + after
        order = np.argsort(keys, kind="stable")
        in_order = keys[order]
        new = np.empty(n, np.int64)
        new[order] = np.concatenate([[1], 1 + np.cumsum(in_order[1:] != in_order[:-1])])
        span *= 2
        if new[order[-1]] == n:
            break
        ranks.append(new)
        if span >= n:
            break
    # The agreement of neighbours in the suffix array, from long steps to short.
    a, b, common = order[:-1].copy(), order[1:].copy(), np.zeros(n - 1, np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        step, rank = 1 << level, ranks[level]
        fits = (a + step <= n) & (b + step <= n)
        same = fits & (rank[np.minimum(a, n - 1)] == rank[np.minimum(b, n - 1)])
        a[same] += step
        b[same] += step
        common[same] += step
    lengths = np.zeros(n, np.int64)
    lengths[order[:-1]] = common
    lengths[order[1:]] = np.maximum(lengths[order[1:]], common)
    return lengths


def covered(lengths: np.ndarray, least: int, window: int | None = None) -> int:
    """How many positions the repeated passages of ``least`` words or more cover together.

    With ``window`` each passage counts by its windows of that many words,
    which cover the same positions when ``least`` equals ``window``.
    """
    starts = np.flatnonzero(lengths >= least)
    if not len(starts):
        return 0
    edges = np.zeros(len(lengths) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + (window or lengths[starts]), -1)
    return int(np.count_nonzero(np.cumsum(edges[:-1])))


def measure(text: str | None, passage_words: int) -> tuple[int, ...]:
    """The values of ``MEASURES`` for one whole text; a null text has none of anything."""
    text = text or ""
    words = WORD.findall(text)
    known: dict[str, int] = {}
    ids = np.fromiter((known.setdefault(w, len(known)) for w in words), np.int64, len(words))
    lengths = repeated_lengths(ids)
    lines, duplicates = set(), 0
    for line in text.split("\n"):
        if line in lines:
            duplicates += 1
        elif WORD.search(line):
            lines.add(line)
    return (
        len(words), sum(map(len, words)), len(SYMBOL.findall(text)), duplicates,
        covered(lengths, REPEAT_WINDOW, REPEAT_WINDOW), covered(lengths, passage_words),
        int(lengths.max(initial=0)),
    )


def judge_quality(docs: DataFrame, rules: QualityRules = QualityRules(), text_col: str = "text") -> DataFrame:
    """Add the measures of each whole text, ``base_failed`` and ``kept``.

    ``base_failed``: too few words, or too many in repeated 3-word windows.
    ``kept``: the base rules and the limits on repeated passages and symbols
    all hold. Null, empty and blank texts fail. Columns of the same names are
    replaced, all others kept.
    """
    columns = {m: T.LongType() for m in MEASURES} | {"base_failed": T.BooleanType(), "kept": T.BooleanType()}
    keep, schema = schema_with(docs, columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text_col):
            rows = [measure(t, rules.passage_words) for t in batch.column(text_col).to_pylist()]
            m = dict(zip(MEASURES, np.array(rows, np.int64).reshape(-1, len(MEASURES)).T))
            n = m["n_words"]
            failed = (n < rules.min_words) | (100 * m["n_repeat_words"] > rules.max_repeat_percent * n)
            kept = (
                ~failed
                & (100 * m["n_covered_words"] <= rules.max_covered_percent * n)
                & (100 * m["longest_repeat"] <= rules.max_longest_percent * n)
                & (100 * m["n_symbols"] <= rules.max_symbol_percent * m["word_chars"])
            )
            yield replace_columns(batch, keep, {k: pa.array(v) for k, v in (
                m | {"base_failed": failed, "kept": kept}).items()})

    return docs.mapInArrow(run, schema)
