"""Counting a text's tokens under a unigram tokenizer without building them.

A unigram tokenizer cuts a word into the vocabulary pieces with the highest
total score. To count the pieces, each position of the word only has to carry
the best score up to it and how many pieces that took. An automaton over the
vocabulary finds the pieces that end at each position.

Ties follow the tokenizer: among equal scores the cut with the longest last
piece stays. A character that no piece covers is scored 10 below the worst
piece and counts as its UTF-8 bytes, each of which is a piece.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from patchlearn.llm.words import WordCache, chunks, replace_columns, schema_with, text_slices

WORD_START = "▁"
UNKNOWN_PENALTY = 10.0


def ranked_vocabulary(model_path: str) -> list[tuple[str, float]]:
    """The pieces of a sentencepiece model in order of rank, with unigram scores.

    The file orders pieces by frequency but holds no probabilities, so piece
    number r gets the logarithm of Zipf's law, -ln(r). Control and byte
    pieces are left out. The first entry is the unknown piece.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    return [("<unk>", 0.0)] + [(p, -math.log(r)) for r, p in enumerate(pieces, 2)]


class PieceCounter:
    """Counts the pieces of words under a vocabulary of (piece, score); the first is the unknown piece."""

    def __init__(self, vocabulary: list[tuple[str, float]]):
        self.automaton = ahocorasick.Automaton()
        for piece, score in vocabulary[1:]:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min(score for _, score in vocabulary) - UNKNOWN_PENALTY
        self.words = WordCache(self.count_word)

    def count_word(self, word: str) -> int:
        """Pieces of one word. The mark of a word's start, written in a text, starts a word too."""
        if WORD_START not in word:
            return self._count_marked(WORD_START + word)
        first, *others = word.split(WORD_START)
        return (self._count_marked(WORD_START + first) if first else 0) + sum(
            self._count_marked(WORD_START + part) for part in others)

    def _count_marked(self, text: str) -> int:
        size = len(text)
        best, count = [0.0] * (size + 1), [0] * (size + 1)
        found: list[list[tuple[int, float]]] = [[] for _ in range(size + 1)]
        for end, match in self.automaton.iter(text):
            found[end + 1].append(match)
        for end in range(1, size + 1):
            top, origin, single = -math.inf, -1, False
            for length, score in sorted(found[end], reverse=True):
                single |= length == 1
                total = best[end - length] + score
                if total > top:
                    top, origin = total, end - length
            pieces = 1
            if not single and best[end - 1] + self.unknown > top:
                top, origin = best[end - 1] + self.unknown, end - 1
                pieces = len(text[origin].encode())
            best[end], count[end] = top, count[origin] + pieces
        return count[size]

    def count(self, text: str | None) -> int:
        return sum(map(self.words.__getitem__, chunks(text or "")))


@lru_cache(maxsize=2)
def load_counter(model_path: str) -> PieceCounter:
    """The counter of a vocabulary file, built once per worker process."""
    return PieceCounter(ranked_vocabulary(model_path))


def count_tokens(docs: DataFrame, model_path: str, text_col: str = "text") -> DataFrame:
    """Add ``n_tokens``, the number of unigram pieces of each whole text.

    Words are split at white space and marked at their start. Null, empty and
    blank texts have 0. An existing column ``n_tokens`` is replaced.
    """
    keep, schema = schema_with(docs, {"n_tokens": T.LongType()})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = load_counter(model_path)
        for batch in text_slices(batches, text_col):
            counts = np.array([counter.count(t) for t in batch.column(text_col).to_pylist()], np.int64)
            yield replace_columns(batch, keep, {"n_tokens": pa.array(counts)})

    return docs.mapInArrow(run, schema)
