"""Language identification by piece probabilities, summed over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary.
A word can be cut into pieces in many ways; its probability under a language
is the sum over all of them, which a forward pass computes from left to right.
A text goes to the language that makes its words most likely.

Training estimates the piece probabilities by expectation maximisation: every
piece is counted as often as the current probabilities expect it in the words
of the labelled texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patchlearn.llm.token_counts import WORD_START, ranked_vocabulary
from patchlearn.llm.words import replace_columns, schema_with, text_slices
from patchlearn.session import table_path, write_table

LETTERS = regex.compile(r"\p{L}[\p{L}\p{M}]*")
UNDETERMINED = "und"
# Words up to this many letters are scored side by side and remembered. Longer runs, as in
# scripts without spaces, are summed the same way, but rescaled as they go.
PART_LETTERS = 40
RESCALE_LETTERS = 16
# Forward sums are scaled by this many nats a letter, to stay within floating point.
NATS_PER_LETTER = 4.0
# Probability of a letter outside every piece.
UNKNOWN_LETTER = 1e-9
CACHED_WORDS = 400_000


class PieceFinder:
    """Finds all vocabulary pieces in words."""

    def __init__(self, vocabulary_path: str):
        pieces = ranked_vocabulary(vocabulary_path)[1:]
        self.automaton = ahocorasick.Automaton()
        for i, (piece, _) in enumerate(pieces):
            self.automaton.add_word(piece, i)
        self.automaton.make_automaton()
        self.lengths = np.array([len(p) for p, _ in pieces])
        start = np.exp([score for _, score in pieces])
        self.start = start / start.sum()

    def matches(self, words: list[str]) -> tuple[np.ndarray, ...]:
        """(word, start, end, piece) of every piece found, by ascending end; each word begins with its mark."""
        marked = WORD_START + WORD_START.join(words)
        sizes = np.array([len(w) + 1 for w in words])
        flat = np.array([x for match in self.automaton.iter(marked) for x in match], np.int64).reshape(-1, 2)
        ends, pieces = flat[:, 0], flat[:, 1]
        word = np.repeat(np.arange(len(words)), sizes)[ends]
        end = ends + 1 - (np.cumsum(sizes) - sizes)[word]
        begin = end - self.lengths[pieces]
        order = np.argsort(end, kind="stable")
        order = order[begin[order] >= 0]
        return word[order], begin[order], end[order], pieces[order]


@lru_cache(maxsize=1)
def load_finder(vocabulary_path: str) -> PieceFinder:
    """The finder of a vocabulary file, built once per worker process."""
    return PieceFinder(vocabulary_path)


def _forward(words: list[str], found: tuple[np.ndarray, ...], weights: np.ndarray) -> np.ndarray:
    """Scaled forward sums, (word, position, language). ``weights``: scaled probability of each match."""
    word, begin, end, _ = found
    n, longest, languages = len(words), max(map(len, words)) + 1, weights.shape[1]
    sums = np.zeros((longest + 1, n, languages))
    sums[0] = 1.0
    bounds = np.searchsorted(end, np.arange(1, longest + 2))
    unknown = UNKNOWN_LETTER * math.exp(NATS_PER_LETTER)
    for at in range(1, longest + 1):
        rows = slice(bounds[at - 1], bounds[at])
        add = sums[begin[rows], word[rows]] * weights[rows]
        sums[at] = unknown * sums[at - 1]
        for k in range(languages):
            sums[at, :, k] += np.bincount(word[rows], add[:, k], n)
    return sums


def _forward_logs(words: list[str], found: tuple[np.ndarray, ...], weights: np.ndarray, reach: int) -> np.ndarray:
    """Logarithms of the last of ``_forward``'s sums, (word, language), for words of any length.

    Only the sums that a piece of up to ``reach`` letters can start from are
    kept, so memory doesn't grow with the words.
    """
    word, begin, end, _ = found
    n, languages = len(words), weights.shape[1]
    sizes = np.array([len(w) + 1 for w in words])
    recent, taken, out = np.zeros((reach + 1, n, languages)), np.zeros((n, languages)), np.empty((n, languages))
    recent[0] = 1.0
    bounds = np.searchsorted(end, np.arange(1, sizes.max() + 2))
    unknown = UNKNOWN_LETTER * math.exp(NATS_PER_LETTER)
    for at in range(1, sizes.max() + 1):
        rows = slice(bounds[at - 1], bounds[at])
        now = unknown * recent[(at - 1) % (reach + 1)]
        np.add.at(now, word[rows], recent[begin[rows] % (reach + 1), word[rows]] * weights[rows])
        recent[at % (reach + 1)] = now
        ended = sizes == at
        if ended.any():
            out[ended] = np.log(now[ended]) + taken[ended]
        if at % RESCALE_LETTERS == 0:
            highest = recent.max(axis=0)
            recent /= highest
            taken += np.log(highest)
    return out


def parts(letters: str) -> list[str]:
    """A long run of letters in pieces that training can learn from one by one."""
    return [letters[i:i + PART_LETTERS] for i in range(0, len(letters), PART_LETTERS)]


@dataclass
class LanguageModel:
    """Languages in ascending order and, per piece and language, its probability."""

    languages: list[str]
    probabilities: np.ndarray
    vocabulary_path: str


class LanguageScorer:
    """Log-probabilities of words under every language, cached."""

    def __init__(self, model: LanguageModel):
        self.finder = load_finder(model.vocabulary_path)
        self.scaled = model.probabilities * np.exp(NATS_PER_LETTER * self.finder.lengths)[:, None]
        self.languages = len(model.languages)
        self.known: dict[str, int] = {}
        self.table = np.empty((0, self.languages))

    def _word_scores(self, words: list[str]) -> np.ndarray:
        out = np.empty((len(words), self.languages))
        by_length = sorted(range(len(words)), key=lambda i: len(words[i]))
        for i in range(0, len(words), 20_000):
            chosen = by_length[i:i + 20_000]
            own = [words[k] for k in chosen]
            found = self.finder.matches(own)
            sizes = np.array([len(w) + 1 for w in own])
            if sizes[-1] > PART_LETTERS + 1:
                logs = _forward_logs(own, found, self.scaled[found[3]], int(self.finder.lengths.max()))
            else:
                logs = np.log(_forward(own, found, self.scaled[found[3]])[sizes, np.arange(len(own))])
            out[chosen] = logs - NATS_PER_LETTER * sizes[:, None]
        return out

    def score(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Log-probability of each text under each language, and its number of words."""
        split = [LETTERS.findall(t.lower()) if t else [] for t in texts]
        words, counts = [w for own in split for w in own], [len(own) for own in split]
        new = {w for w in words if w not in self.known}
        if len(self.table) + len(new) > CACHED_WORDS:
            self.known.clear()
            self.table, new = np.empty((0, self.languages)), set(words)
        long = [w for w in new if len(w) > PART_LETTERS]
        for group in filter(None, ([w for w in new if len(w) <= PART_LETTERS], long)):
            self.known.update(zip(group, range(len(self.table), len(self.table) + len(group))))
            self.table = np.concatenate([self.table, self._word_scores(group)])
        rows = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        for w in long:
            del self.known[w]
        sums = np.concatenate([np.zeros((1, self.languages)), np.cumsum(self.table[rows], axis=0)])
        ends = np.cumsum(counts)
        return sums[ends] - sums[ends - counts], np.array(counts)


def _labelled_word_counts(docs: DataFrame, texts_per_language: int) -> DataFrame:
    """How often each word occurs in the sampled texts of each language: ``lang, word, count``.
    Copies of a text count once."""
    labelled = docs.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text")
    sizes = dict(labelled.groupBy("lang").agg(F.count_distinct(F.xxhash64("text"))).collect())
    if not sizes:
        return docs.sparkSession.createDataFrame([], "lang string, word string, count long")
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, texts_per_language / n))])
    place = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000
    words = F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}[\p{L}\p{M}]*"), F.lit(0)))
    return (labelled.where(place < share[F.col("lang")]).distinct().select("lang", words.alias("word"))
            .groupBy("lang", "word").count())


def train_language_model(
    docs: DataFrame, vocabulary_path: str, texts_per_language: int = 500, rounds: int = 2
) -> LanguageModel:
    """Learn piece probabilities from ``text`` and non-null ``lang``.

    Learns from a sample, chosen by a hash of the text, of about
    ``texts_per_language`` distinct texts of each language. The driver holds one number
    per piece and language. Without labelled texts the model has no languages.
    """
    spark = docs.sparkSession
    counts = write_table(_labelled_word_counts(docs, texts_per_language), table_path(spark, "language-words"))
    languages = sorted(r["lang"] for r in counts.select("lang").distinct().collect())
    finder = load_finder(vocabulary_path)
    probabilities = np.repeat(finder.start[:, None], max(1, len(languages)), axis=1)
    number = {k: i for i, k in enumerate(languages)}

    for _ in range(rounds if languages else 0):
        current = spark.sparkContext.broadcast(probabilities)

        def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own = load_finder(vocabulary_path)
            scale = np.exp(NATS_PER_LETTER * own.lengths)
            total = np.zeros((len(own.lengths), len(number)))
            for batch in batches:
                rows = [(p, number[k], n) for w, k, n in zip(*(batch.column(c).to_pylist() for c in (
                    "word", "lang", "count"))) for p in parts(w)]
                if not rows:
                    continue
                words, langs, times = [r[0] for r in rows], np.array([r[1] for r in rows]), [r[2] for r in rows]
                word, begin, end, piece = found = own.matches(words)
                weight = (current.value[piece, langs[word]] * scale[piece])[:, None]
                ahead = _forward(words, found, weight)[:, :, 0]
                # Backward sums: the same from the words' ends.
                sizes = np.array([len(w) + 1 for w in words])
                behind = np.zeros_like(ahead)
                behind[sizes, np.arange(len(words))] = 1.0
                for at in range(len(behind) - 1, 0, -1):
                    rows_at = slice(*np.searchsorted(end, [at, at + 1]))
                    np.add.at(behind, (begin[rows_at], word[rows_at]),
                              behind[at, word[rows_at]] * weight[rows_at, 0])
                    behind[at - 1] += UNKNOWN_LETTER * math.exp(NATS_PER_LETTER) * behind[at]
                whole = ahead[sizes, np.arange(len(words))]
                expected = (ahead[begin, word] * weight[:, 0] * behind[end, word] / whole[word]) * np.array(times)[word]
                np.add.at(total, (piece, langs[word]), expected)
            pieces, langs = np.nonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array(pieces), pa.array(langs), pa.array(total[pieces, langs])], names=["piece", "lang", "n"])

        sums = counts.mapInArrow(expect, "piece long, lang long, n double").groupBy("piece", "lang").agg(F.sum("n"))
        expected = np.zeros_like(probabilities)
        for piece, lang, n in sums.collect():
            expected[piece, lang] = n
        # One more occurrence of the whole vocabulary, spread by general frequency, keeps every piece possible.
        expected += finder.start[:, None]
        probabilities = expected / expected.sum(axis=0)
    return LanguageModel(languages, probabilities, vocabulary_path)


def identify_language(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score``, the probability of that language given the whole text.

    Languages count as equally likely beforehand; ties go to the first in
    order. A null text or one without letters is ``und`` with score 0, as is
    every text under a model without languages.
    """
    keep, schema = schema_with(docs, {"lang_pred": T.StringType(), "score": T.DoubleType()})
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages = shared.value.languages
        scorer = LanguageScorer(shared.value) if languages else None
        for batch in text_slices(batches, text_col, 4_000_000):
            names, scores = [UNDETERMINED] * batch.num_rows, np.zeros(batch.num_rows)
            if scorer:
                logs, words = scorer.score(batch.column(text_col).to_pylist())
                best = logs.argmax(axis=1)
                sure = 1 / np.exp(logs - logs.max(axis=1, keepdims=True)).sum(axis=1)
                names = [languages[b] if n else UNDETERMINED for b, n in zip(best, words)]
                scores = np.where(words > 0, sure, 0.0)
            yield replace_columns(batch, keep, {"lang_pred": pa.array(names), "score": pa.array(scores)})

    return docs.mapInArrow(run, schema)
