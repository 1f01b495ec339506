"""Finding benchmark items in training documents.

The index is built over the benchmark, which is small, and the corpus is the
stream of queries: every passage of every document asks which items it scores
high on. BM25 scores are given as a share of the item's score on itself.

Items are grouped in blocks, and the index keeps each term's highest share in
each block. The sum of those over a passage's terms bounds the score of every
item in the block, so almost all blocks are passed over without looking at an
item. What remains is scored exactly, and items above the threshold are
checked word for word: the question and the answer must both be there. Long
parts are compared by their five-word runs. One changed word breaks five runs,
so short parts are compared by their single words, each at its place.

Ordinary text may contain a short item by chance. How likely that is depends on
the item's words: each carries as many bits as it is rare in the documents, and
a match counts once the words found carry enough of them.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patchlearn.llm.words import CACHED_WORDS, WordCache, chunks, replace_columns, schema_with, text_slices
from patchlearn.session import table_path, write_table

K1, B = 1.2, 0.75
# A passage is two neighbouring halves, so any run of HALF words lies within one.
HALF = 64
ITEMS_PER_BLOCK = 4
SHINGLE = 5
# From this many words on, half of a part's runs outlast a changed word.
LONG_PART = 3 * SHINGLE - 1
# Items indexed at once. A larger benchmark is searched part by part.
ITEMS_PER_PART = 2_000
# In word frequencies, each benchmark word counts as found once in so many words of other text.
PRIOR_WORDS = 10_000
_EDGES = re.compile(r"^[\W_]+|[\W_]+$")

LEAK = (T.StructType().add("item_id", "long").add("score", "double")
        .add("question_overlap", "double").add("answer_overlap", "double"))

LEAKS = pa.list_(pa.struct([("item_id", pa.int64()), *[(name, pa.float64()) for name in LEAK.names[1:]]]))


@dataclass(frozen=True)
class LeakRules:
    """``min_score``: BM25 share of the item's own score that a passage needs.
    ``min_overlap``: share of the question, and of the answer, that must be
    found: of the five-word runs, or of the words in parts under 14 words. An
    item without an answer of two words or more is one part. ``min_bits``: what
    the words of a copy must carry when it is word for word; a word that makes up
    a thousandth of all text carries ten bits. ``changed_bits``: what the words
    found must carry in any other copy. Items of fewer than ``min_bits``, such as
    mere phrases, are part of ordinary text and never found."""

    min_score: float = 0.6
    min_overlap: float = 0.5
    min_bits: float = 40.0
    changed_bits: float = 80.0


def plain_word(chunk: str) -> str:
    """A word in lower case without punctuation around it; empty for bare punctuation."""
    word = chunk.lower()
    return word if word.isalnum() else _EDGES.sub("", word)


def split_item(text: str) -> tuple[list[str], int]:
    """An item's words, and where its answer begins: the last line or, in one line, the last sentence."""
    question, line, answer = text.rstrip().rpartition("\n")
    if not line:
        question, _, answer = re.sub(r"([.!?:])\s+", "\\1\n", text.rstrip()).rpartition("\n")
    before = [w for w in map(plain_word, chunks(question)) if w]
    return before + [w for w in map(plain_word, chunks(answer)) if w], len(before)


def _runs(words: list[int]) -> set[tuple[int, ...]]:
    return set(zip(*(words[k:] for k in range(SHINGLE))))


def _overlap(near: list[int], words: list[int], begin: int, end: int) -> float:
    """Share of ``words[begin:end]`` found in the text ``near``."""
    own = _runs(words[begin:end])
    found = len(own & _runs(near)) / len(own) if own else 0.0
    if end - begin >= LONG_PART or found == 1:
        return found
    # The part lies where most of its words and their neighbours in the item are in line with the text.
    first = max(0, begin - LONG_PART)
    item = np.array(words[first:end + LONG_PART])
    place, word = np.nonzero(np.array(near)[:, None] == item)
    if not len(place):
        return found
    shift = int(np.bincount(place - word + len(item)).argmax()) - len(item) - first
    # One word more or less before it moves a word by one place.
    there = sum(words[k] in near[max(0, k + shift - 1):max(0, k + shift + 2)] for k in range(begin, end))
    return max(found, there / (end - begin))


class ItemIndex:
    """Inverted index of benchmark items: blocks of items with each term's highest share."""

    def __init__(self, items: list[tuple[int, str]], rules: LeakRules, counts: Mapping[str, int] | None = None):
        """``counts``: how often each word of the items is in the documents; under "", the number of all words."""
        self.rules, counts = rules, counts or {}
        everything = counts.get("", 0) + PRIOR_WORDS

        def bits(words: list[str]) -> float:
            return sum(np.log2(everything / (counts.get(w, 0) + 1)) for w in words)

        parsed = [p for p in ((i, *split_item(text)) for i, text in items) if bits(p[1]) >= rules.min_bits]
        self.terms: dict[str, int] = {}
        self.items = [(i, [self.terms.setdefault(w, len(self.terms)) for w in words], answer)
                      for i, words, answer in parsed]
        self.parts = [self._parts(len(words), answer) for _, words, answer in self.items]
        self.bits = [(bits(words), *[bits(words[a:b]) for a, b in parts])
                     for (_, words, _), parts in zip(parsed, self.parts)]
        # Long items are indexed by pieces of HALF words, so that a passage can hold a piece whole.
        self.pieces = [(n, Counter(words[a:a + HALF])) for n, (_, words, _) in enumerate(self.items)
                       for a in range(0, max(1, len(words) - HALF // 2), HALF)]
        self.words = WordCache(self._term)
        self._weigh()

    @staticmethod
    def _parts(size: int, answer: int) -> list[tuple[int, int]]:
        """Where the question and the answer begin and end. A part of one word can't be told
        from a changed word, so such an item is one part."""
        return [(0, answer), (answer, size)] if min(answer, size - answer) > 1 else [(0, size)] * 2

    def _term(self, chunk: str) -> int:
        """Term number of a word; -1 for words in no item, -2 for bare punctuation."""
        word = plain_word(chunk)
        return self.terms.get(word, -1) if word else -2

    def _weigh(self) -> None:
        n = len(self.pieces)
        frequency = Counter(t for _, words in self.pieces for t in words)
        mean = sum(sum(words.values()) for _, words in self.pieces) / max(1, n)
        self.shares: list[dict[int, float]] = []
        highest: dict[tuple[int, int], float] = {}
        for p, (_, words) in enumerate(self.pieces):
            norm = K1 * (1 - B + B * sum(words.values()) / mean)
            own = {t: np.log1p((n - frequency[t] + 0.5) / (frequency[t] + 0.5)) * f * (K1 + 1) / (f + norm)
                   for t, f in words.items()}
            total = sum(own.values())
            self.shares.append({t: s / total for t, s in own.items()})
            for t, s in self.shares[-1].items():
                key = t, p // ITEMS_PER_BLOCK
                highest[key] = max(highest.get(key, 0.0), s)
        # Postings of each term, (block, highest share), end to end.
        keys = sorted(highest)
        self.block = np.array([b for _, b in keys], np.int64)
        self.bound = np.array([highest[k] for k in keys])
        self.first = np.searchsorted(np.array([t for t, _ in keys], np.int64), np.arange(len(self.terms) + 1))
        self.blocks = -(-n // ITEMS_PER_BLOCK)

    def _open_blocks(self, terms: np.ndarray) -> list[tuple[int, int]]:
        """(half, block) where the bounds of the passage starting at that half reach the threshold."""
        halves = -(-len(terms) // HALF)
        position = np.flatnonzero(terms >= 0)
        half, term = np.divmod(np.unique(position // HALF * len(self.terms) + terms[position]), len(self.terms))
        found, step = [], max(2, 4_000_000 // max(1, self.blocks))
        for a in range(0, halves, step):
            rows = slice(*np.searchsorted(half, [a, a + step + 1]))
            counts = self.first[term[rows] + 1] - self.first[term[rows]]
            ends = np.cumsum(counts)
            posting = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.first[term[rows]] - ends + counts, counts)
            key = np.repeat(half[rows] - a, counts) * self.blocks + self.block[posting]
            sums = np.bincount(key, self.bound[posting], (step + 1) * self.blocks).reshape(-1, self.blocks)
            passages = sums[:-1] + sums[1:]
            found += [(a + int(h), int(b)) for h, b in np.argwhere(passages >= self.rules.min_score)]
        return found

    def search(self, texts: list[str | None]) -> list[list[dict]]:
        """The leaked items of each text, by item id."""
        rows, lengths = [], []
        for text in texts:
            terms = np.fromiter(map(self.words.__getitem__, chunks(text or "")), np.int64)
            terms = terms[terms > -2]
            # Texts are searched end to end; a gap of one passage keeps them apart.
            padded = np.full((-(-len(terms) // HALF) + 1) * HALF, -1)
            padded[:len(terms)] = terms
            rows.append(padded)
            lengths.append(len(padded))
        out: list[dict[int, dict]] = [{} for _ in texts]
        if not self.pieces or not rows:
            return [[] for _ in texts]
        joined, ends = np.concatenate(rows), np.cumsum(lengths)
        passage, held = -1, set()
        for half, block in self._open_blocks(joined):
            if half != passage:
                passage, held = half, set(joined[half * HALF:(half + 2) * HALF].tolist())
            row = int(np.searchsorted(ends, half * HALF, "right"))
            for p in range(block * ITEMS_PER_BLOCK, min(len(self.pieces), (block + 1) * ITEMS_PER_BLOCK)):
                score = sum(share for t, share in self.shares[p].items() if t in held)
                if score >= self.rules.min_score:
                    self._verify(rows[row], half * HALF - int(ends[row] - lengths[row]), self.pieces[p][0], score, out[row])
        return [[found[i] for i in sorted(found)] for found in out]

    def _verify(self, terms: np.ndarray, start: int, n: int, score: float, found: dict[int, dict]) -> None:
        item, words, _ = self.items[n]
        near = terms[max(0, start - len(words)):start + 2 * HALF + len(words)].tolist()
        question, answer = (_overlap(near, words, *part) for part in self.parts[n])
        if min(question, answer) < self.rules.min_overlap:
            return
        whole, of_question, of_answer = self.bits[n]
        carried = whole * (question * of_question + answer * of_answer) / (of_question + of_answer)
        if carried >= self.rules.changed_bits or any(near[k:k + len(words)] == words for k in range(len(near))):
            old = found.get(n)
            if old is None or (old["question_overlap"] + old["answer_overlap"], old["score"]) < (question + answer, score):
                found[n] = {"item_id": item, "score": score, "question_overlap": question, "answer_overlap": answer}


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules(), text_col: str = "text"
) -> DataFrame:
    """Add ``leaks``: the items of ``benchmark`` (``item_id``, ``text``) that a document contains.

    Each leak has the item's id, the best passage's score and the overlaps.
    Null and empty texts, and an empty benchmark, give empty lists. Null items
    and mere phrases are ignored; repeated items are found once each. The documents
    are read twice: first to count the benchmark's words in them. The index is
    shared with all tasks in parts of about 2,000 items, so its size does not
    depend on the benchmark's; each part reads the documents anew, in tasks of
    its own.
    """
    keep, schema = schema_with(docs, {"leaks": T.ArrayType(LEAK)})
    items = benchmark.where("text IS NOT NULL").select(F.col("item_id").cast("long"), "text")
    parts = max(1, -(-items.count() // ITEMS_PER_PART))
    if parts == 1:
        return docs.mapInArrow(_searcher(docs, items, keep, rules, text_col), schema)
    # Each part finds the few texts with leaks, and every document looks its text up among them.
    text, found = docs.select(text_col), None
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part)
        leaky = text.mapInArrow(_searcher(text, own, [text_col], rules, text_col), T.StructType(
            [text.schema[text_col], schema["leaks"]])).where(F.size("leaks") > 0)
        hits = write_table(leaky.select(F.sha2(text_col, 256).alias("_digest"), "leaks").distinct(),
                           table_path(docs.sparkSession, "leaky-texts"))
        found = hits if found is None else found.union(hits)
    by_text = found.groupBy("_digest").agg(F.array_sort(F.flatten(F.collect_list("leaks"))).alias("_leaks"))
    none = F.array().cast(schema["leaks"].dataType)
    return docs.join(by_text, F.sha2(docs[text_col], 256) == by_text["_digest"], "left").select(
        *[docs[c] for c in keep], F.coalesce(by_text["_leaks"], none).alias("leaks"))


def count_words(docs: DataFrame, words: set[str], text_col: str) -> dict[str, int]:
    """How often each of ``words`` is in the documents; under "", the number of all their words.

    Punctuation that stands alone counts as a word of the documents.
    """
    shared = docs.sparkSession.sparkContext.broadcast(sorted(words))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, seen = Counter({"": 0}), Counter()

        def settle() -> None:
            for chunk, n in seen.items():
                if (word := plain_word(chunk)) in wanted:
                    counts[word] += n
            counts[""] += seen.total()
            seen.clear()

        wanted = set(shared.value)
        for batch in text_slices(batches, text_col):
            for text in batch.column(text_col).to_pylist():
                seen.update(chunks(text or ""))
            if len(seen) > CACHED_WORDS:
                settle()
        settle()
        yield pa.RecordBatch.from_arrays(
            [pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], names=["word", "n"])

    rows = docs.select(text_col).mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {r.word: r.n for r in rows.collect()}


def _searcher(docs: DataFrame, items: DataFrame, keep: list[str], rules: LeakRules, text_col: str):
    """Adds to batches of documents the leaks of ``items``, which reach the tasks as one index."""
    given = [tuple(r) for r in sorted(items.collect(), key=lambda r: (r[0] is None, r))]
    counts = count_words(docs, {w for _, text in given for w in split_item(text)[0]}, text_col) if given else {}
    shared = items.sparkSession.sparkContext.broadcast((given, counts))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = ItemIndex(shared.value[0], rules, shared.value[1])
        for batch in text_slices(batches, text_col):
            leaks = index.search(batch.column(text_col).to_pylist())
            yield replace_columns(batch, keep, {"leaks": pa.array(leaks, LEAKS)})

    return run
