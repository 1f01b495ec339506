"""Long runs of letters, and benchmarks larger than one index. All texts are made up."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from patchlearn.llm import benchmark_leaks, language
from patchlearn.llm.queries import PIECES, tokenizer_file
from patchlearn.llm.token_counts import WORD_START


def test_long_runs_sum_over_all_segmentations():
    finder = language.load_finder(tokenizer_file(PIECES))
    rng = np.random.default_rng(0)
    chances = np.column_stack([finder.start, rng.permutation(finder.start)])
    scorer = language.LanguageScorer(language.LanguageModel(["a", "b"], chances, tokenizer_file(PIECES)))
    letters = random.Random(1)
    for size in (39, 40, 41, 57, 400, 3000):
        word = "".join(letters.choice("etaoinshrdlu") for _ in range(size))
        # Plainly: the logarithm of the sum for every prefix, letter by letter.
        marked, want = WORD_START + word, np.zeros((size + 2, 2))
        pieces: dict[int, list] = {}
        for last, piece in finder.automaton.iter(marked):
            pieces.setdefault(last + 1, []).append(piece)
        for at in range(1, size + 2):
            ways = [want[at - 1] + math.log(language.UNKNOWN_LETTER)]
            ways += [want[at - finder.lengths[p]] + np.log(chances[p]) for p in pieces.get(at, [])]
            want[at] = np.logaddexp.reduce(ways, axis=0)
        got, _ = scorer.score([word, f"{word} {word}"])
        assert got[0] == pytest.approx(want[-1], rel=1e-9)
        assert got[1] == pytest.approx(2 * want[-1], rel=1e-9)


def test_very_long_runs_are_not_remembered():
    model = language.LanguageModel(["a"], language.load_finder(tokenizer_file(PIECES)).start[:, None], tokenizer_file(PIECES))
    scorer = language.LanguageScorer(model)
    scorer.score(["long" * 20_000 + " short"])
    assert set(scorer.known) == {"short"}


def test_a_benchmark_in_parts_finds_the_same(spark, monkeypatch):
    rng = random.Random(8)
    items = [(i, " ".join(f"w{rng.randrange(3000)}" for _ in range(30)) + f"\nanswer{i} is here {i}") for i in range(60)]
    docs = [(i, " ".join([f"w{rng.randrange(3000)}" for _ in range(50)] + [items[j][1] for j in rng.sample(range(60), i % 3)]))
            for i in range(40)] + [(40, None), (41, ""), (42, items[3][1]), (43, items[3][1])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    given = spark.createDataFrame([(*d, "x", "y", "z") for d in docs],
                                  "doc_id long, text string, leaks string, _digest string, _leaks string")

    def leaks():
        return {r.doc_id: [x.item_id for x in r.leaks] for r in benchmark_leaks.find_leaks(given, benchmark).collect()}

    whole = leaks()
    assert whole[42] == whole[43] == [3] and whole[40] == whole[41] == []
    assert all(len(whole[i]) == i % 3 for i in range(40))
    monkeypatch.setattr(benchmark_leaks, "ITEMS_PER_PART", 7)
    assert leaks() == whole
