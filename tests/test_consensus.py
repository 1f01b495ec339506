"""Annotator consensus against a plain implementation and planted error rates. All judgements are made up."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from patchlearn.config import CLASS_NAMES
from patchlearn.operators.consensus import annotator_consensus
from patchlearn.plans import labels

JUDGEMENTS = "patch_id long, annotator string, label string"


def by_hand(rows):
    patches = {}
    for p, a, label in rows:
        patches.setdefault(p, []).append((a, label))
    n = Counter(a for _, a, _ in rows)
    chance = {p: {c: sum(v == c for _, v in js) / len(js) for c in CLASS_NAMES} for p, js in patches.items()}
    while True:
        e = {a: (1 + sum(1 - chance[p][v] for p, b, v in rows if b == a)) / (10 + n[a]) for a in n}
        new = {}
        for p, js in patches.items():
            odds = {c: math.prod(1 - e[a] if v == c else e[a] / 4 for a, v in js) for c in CLASS_NAMES}
            new[p] = {c: o / sum(odds.values()) for c, o in odds.items()}
        change = max(abs(new[p][c] - chance[p][c]) for p in new for c in CLASS_NAMES)
        chance = new
        if change <= 1e-9:
            return chance, e, {p: len(js) for p, js in patches.items()}


def test_consensus_equals_a_plain_implementation(spark):
    rng = random.Random(11)
    planted = {f"annotator {i}": rate for i, rate in enumerate([0.02, 0.05, 0.1, 0.3, 0.6])}
    rows = []
    for p in range(400):
        truth = rng.choice(CLASS_NAMES)
        for a in rng.choices(list(planted), k=rng.choice([1, 2, 3, 5])):
            wrong = rng.choice([c for c in CLASS_NAMES if c != truth])
            rows.append((p, a, wrong if rng.random() < planted[a] else truth))
    found, rates = annotator_consensus(spark.createDataFrame(rows, JUDGEMENTS), CLASS_NAMES)
    chance, errors, judgements = by_hand(rows)
    got = {r.patch_id: r for r in found.collect()}
    assert set(got) == set(chance)
    for p, r in got.items():
        best = min(c for c in CLASS_NAMES if chance[p][c] >= max(chance[p].values()) - 1e-6)
        assert (r.label, r.judgements) == (best, judgements[p])
        assert r.probability == pytest.approx(chance[p][best], abs=1e-7)
    for r in rates.collect():
        assert r.error_rate == pytest.approx(errors[r.annotator], abs=1e-7)
        assert r.error_rate == pytest.approx(planted[r.annotator], abs=0.1)


def test_job_labels_every_judged_patch(spark, sf001, odd):
    for folder in (sf001, odd):
        found = labels.annotator_consensus(spark, folder)
        merged = labels.merged_labels(spark, folder)
        assert found.select("patch_id", "judgements").exceptAll(merged.select("patch_id", "judgements")).count() == 0
        assert found.count() == merged.count()


def test_no_judgements(spark):
    found, rates = annotator_consensus(spark.createDataFrame([], JUDGEMENTS), CLASS_NAMES)
    assert found.count() == rates.count() == 0
