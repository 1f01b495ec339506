"""The filter audit against filtering the documents again for every order. All texts are made up."""

from __future__ import annotations

import random
import re
from itertools import permutations

from patchlearn.llm import filter_audit
from patchlearn.llm.queries import filter_interactions
from tests.llm.tables import data_folder

# Clashing names: columns that the audit itself adds.
DOCS = "doc_id long, text string, lang string, failed string, part int, rows long, step string"
LABELS = "doc_id long, quality int, toxic int"


def texts(rng):
    plain = " ".join(f"word{i}" for i in range(120))
    shapes = [None, "", " \n\t", plain, plain + " #", plain.upper(), "same " * 150, "WORD " * 20 + "$", "a\x0bb\x0cc\rd",
              "é\x85ü\xa0ß " * 60, " ".join(f"w{i % 80}" for i in range(100)), " ".join(f"w{i % 79}" for i in range(100)),
              "A" + "b" * 9, "AA" + "b" * 9, "x" * 300_000]
    return shapes + [" ".join(rng.choice(["A", "b", f"c{rng.randrange(300)}", "|"][:rng.randrange(2, 5)])
                              for _ in range(rng.randrange(90, 140))) for _ in range(40)]


def by_hand(rows, labels):
    """Apply every order of the filters to the rows themselves."""
    kinds = {i: (q == 1, t == 1) for i, q, t in labels}
    fails, seen = {}, set()
    for i, text, lang in sorted(rows, key=lambda r: r[0]):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails[i] = {name for name, failed in zip("ABCDE", [
            len(words) < 100, 100 * len(set(words)) < 80 * len(words),
            100 * len(re.findall("[A-Z]", text)) > 10 * len(text), bool(re.search("[#$%&*|]", text)), text in seen]) if failed}
        seen.add(text)
    out, shapley = {}, {}
    for part in {lang or "" for _, _, lang in rows}:
        own = [i for i, _, lang in rows if (lang or "") == part]
        for order in permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                gone = [i for i in left if name in fails[i]]
                left = [i for i in left if name not in fails[i]]
                out[part, "".join(order), step] = [
                    len(left), len(gone), sum(name in fails[i] for i in own) - len(gone),
                    sum(fails[i] == {name} for i in own),
                    *[sum(kinds.get(i, (False, False))[k] for i in gone) for k in (0, 1)]]
                shapley[part, name] = shapley.get((part, name), 0) + len(gone)
    return {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def test_audit_equals_filtering_in_every_order(spark, tmp_path):
    rng = random.Random(3)
    some = texts(rng)
    rows = [(i, some[i] if i < len(some) else rng.choice(some), rng.choice(["en", "de", "", None])) for i in range(200)]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i in range(0, 260, 2)]
    folder = data_folder(spark, tmp_path, documents=([(*r, "f", 1, 2, "s") for r in rows], DOCS), labels=(labels, LABELS))
    got = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in filter_interactions(spark, folder).collect()}
    want = by_hand(rows, labels)
    assert len(got) == 3 * 600
    assert got == want


def test_no_documents_give_no_rows(spark, tmp_path):
    folder = data_folder(spark, tmp_path, documents=([], DOCS), labels=([], LABELS))
    assert filter_interactions(spark, folder).count() == 0


def test_edges_count_every_order():
    edges = filter_audit.lattice(4)
    # Each order takes one edge at every level of the lattice.
    for level in range(4):
        assert sum(n for before, _, n in edges if before.bit_count() == level) == 24


def test_rows_without_an_id_come_last(spark):
    docs = spark.createDataFrame([(None, "same"), (None, "same"), (4, "same"), (None, "alone")], "doc_id long, text string")
    copies = filter_audit.count_failures(filter_audit.measure_rules(docs), []).where("failed >= 16").groupBy().sum("rows").first()[0]
    assert copies == 2
