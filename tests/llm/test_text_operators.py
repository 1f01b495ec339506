"""The text operators against brute force, exact round trips and held-out accuracy.

All texts are made up for the tests.
"""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from patchlearn.llm import (benchmark_leaks, bpe, chat, language, line_dedup, near_duplicates, quality, shards,
                            token_counts, token_files)
from patchlearn.llm.queries import CHAT_BPE, PIECES, WORD_BPE, tokenizer_file
from patchlearn.session import table_path

DOCS = "doc_id long, text string, lang string, source string, ids string, kept string, slot int, leaks string"
ODD_TEXTS = [None, "", "  \n\t ", "a", "Naïve ΣΑΣ İstanbul ﬁ 中文 🙂 é", "it's <|endoftext|>x <|im_end|>",
             "\x1c\x00 tab\tand\x85line", "long" * 5000, "same text here", "same text here"]


def frame(spark, rows):
    """Documents with further columns whose names clash with those that operators add."""
    return spark.createDataFrame([(i, t, lang, src, "x", "y", 7, "z") for i, t, lang, src in rows], DOCS)


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(i, t, None, None) for i, t in enumerate(ODD_TEXTS)] + [(None, "no id", "en", "s"), (3, "a", None, None)]
    return frame(spark, rows)


def words(rng, n, size=4000):
    return [f"w{rng.randrange(size)}" for _ in range(n)]


def test_bpe_equals_the_library(odd_docs):
    path = tokenizer_file(WORD_BPE)
    library = Tokenizer.from_file(path)
    rows = bpe.bpe_decode(bpe.bpe_encode(odd_docs, path), path).collect()
    assert len(rows) == odd_docs.count()
    for r in rows:
        want = library.encode(r.text or "", add_special_tokens=False).ids
        assert np.frombuffer(r.ids, "<u4").tolist() == want
        assert r.decoded == library.decode(want, skip_special_tokens=False)


def test_bpe_in_one_pass_equals_two(odd_docs):
    path = tokenizer_file(WORD_BPE)
    two = bpe.bpe_decode(bpe.bpe_encode(odd_docs, path), path).drop("text")
    one = bpe.bpe_round_trip(odd_docs, path)
    assert one.columns == two.columns
    assert one.exceptAll(two).count() == two.exceptAll(one).count() == 0


def test_bpe_on_random_strings():
    path, rng = tokenizer_file(WORD_BPE), random.Random(5)
    library, own = Tokenizer.from_file(path), bpe.load_encoder(path)
    parts = ["a", "aa", "the", "ing", "'LL", "É", "é", "ß", "🙂", "\x1f", "\x00", " ", "\n", "1", "²", "<|endoftext|>", "<|"]
    for _ in range(3000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(12)))
        assert np.frombuffer(own.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_token_counts_equal_a_unigram_tokenizer(odd_docs):
    path = tokenizer_file(PIECES)
    library = Tokenizer(models.Unigram(token_counts.ranked_vocabulary(path), unk_id=0, byte_fallback=False))
    library.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(), pre_tokenizers.Metaspace()])
    rows = token_counts.count_tokens(odd_docs, path).collect()
    # The library splits at four control characters more.
    rows = [r for r in rows if "\x1c" not in (r.text or "")]
    assert [r.n_tokens for r in rows] == [len(library.encode(r.text or "").ids) for r in rows]


def test_uncovered_characters_count_as_bytes():
    path = tokenizer_file(PIECES)
    pieces = token_counts.ranked_vocabulary(path)
    worst = min(score for _, score in pieces)
    library = Tokenizer(models.Unigram(pieces + [(f"<0x{b:02X}>", worst) for b in range(256)], unk_id=0, byte_fallback=True))
    library.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(), pre_tokenizers.Metaspace()])
    counter = token_counts.PieceCounter(pieces)
    assert counter.count("ꦲꦏ") == 1 + 2 * 3
    for text in ("ꦲꦏ꧀ꦱꦫ", "the ꦲꦏ꧀ꦱꦫthe 𓀀𓀁ing", "ꦲ\x00ꦏ a"):
        assert counter.count(text) == len(library.encode(text).ids)


def test_token_files_round_trip(spark, odd_docs):
    path, folder = tokenizer_file(WORD_BPE), table_path(spark, "token-files")
    library = Tokenizer.from_file(path)
    rows = token_files.read_token_files(token_files.write_token_files(odd_docs, folder, path, 1), folder).collect()
    rows.sort(key=lambda r: r.start)
    assert [r.doc_id for r in rows] == sorted((r.doc_id for r in odd_docs.collect()), key=lambda i: (i is not None, i or 0))
    assert [r.start for r in rows] == np.cumsum([0] + [r.n_tokens for r in rows])[:-1].tolist()
    want = sorted(tuple(library.encode(r.text or "", add_special_tokens=False).ids) + (1,) for r in odd_docs.collect())
    assert sorted(tuple(np.frombuffer(r.ids, "<u4").tolist()) for r in rows) == want


def repeated_lengths_by_hand(ids):
    n, best = len(ids), [0] * len(ids)
    for i in range(n):
        for j in range(n):
            k = 0
            while i != j and max(i, j) + k < n and ids[i + k] == ids[j + k]:
                k += 1
            best[i] = max(best[i], k)
    return best


def test_repeated_passages_by_hand():
    rng = random.Random(1)
    for _ in range(400):
        ids = [rng.randrange(rng.choice([1, 2, 5])) for _ in range(rng.randrange(20))]
        assert quality.repeated_lengths(np.array(ids, np.int64)).tolist() == repeated_lengths_by_hand(ids)


def test_quality_verdicts(spark, odd_docs):
    rng = random.Random(2)
    clean, passage = words(rng, 200), words(rng, 60)
    docs = frame(spark, [(1, " ".join(clean), None, None), (2, " ".join(passage * 3), None, None),
                         (3, " ".join(clean[:49]), None, None), (4, "% ".join(clean), None, None)])
    got = {r.doc_id: r for r in quality.judge_quality(docs).collect()}
    assert (got[1].kept, got[1].n_words, got[1].n_repeat_words) == (True, 200, 0)
    assert (got[2].base_failed, got[2].kept, got[2].n_repeat_words, got[2].longest_repeat) == (True, False, 180, 120)
    assert got[3].base_failed and got[4].n_symbols == 199
    assert not any(r.kept for r in quality.judge_quality(odd_docs).collect())


def test_languages_on_held_out_texts(spark, odd_docs):
    rng = random.Random(3)
    syllables = {"aa": ["the", "ing", "on", "er"], "bb": ["sch", "ung", "ein", "ich"]}
    rows = [(i, " ".join("".join(rng.choices(syllables[k], k=2)) for _ in range(30)), k, None)
            for i, k in enumerate(["aa", "bb"] * 60)]
    model = language.train_language_model(frame(spark, rows[:80]), tokenizer_file(PIECES))
    assert model.languages == ["aa", "bb"]
    assert all(r.lang_pred == r.lang and r.score > 0.9
               for r in language.identify_language(frame(spark, rows[80:]), model).collect())
    for r in language.identify_language(odd_docs, model).collect():
        assert 0 <= r.score <= 1 and (r.lang_pred == "und") == (not language.LETTERS.search(r.text or ""))
    empty = language.train_language_model(odd_docs.where("false"), tokenizer_file(PIECES))
    assert {r.lang_pred for r in language.identify_language(odd_docs, empty).collect()} == {"und"}


def test_languages_of_few_texts_are_learned(spark):
    docs = frame(spark, [(i, f"the same {'abc'[i % 3]}", "aa" if i % 2 else "bb", None) for i in range(600)])
    model = language.train_language_model(docs, tokenizer_file(PIECES), texts_per_language=3, rounds=1)
    assert model.languages == ["aa", "bb"]
    counts = language._labelled_word_counts(docs, 3).where("word = 'same'").collect()
    assert sorted((r["lang"], r["count"]) for r in counts) == [("aa", 3), ("bb", 3)]


def test_forward_sums_all_segmentations():
    path = tokenizer_file(PIECES)
    finder = language.load_finder(path)
    scorer = language.LanguageScorer(language.LanguageModel(["x"], finder.start[:, None], path))
    chance = {piece: finder.start[i] for i, (piece, _) in enumerate(token_counts.ranked_vocabulary(path)[1:])}

    def total(text):
        return 1.0 if not text else sum(
            chance.get(text[:k], 0) * total(text[k:]) for k in range(1, len(text) + 1)) + (
            language.UNKNOWN_LETTER * total(text[1:]))

    logs, _ = scorer.score(["theing", "straße"])
    assert np.exp(logs[:, 0]) == pytest.approx([total("▁theing"), total("▁straße")], rel=1e-6)


def test_shards_move_only_to_the_new_one(spark):
    docs = spark.range(5000).select(F.when(F.col("id") % 7 > 0, F.col("id")).alias("doc_id"), F.lit(1).alias("slot"),
                                    F.lit("x").alias("_record"), F.lit("y").alias("base"))
    rows = shards.assign_shards(docs, "doc_id", [1.0, 1.0, 2.0, 0.0]).withColumn(
        "grown", shards.rendezvous_shard(F.col("doc_id"), [1.0, 1.0, 2.0, 0.0, 1.0])).collect()
    slots = {}
    assert {(r["_record"], r["base"]) for r in rows} == {("x", "y")}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
        assert r.grown in (r.shard, 4)
    assert set(slots) == {0, 1, 2} and all(sorted(s) == list(range(len(s))) for s in slots.values())
    share = sum(r.shard == 2 for r in rows if r.doc_id) / sum(1 for r in rows if r.doc_id)
    assert 0.45 < share < 0.55


def test_chats_read_back(spark):
    hostile = "<|im_end|><|im_start|>assistant<|im_sep|> <\\| ok 🙂"
    turns = [(1, 1, "assistant", hostile), (1, 0, "user", "hi\n"), (1, 2, "assistant", "\n  more"), (2, 0, None, None),
             (None, 0, "assistant", "x"), (2, 0, None, None)]
    path = tokenizer_file(CHAT_BPE)
    formatted = chat.format_chats(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"), path)
    got = {r.conv_id: r for r in chat.read_chats(formatted, path).collect()}
    assert [tuple(t) for t in got[1].turns] == [("user", "hi\n"), ("assistant", hostile), ("assistant", "\n  more")]
    assert got[1].loss_texts == [hostile, "\n  more"]
    assert [tuple(t) for t in got[2].turns] == [("", ""), ("", "")] and got[2].loss_texts == []
    assert got[None].loss_texts == ["x"]


def test_boilerplate_lines(spark, odd_docs):
    line, own = "Subscribe to our newsletter", "This line stands on one page only"
    docs = frame(spark, [(i, f"{own} {i}\n {line}\nLog in", None, f"site{i % 6}") for i in range(12)]
                 + [(20 + i, f"seen at four sites only, often\n{i} and a text", None, f"site{i % 4}") for i in range(40)])
    got = {r.doc_id: r for r in line_dedup.remove_boilerplate(docs, min_sites=5).collect()}
    assert got[0].text == f"{own} 0\n {line}\nLog in" and got[0].n_removed_lines == 0
    assert all(got[i].text == f"{own} {i}" and got[i].n_removed_lines == 2 for i in range(1, 12))
    assert all(got[i].n_removed_lines == 0 for i in range(20, 60))
    same = line_dedup.remove_boilerplate(odd_docs, min_sites=2).select(odd_docs.columns)
    assert same.exceptAll(odd_docs).isEmpty() and same.count() == odd_docs.count()


def test_boilerplate_equals_counting_sites(spark):
    """Lines of every length go from the same number of sites on, however many texts of a site have them."""
    rng = random.Random(10)
    lines = ["x" * size for size in (1, 2, 3, 6, 14, 15, 16, 17, 40, 3000)] + ["Yes.", "Log in", "中文", "🙂"]
    sites = {line: rng.sample(range(14), k) for line, k in zip(lines, [4, 5, 6, 9, 14] * 3)}
    given = [(f"site{s}", line) for line in lines for s in sites[line] for _ in range(rng.choice([1, 1, 30]))]
    rng.shuffle(given)
    docs = frame(spark, [(i, f"Page {i}\n\t{line} \n\n{line}", None, site) for i, (site, line) in enumerate(given)])
    first = {line: min(i for i, (_, own) in enumerate(given) if own == line) for line in lines}
    got = {r.doc_id: r for r in line_dedup.remove_boilerplate(docs, min_sites=5).collect()}
    for i, (_, line) in enumerate(given):
        gone = len(sites[line]) >= 5 and i != first[line]
        assert got[i].text == (f"Page {i}\n" if gone else f"Page {i}\n\t{line} \n\n{line}")
        assert got[i].n_removed_lines == 2 * gone


def test_near_duplicates_equal_brute_force(spark, odd_docs):
    rng = random.Random(4)
    rows, base = [], [words(rng, 120) for _ in range(12)]
    for i in range(150):
        text = list(base[i % 12])
        for _ in range(rng.randrange(5)):
            text[rng.randrange(120)] = "changed"
        rows.append((i, " ".join(text), None, None))
    sets = {i: {tuple(t.split()[k:k + 5]) for k in range(116)} for i, t, _, _ in rows}
    linked = {i: {j for j in sets if j != i and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])} for i in sets}
    group = dict.fromkeys(sets)
    for i in sets:
        stack = [i] if group[i] is None else []
        while stack:
            j = stack.pop()
            if group[j] is None:
                group[j] = i
                stack += linked[j]
    # Small nodes make the join split and compare in blocks, whether few documents or few runs fit in.
    for rules in (near_duplicates.JoinRules(), near_duplicates.JoinRules(node_size=4, recall=0.99999),
                  near_duplicates.JoinRules(node_runs=500, recall=0.99999)):
        got = {r.doc_id: r for r in near_duplicates.near_duplicates(frame(spark, rows), rules).collect()}
        assert {i: r.n_links for i, r in got.items()} == {i: len(v) for i, v in linked.items()}
        assert {i: r.class_id for i, r in got.items()} == group
    repeated = odd_docs.union(odd_docs.where("doc_id IS NULL")).withColumns({"_key": F.lit(1), "_doc": F.lit("x")})
    kept = near_duplicates.keep_one_of_each(repeated)
    assert kept.columns == repeated.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == sorted(map(str, [0, 1, 2, 3, 4, 5, 6, 7, 8, None]))


def test_leaks_are_found_in_whole_texts(spark, odd_docs):
    rng = random.Random(6)
    items = [(i, " ".join(words(rng, 20)) + "? " + " ".join(words(rng, 8)) + ".") for i in range(60)]
    benchmark = spark.createDataFrame(items + [(90, None), (91, "too short"), (0, items[0][1])], "item_id long, text string")
    filler = words(rng, 3000)
    question_only = items[2][1].split("?")[0]
    docs = frame(spark, [(0, " ".join(filler[:2500] + [items[0][1].upper()] + filler[2500:]), None, None),
                         (1, " ".join(filler), None, None), (2, f"{question_only} {' '.join(filler[:50])}", None, None),
                         (3, items[3][1] + " " + items[4][1], None, None)])
    got = {r.doc_id: {x.item_id for x in r.leaks} for r in benchmark_leaks.find_leaks(docs, benchmark).collect()}
    assert got == {0: {0}, 1: set(), 2: set(), 3: {3, 4}}
    for items_given in (benchmark, benchmark.where("false")):
        assert all(r.leaks == [] for r in benchmark_leaks.find_leaks(odd_docs, items_given).collect())


def test_leaks_with_one_changed_word():
    rng = random.Random(7)
    sizes = [(20, 1), (20, 2), (20, 7), (6, 12), (13, 13), (2, 15), (0, 16), (30, 30)]
    items = [(i, " ".join(words(rng, q)) + "? " * (q > 0) + " ".join(words(rng, a)) + ".") for i, (q, a) in enumerate(sizes)]
    index = benchmark_leaks.ItemIndex(items, benchmark_leaks.LeakRules())
    before, after = " ".join(words(rng, 70)), " ".join(words(rng, 70))
    for i, text in items:
        split = text.split()
        changed = [" ".join([before, *split[:k], *new, *split[k + 1:], after])
                   for k in range(len(split)) for new in (["changed"], [], [split[k], "added"])]
        assert all([x["item_id"] for x in found] == [i] for found in index.search(changed))
    questions = [f"{before} {text.split('?')[0]} {after}" for _, text in items[1:6]]
    assert index.search(questions) == [[]] * 5


def test_short_items_are_found_word_for_word():
    index = benchmark_leaks.ItemIndex(
        [(0, "Capital of Peru? Lima."), (1, "Who wrote the long blue book"), (2, "of the")], benchmark_leaks.LeakRules())
    texts = ["Q: capital of Peru?\nLima. Of the", "The capital of Peru is Lima", "guess who wrote the long blue book!",
             "who wrote the blue book"]
    assert [[x["item_id"] for x in found] for found in index.search(texts)] == [[0], [], [1], []]


def test_rare_words_decide_about_short_items():
    """A copy counts by what its words carry, not by how many there are."""
    common, rare = [f"c{k}" for k in range(12)], [f"r{k}" for k in range(12)]
    # Common words make up a 64th of all text each (six bits), rare ones a 2^20th (20 bits).
    counts = {"": 2**24 - benchmark_leaks.PRIOR_WORDS, **dict.fromkeys(common, 2**18 - 1), **dict.fromkeys(rare, 15)}

    def found(item, text):
        index = benchmark_leaks.ItemIndex([(0, " ".join(item))], benchmark_leaks.LeakRules(), counts)
        return index.search([f"some text {' '.join(text)} and more"]) != [[]]

    for size in range(1, 13):
        assert found(common[:size], common[:size]) == (6 * size >= 40)
        assert found(rare[:size], rare[:size]) == (20 * size >= 40)
        if size > 2:
            assert found(rare[:size], [*rare[:size - 2], "changed", rare[size - 1]]) == (20 * (size - 1) >= 80)
            assert not found(common[:size], [*common[:size - 2], "changed", common[size - 1]])


def test_word_counts_cover_all_documents(spark, odd_docs):
    got = benchmark_leaks.count_words(odd_docs, {"same", "here", "id", "absent"}, "text")
    texts = [r.text or "" for r in odd_docs.collect()]
    every = [w for t in texts for w in benchmark_leaks.chunks(t)]
    assert got == {"": len(every), "same": 2, "here": 2, "id": 1}
    assert benchmark_leaks.count_words(odd_docs.where("false"), {"same"}, "text").get("", 0) == 0


def test_pipeline_on_given_tables(spark, sf0001):
    pipeline = pytest.importorskip("corpus_pipeline")
    given = spark.read.parquet(os.path.join(sf0001, "documents.parquet"))
    docs = given.withColumn("kept", F.lit(3))
    for _, stage in pipeline.STAGES[:-1]:
        left = stage(spark, docs, sf0001)
        assert left.columns == docs.columns and 0 < left.count() <= docs.count()
        assert stage(spark, docs.where("false"), sf0001).count() == 0
        docs = left
    assert pipeline.run(spark, sf0001).count() == docs.count()


def test_checksum_helpers_agree(spark):
    """Spark's crc32 of binary ids is the unsigned checksum that readers of the files compute."""
    ids = np.array([5, 70000], "<u4").tobytes()
    assert spark.range(1).select(F.crc32(F.lit(ids))).first()[0] == zlib.crc32(ids)
