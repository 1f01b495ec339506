"""Near-duplicate documents by a chosen-path similarity join.

Two documents are linked when the sets of their five-word runs have a Jaccard
similarity of 0.8 or more. The join splits the collection recursively: in each
node it samples a few positions of the documents' min-hash signatures, and
documents that hold the same token there share a child node. Similar documents
keep meeting, others part quickly. Small nodes are compared pair by pair with
the whole sets. A pair can be parted by chance, so independent runs are
repeated until the target recall is reached.

Documents with equal sets are joined first and counted, so copies cost
nothing. A node's result is one row per document: how many documents it is
linked to and one member of its group there, never the pairs themselves.
"""

from __future__ import annotations

import hashlib
import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patchlearn.llm.components import connected_components
from patchlearn.llm.words import WordCache, chunks, text_slices
from patchlearn.session import table_path, write_table

SHINGLE = 5
SIGNATURE = 64
_RANDOM = np.random.default_rng(20240229)
_MULTIPLIERS = _RANDOM.integers(0, 1 << 63, SIGNATURE + SHINGLE, np.uint64) * np.uint64(2) + np.uint64(1)


@dataclass(frozen=True)
class JoinRules:
    """``similarity``: least Jaccard similarity of a link. ``branches``: positions sampled
    in each node. ``recall``: least probability of finding a link just at the limit.
    ``node_size``, ``node_runs``: nodes of up to so many documents, with up to so many
    five-word runs in all, are compared pair by pair. ``progress``: a
    node that kept more than this share of its parent is compared in blocks instead
    of being split again, as its documents are too alike to part."""

    similarity: float = 0.8
    branches: int = 2
    recall: float = 0.999
    node_size: int = 1000
    node_runs: int = 8_000_000
    progress: float = 0.7

    def runs(self) -> int:
        """Runs needed: a run loses a pair with probability f = (1 - s (1 - f)) ** branches at any depth."""
        lost = 0.0
        for _ in range(200):
            lost = (1 - self.similarity * (1 - lost)) ** self.branches
        return max(1, math.ceil(math.log(1 - self.recall) / math.log(lost)))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


class ShingleHasher:
    """Sets of five-word runs as sorted 64-bit hashes; case and white space don't count."""

    def __init__(self):
        self.words = WordCache(lambda word: xxhash.xxh3_64_intdigest(word.lower()))

    def shingles(self, text: str | None) -> np.ndarray:
        """The set of a text. A shorter text is one run; one without words has none."""
        words = np.fromiter(map(self.words.__getitem__, chunks(text or "")), np.uint64)
        runs = max(1, len(words) - SHINGLE + 1) if len(words) else 0
        total = np.zeros(runs, np.uint64)
        for k in range(min(SHINGLE, len(words))):
            total += _mixed(words[k:k + runs]) * _MULTIPLIERS[SIGNATURE + k]
        return np.unique(_mixed(total))


def min_hashes(shingles: np.ndarray) -> np.ndarray:
    """The signature of a set: for each of 64 hash functions, the least hash of a member."""
    least = np.full(SIGNATURE, np.iinfo(np.uint64).max)
    for a in range(0, len(shingles), 2048):
        hashes = np.multiply.outer(_MULTIPLIERS[:SIGNATURE], shingles[a:a + 2048])
        np.minimum(least, hashes.min(axis=1), out=least)
    return (least >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = ShingleHasher()
    for batch in text_slices(batches):
        sets, signatures, sizes = [], [], []
        for text in batch.column("text").to_pylist():
            shingles = hasher.shingles(text)
            sets.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None)
            signatures.append(min_hashes(shingles) if len(shingles) else None)
            sizes.append(len(shingles))
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"), batch.column("text_key"), pa.array(sets, pa.binary()),
            pa.array(signatures, pa.list_(pa.int32())), pa.array(sizes, pa.int64())],
            names=["doc_id", "text_key", "set", "signature", "runs"])


def _children(path: Column, branches: int) -> Column:
    """The child nodes of a document in a node: one for each distinct sampled position."""
    places = F.array_distinct(F.array(*[F.pmod(F.xxhash64(path, F.lit(b)), F.lit(SIGNATURE)) for b in range(branches)]))
    return F.explode(F.transform(places, lambda p: F.xxhash64(path, p, F.get("signature", p.cast("int")))))


def small_nodes(sets: DataFrame, rules: JoinRules) -> DataFrame:
    """Split ``sets`` (``set``, ``signature``, ``runs``) until all nodes are small: ``set``, ``path``.

    Every node is split twice at least: documents that share no more than a
    common phrase rarely meet twice, so their texts need not be compared.
    """
    spark = sets.sparkSession
    roots = F.explode(F.array(*[F.xxhash64(F.lit(r)) for r in range(rules.runs())]))
    nodes, above, found = sets.select("set", "signature", "runs", roots.alias("path")), F.lit(float("inf")), []
    for depth in itertools.count(1):
        own = write_table(nodes.select("set", "runs", _children(F.col("path"), rules.branches).alias("path"),
                                       above.alias("above")), table_path(spark, "join-nodes"))
        # How many times as large as may be compared at once.
        load = F.greatest(F.count("*") / rules.node_size, F.sum("runs") / rules.node_runs)
        sizes = own.groupBy("path").agg(
            F.count("*").alias("size"), load.alias("load"), F.max("above").alias("above")).where("size > 1")
        sizes = write_table(sizes, table_path(spark, "join-node-sizes"))
        small = (F.col("load") <= 1) & F.lit(depth > 1)
        dense = (F.col("load") > 1) & (F.col("size") > rules.progress * F.col("above"))
        found.append(own.select("set", "path").join(sizes.where(small), "path").select("set", "path"))
        if not sizes.where(dense).isEmpty():
            # Every two blocks of a dense node meet in a node of their own.
            blocks = F.ceil(2 * F.col("load")).cast("int")
            block = F.pmod(F.xxhash64("set"), blocks).cast("int")
            meetings = F.transform(F.sequence(F.lit(0), blocks - 1), lambda other: F.xxhash64(
                "path", F.least(block, other), F.greatest(block, other)))
            found.append(own.select("set", "path").join(sizes.where(dense), "path").select("set", F.explode(meetings).alias("path")))
        split = sizes.where(~small & ~dense)
        if split.isEmpty():
            break
        nodes = own.select("set", "path").join(split.select("path", "size"), "path").join(sets, "set")
        above = F.col("size").cast("double")
    out = found[0]
    for more in found[1:]:
        out = out.union(more)
    return out


def _without_repeats(nodes: DataFrame) -> DataFrame:
    """Of nodes with the same members, keep one."""
    members = nodes.groupBy("path").agg(
        F.count("*").alias("n"), F.bit_xor(F.xxhash64("set")).alias("x"),
        F.bit_xor(F.xxhash64(F.lit(1), "set")).alias("y"))
    kept = members.where("n > 1").groupBy("n", "x", "y").agg(F.min("path").alias("path")).select("path")
    return nodes.join(kept, "path")


def compare_node(sets: list[np.ndarray], copies: np.ndarray, paths: list[np.ndarray], path: int, similarity: float):
    """Compare all pairs of a node by their whole sets.

    Returns, for each member, the documents it is linked to that it met in no
    earlier node (nodes are ordered by path), and the first member of its group.
    """
    n, sizes = len(sets), np.array([len(s) for s in sets], np.float64)
    owner = np.repeat(np.arange(n), sizes.astype(np.int64))
    _, token, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times > 1
    number = np.cumsum(shared) - 1
    use = shared[token]
    owner, token = owner[use], number[token[use]]
    order = np.argsort(token, kind="stable")
    owner, token = owner[order], token[order]
    common = np.zeros((n, n), np.float64)
    width = 4096
    for a in range(0, int(shared.sum()), width):
        rows = slice(*np.searchsorted(token, [a, a + width]))
        held = np.zeros((n, width), np.float32)
        held[owner[rows], token[rows] - a] = 1
        common += held @ held.T
    linked = common >= similarity * (sizes[:, None] + sizes[None, :] - common) - 1e-6
    np.fill_diagonal(linked, False)
    earlier = [p[p < path] for p in paths]
    _, node, met = np.unique(np.concatenate(earlier), return_inverse=True, return_counts=True)
    before = np.zeros((n, len(met)), np.float32)
    before[np.repeat(np.arange(n), [len(p) for p in earlier]), node] = 1
    new = linked & ~(before @ before.T > 0)
    group = np.arange(n)
    while True:
        least = np.minimum(group, np.where(linked, group[None, :], n).min(axis=1))
        least = least[least]
        if (least == group).all():
            return new @ copies, group
        group = least


def _by_path(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Cut a stream that is sorted by ``path`` into one table per path."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        paths = batch.column("path").to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(paths)) + 1).tolist(), len(paths)]
        for a, b in zip(cuts, cuts[1:]):
            if a == b:
                continue
            if held and held[0].column("path")[0].as_py() != paths[a]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)


def _hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = ShingleHasher()
    for batch in text_slices(batches):
        shingles = [hasher.shingles(t).tobytes() for t in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("set"), batch.column("copies"), batch.column("paths"), pa.array(shingles, pa.binary())],
            names=["set", "copies", "paths", "shingles"])


def _identity() -> list[Column]:
    return [F.col("doc_id").isNull().alias("no_id"), F.col("doc_id"), F.col("text_key")]


def _classified(docs: DataFrame, rules: JoinRules) -> DataFrame:
    """One row per document: ``doc_id``, ``text_key``, ``n_links``, ``copies`` and ``one``, the
    identity of its class's first document (null for texts without words)."""
    spark = docs.sparkSession
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    signed = write_table(keyed.mapInArrow(
        _sign, f"doc_id {kind}, text_key long, set binary, signature array<int>, runs long"), table_path(spark, "signatures"))
    sets = write_table(signed.where("set IS NOT NULL").groupBy("set").agg(
        F.count("*").alias("copies"), F.min(F.struct(*_identity())).alias("one"),
        F.first("signature").alias("signature"), F.first("runs").alias("runs")), table_path(spark, "distinct-sets"))
    nodes = write_table(_without_repeats(small_nodes(sets.select("set", "signature", "runs"), rules)),
                        table_path(spark, "small-nodes"))

    # The text of one document for each set that has company.
    wanted = nodes.groupBy("set").agg(F.sort_array(F.collect_set("path")).alias("paths")).join(
        sets.select("set", "copies", "one"), "set")
    texts = keyed.join(wanted.hint("shuffle_hash"), (F.col("text_key") == F.col("one.text_key"))
                       & F.col("doc_id").eqNullSafe(F.col("one.doc_id")))
    hashed = texts.select("set", "copies", "paths", "text").mapInArrow(
        _hash_texts, "set binary, copies long, paths array<long>, shingles binary")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _by_path(batches):
            # Repeated rows of one document bring the same set twice.
            members = {s: i for i, s in enumerate(table.column("set").to_pylist())}
            rows = table.take(list(members.values()))
            names = rows.column("set").to_pylist()
            linked, group = compare_node(
                [np.frombuffer(s, np.uint64) for s in rows.column("shingles").to_pylist()],
                rows.column("copies").to_numpy(), [np.array(p) for p in rows.column("paths").to_pylist()],
                rows.column("path")[0].as_py(), rules.similarity)
            use = np.flatnonzero((linked > 0) | (group != np.arange(len(names))))
            yield pa.RecordBatch.from_arrays([
                pa.array([names[i] for i in use], pa.binary()), pa.array([names[group[i]] for i in use], pa.binary()),
                pa.array(linked[use].astype(np.int64))], names=["a", "b", "n"])

    links = write_table(
        hashed.select("*", F.explode("paths").alias("path")).repartition("path").sortWithinPartitions("path")
        .mapInArrow(compare, "a binary, b binary, n long"), table_path(spark, "set-links"))
    counts = links.groupBy(F.col("a").alias("set")).agg(F.sum("n").alias("linked"))
    roots = connected_components(links).withColumnRenamed("node", "set")
    members = (
        sets.select("set", "copies", "one").join(roots, "set", "left").join(counts, "set", "left")
        .withColumn("root", F.coalesce("root", "set")))
    classes = members.groupBy("root").agg(F.min("one").alias("one"))
    described = members.drop("one").join(classes, "root").select(
        "set", "one", "copies", (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return signed.select("doc_id", "text_key", "set").join(described, "set", "left").select(
        "doc_id", "text_key", "one", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("copies", F.lit(1)).alias("copies"))


def near_duplicates(docs: DataFrame, rules: JoinRules = JoinRules()) -> DataFrame:
    """One row per document (``doc_id``, ``text``): ``doc_id``, ``class_id``, ``n_links``, ``copies``.

    ``n_links``: other documents with a similarity at or above the limit.
    ``class_id``: the least document id among all documents connected by links.
    ``copies``: documents with the same set, itself included. Texts without
    words (null, empty, blank) are linked to none: their class is their own id.
    Rows with equal ids are documents of their own.
    """
    class_id = F.when(F.col("one").isNull(), F.col("doc_id")).otherwise(F.col("one.doc_id"))
    return _classified(docs, rules).select("doc_id", class_id.alias("class_id"), "n_links", "copies")


def keep_one_of_each(docs: DataFrame, rules: JoinRules = JoinRules()) -> DataFrame:
    """The documents without near duplicates: of each class the one with the least id stays.

    All columns are kept. Texts without words stay. Of repeated rows, equal in
    id and text, one stays.
    """
    spark = docs.sparkSession
    found = write_table(
        _classified(docs, rules).where("one IS NOT NULL").select(
            *[c.alias(f"_{n}") for c, n in zip(_identity()[1:], ("doc", "key"))],
            (F.struct(*_identity()) == F.col("one")).alias("_first")), table_path(spark, "duplicate-documents"))
    # Columns are named with their table, as ``docs`` may have any names.
    same = (F.xxhash64(docs["text"]) == found["_key"]) & docs["doc_id"].eqNullSafe(found["_doc"])
    kept = docs.join(found.where("NOT _first").distinct(), same, "left_anti")
    repeated = found.groupBy("_doc", "_key").count().where("count > 1").select("_doc", "_key")
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.join(repeated, same, "left_anti").union(once)
