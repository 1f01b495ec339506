"""Streaming jobs replayed from files the tests write: late rows, copies and
restarts give the same rows as the batch job, and no row twice."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from patchlearn.operators.appended import append_batch
from patchlearn.plans import labels, scene
from patchlearn.plans.training import load_labelled
from patchlearn.session import table_in
from patchlearn.streaming import label_merge, monitor, scene_shares, scoring, sessions

ONCE = {"availableNow": True}


def _replay(spark, df, start, parts=3):
    """Deliver ``df`` in ``parts`` arbitrary parts, so that most rows come late and
    copies come apart; restart the query from its checkpoint after each."""
    root = tempfile.mkdtemp(prefix="patchlearn-stream-test-")
    part = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(parts))
    dealt = df.withColumn("_part", part).cache()
    for i in range(parts):
        dealt.where(F.col("_part") == i).drop("_part").write.parquet(os.path.join(root, "in", f"part-{i:04d}"))
        stream = spark.readStream.schema(df.schema).parquet(os.path.join(root, "in", "part-*"))
        start(stream, root).awaitTermination()
    dealt.unpersist()
    return root


def test_label_merge_stream_equals_batch(spark, sf001):
    judgements = spark.read.parquet(table_in(sf001, "reference_labels"))
    # Replaying half of the judgements again must change nothing.
    replayed = judgements.unionByName(judgements.where(F.col("label_id") % 2 == 0))
    root = _replay(spark, replayed, lambda s, r: label_merge.start_label_merge(
        s, os.path.join(r, "table"), os.path.join(r, "cp"), trigger=ONCE))
    streamed = labels.current_labels(spark, os.path.join(root, "table"))
    batch = labels.merged_labels(spark, sf001)
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0


def test_stream_and_batch_merge_into_one_label_table(spark, sf001):
    judgements = spark.read.parquet(table_in(sf001, "reference_labels"))
    third = F.col("label_id") % 3
    root = tempfile.mkdtemp(prefix="patchlearn-stream-test-")
    table = os.path.join(root, "table")
    for i in (0, 2):
        judgements.where(third == i).write.parquet(os.path.join(root, "in", f"part-{i}"))
        stream = spark.readStream.schema(judgements.schema).parquet(os.path.join(root, "in", "part-*"))
        label_merge.start_label_merge(stream, table, os.path.join(root, "cp"), trigger=ONCE).awaitTermination()
        if i == 0:  # between two batches of the stream
            labels.merge_judgements(judgements.where(third == 1), table)
    merged, batch = labels.current_labels(spark, table), labels.merged_labels(spark, sf001)
    assert merged.count() == batch.count()
    assert merged.exceptAll(batch).count() == 0


def test_a_count_batch_that_runs_twice_counts_once(spark, sf0001):
    deliveries = spark.read.parquet(table_in(sf0001, "scene_patches")).limit(500).cache()
    table = tempfile.mkdtemp(prefix="patchlearn-stream-test-")
    for batch in (0, 1, 1):
        append_batch(monitor.window_counts(deliveries).withColumn("batch", F.lit(batch).cast("long")), table, "one")
    assert monitor.window_report(spark, table).agg(F.sum("rows")).first()[0] == 1000


def test_scene_scoring_stream_drops_redeliveries(spark, sf0001):
    deliveries = spark.read.parquet(table_in(sf0001, "scene_patches"))
    model = scene.final_model(load_labelled(spark, sf0001))
    root = _replay(spark, deliveries, lambda s, r: scoring.start_scene_scoring(
        s, model, os.path.join(r, "out"), os.path.join(r, "cp"), trigger=ONCE))
    out = scoring.predictions(spark, os.path.join(root, "out"))
    keys = ["patch_id", "processing_version", "ingested_at"]
    assert out.count() == deliveries.select(*keys).distinct().count()
    assert out.select(*keys).distinct().count() == out.count()
    assert out.where("valid AND predicted_label IS NULL").count() == 0


def test_scene_shares_stream_equals_batch(spark, sf0001):
    deliveries = spark.read.parquet(table_in(sf0001, "scene_patches"))
    model = scene.final_model(load_labelled(spark, sf0001))
    root = _replay(spark, deliveries, lambda s, r: scene_shares.start_scene_shares(
        s, model, os.path.join(r, "counts"), os.path.join(r, "cp"), trigger=ONCE))
    streamed = scene_shares.scene_shares(spark, os.path.join(root, "counts"))
    batch = scene.all_scene_shares(spark, sf0001, write=False).select(
        "scene_id", "predicted_label", "count", "percentage")
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0


def test_window_monitor_stream_equals_batch(spark, sf0001):
    deliveries = spark.read.parquet(table_in(sf0001, "scene_patches"))
    root = _replay(spark, deliveries, lambda s, r: monitor.start_window_counts(
        s, os.path.join(r, "counts"), os.path.join(r, "cp"), trigger=ONCE))
    streamed = monitor.window_report(spark, os.path.join(root, "counts"))
    first = deliveries.groupBy("patch_id").agg(F.min("processing_version").alias("v0"))
    batch = deliveries.join(first, "patch_id").groupBy(
        "scene_id", F.window("ingested_at", "1 hour").start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("patch_id").alias("patches"),
        F.count_if(F.col("processing_version") != F.col("v0")).alias("reprocessed_rows"))
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0


def test_sessions_stream_equals_sorting_all_rows(spark, sf0001):
    deliveries = spark.read.parquet(table_in(sf0001, "scene_patches"))
    gap = 1800
    root = _replay(spark, deliveries, lambda s, r: sessions.start_session_counts(
        s, os.path.join(r, "counts"), os.path.join(r, "cp"), gap, trigger=ONCE))
    streamed = sessions.delivery_sessions(spark, os.path.join(root, "counts"), gap)
    want, last = [], {}
    for r in deliveries.select("scene_id", "ingested_at", "patch_id").orderBy("scene_id", "ingested_at").collect():
        if r.scene_id not in last or (r.ingested_at - last[r.scene_id]).total_seconds() > gap:
            want.append([r.scene_id, r.ingested_at, r.ingested_at, 0, set()])
        last[r.scene_id] = want[-1][2] = r.ingested_at
        want[-1][3] += 1
        want[-1][4].add(r.patch_id)
    assert sorted(map(tuple, streamed.collect())) == [(*w[:4], len(w[4])) for w in want]


def test_a_pause_of_exactly_the_gap_stays_in_the_session(spark):
    at = [0, 3600, 3600 + 3600, 3 * 3600 + 1]
    rows = spark.createDataFrame([(1, t, i) for i, t in enumerate(at)], "scene_id int, t long, patch_id int")
    counts = sessions.slot_counts(rows.withColumn("ingested_at", F.timestamp_seconds("t")))
    assert sorted(r.rows for r in sessions.sessions(counts).collect()) == [1, 3]
