"""Validation of raw training lines, on small hand-made lines (made up for the test)."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from patchlearn.sources import class_files as cf

GOOD = "1.5,2,0.25,.5,5.,1e-3,+2.5E+1,0"
LINES = [
    (1, "data/b1/water.csv", GOOD, None),
    (2, "data/b1/water.csv", "contrast, Dissimilarity,homogeneity,asm,energy,entropy,glcm_mean,glcm_variance",
     "header"),
    (3, "data/b1/water.csv", "﻿" + GOOD + "\r\r", None),
    (4, "data/b1/road.csv", " 1 ,\t2 ,3,4,5,6,7,8 ", None),
    (5, "data/b1/road.csv", "1,2,3,4,5,6,7", "field_count"),
    (6, "data/b1/road.csv", "1,2,3,4,5,6,7,8,9", "field_count"),
    (7, "data/b1/road.csv", "", "field_count"),
    (8, "data/b2/road.csv", "NaN,2,3,4,5,6,7,8", "not_a_number"),
    (9, "data/b2/road.csv", "1,inf,3,4,5,6,7,8", "not_a_number"),
    (10, "data/b2/road.csv", "1,2,,4,5,6,7,8", "not_a_number"),
    (11, "data/b2/road.csv", "1,2,3,1e40,5,6,7,8", "not_finite"),
    (12, "data/b2/road.csv", "1,2,3,4,-9999,6,7,8", "negative"),
    (13, "data/b2/road.csv", "-0,2,3,4,5,6,7,8", None),
    (14, "data/b2/road.csv", "1.5f,2,3,4,5,6,7,8", "not_a_number"),
    (15, "data/b2/alongside.csv", "abc", "field_count"),
]


def _lines(spark):
    rows = [(i, f, n, line, datetime(2026, 1, 1)) for n, (i, f, line, _) in enumerate(LINES, 1)]
    return spark.createDataFrame(rows, cf.LINE_SCHEMA)


def test_reasons_follow_check_order(spark):
    parsed = {r["line_id"]: r for r in cf.parse_class_lines(_lines(spark)).collect()}
    for line_id, _, _, reason in LINES:
        assert parsed[line_id]["reason"] == reason, line_id


def test_valid_values_are_float32_and_invalid_rows_carry_no_features(spark):
    parsed = {r["line_id"]: r for r in cf.parse_class_lines(_lines(spark)).collect()}
    good = parsed[1]
    assert [good[f] for f in ("contrast", "asm", "energy", "entropy", "glcm_mean")] == [
        1.5, 0.5, 5.0, 0.0010000000474974513, 25.0]
    assert parsed[3]["contrast"] == 1.5 and parsed[4]["dissimilarity"] == 2.0
    assert parsed[13]["contrast"] == 0.0
    assert all(parsed[12][f] is None for f in ("contrast", "energy"))
    assert parsed[1]["string_label"] == "water" and parsed[15]["string_label"] == "alongside"


def test_scan_pads_cuts_and_keeps_fields_as_written(spark):
    scan = {r["line_id"]: r for r in cf.scan_class_lines(_lines(spark)).collect()}
    assert scan[5]["field_count"] == 7 and scan[5]["_c7"] is None
    assert scan[6]["field_count"] == 9 and scan[6]["_c7"] == "8"
    assert scan[7]["field_count"] == 1 and scan[7]["_c0"] == ""
    assert scan[3]["_c0"] == "﻿1.5" and scan[3]["_c7"] == "0"
    assert scan[4]["_c0"] == " 1 "


def test_valid_and_quarantined_rows_partition_the_input(spark):
    parsed = cf.parse_class_lines(_lines(spark))
    valid = {r[0] for r in cf.valid_rows(parsed).select("line_id").collect()}
    bad = {r[0] for r in cf.quarantined_rows(parsed).select("line_id").collect()}
    assert not valid & bad and valid | bad == {line[0] for line in LINES}


def test_batch_and_class_of_file(spark):
    df = spark.createDataFrame([("data/batch_1/x/road.csv",)], "p string")
    row = df.select(cf.batch_of_file(F.col("p")), cf.class_of_file(F.col("p"))).first()
    assert tuple(row) == ("data/batch_1/x", "road")


def test_lines_are_split_once(spark, sf0001):
    """A filter on ``reason`` must not copy the steps before it."""
    valid = cf.valid_rows(cf.parse_class_lines(cf.read_class_lines(spark, sf0001)))
    assert valid._jdf.queryExecution().optimizedPlan().toString().count("transform(split(") == 1
