"""Reading per-class CSV files directly gives the same rows as the line table."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from patchlearn.config import FEATURES
from patchlearn.plans import training
from patchlearn.session import table_in, write_report
from patchlearn.sources import csv_files


def test_class_csv_files_match_line_table(spark, sf0001):
    lines = spark.read.parquet(table_in(sf0001, "class_file_lines")).select("class_file", "line")
    root = tempfile.mkdtemp(prefix="patchlearn-csv-test-")
    paths = []
    for (cls_file,) in lines.select("class_file").distinct().collect():
        path = os.path.join(root, os.path.basename(cls_file))
        text = lines.where(F.col("class_file") == cls_file).orderBy("line").select("line")
        with open(path, "w", encoding="utf-8", newline="") as out:
            for (line,) in text.collect():
                out.write(line.rstrip("\r") + "\n")
        paths.append(path)
    from_csv = csv_files.load_class_csvs(spark, paths)
    from_lines = training.load_labelled(spark, sf0001).rows.select("string_label", *FEATURES)
    assert from_csv.count() == from_lines.count()
    assert from_csv.exceptAll(from_lines).count() == 0


def test_ragged_csv_rows_are_padded_and_cut(spark):
    # Made-up lines: a short row, a long row and a header row.
    root = tempfile.mkdtemp(prefix="patchlearn-csv-test-")
    path = os.path.join(root, "road.csv")
    with open(path, "w") as out:
        out.write("1,2,3\n4,5,6,7,8,9,10,11,12\ncontrast,a,b,c,d,e,f,g\n1,2,3,4,5,6,7,8\n")
    scanned = csv_files.read_class_csv(spark, path).collect()
    assert scanned[0]["_c3"] is None and scanned[1]["_c7"] == "11"
    assert {r["string_label"] for r in scanned} == {"road"}
    rows = csv_files.load_class_csvs(spark, path).collect()
    assert len(rows) == 1 and rows[0]["glcm_variance"] == 8.0
    out = os.path.join(root, "report")
    write_report(csv_files.cast_features(csv_files.read_class_csv(spark, path)), out, "csv")
    assert spark.read.option("header", True).csv(out).count() == 4


def test_padding_and_marks_around_fields(spark):
    # Made-up lines: tabs and a mark before the first field are padding; a letter or a mark elsewhere is not.
    path = os.path.join(tempfile.mkdtemp(prefix="patchlearn-csv-test-"), "road.csv")
    with open(path, "w", encoding="utf-8") as out:
        out.write("\t1\t,2,3,4,5,6,7,8\n1t,2,3,4,5,6,7,8\n\ufeff3,2,3,4,5,6,7,8\n4,\ufeff2,3,4,5,6,7,8\n")
    rows = csv_files.load_class_csvs(spark, path).collect()
    assert sorted(r["contrast"] for r in rows) == [1.0, 3.0]
