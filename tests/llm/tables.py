"""Small tables that tests build and hand to queries as a data folder."""

from __future__ import annotations


def data_folder(spark, tmp_path, **tables) -> str:
    """A folder with a Parquet table for each (rows, schema)."""
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)
