"""Access to the input tables: one Parquet file or folder per table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir``.

    Callers select only the columns they need, so the scan's ReadSchema is
    pruned and filters reach the Parquet reader.
    """
    return spark.read.parquet(table_path(tables_dir, name))
