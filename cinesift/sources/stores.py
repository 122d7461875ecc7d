"""Stores that rows are written to and read back from.

* ``KeyedTable`` - a table with a primary key on shared storage, in buckets
  by key.  A merge only appends the incoming rows to the buckets of their
  keys; readers keep one row per key (the last merged, or the greatest
  under an order).  Nothing is rewritten, and merging the same rows again
  changes nothing a reader sees.
* ``DocumentCollection`` - append-only JSON documents read back with a
  declared schema; appending twice stores every document twice.
* ``jdbc_write`` / ``jdbc_read`` - batched writes to, and column-pruned
  reads from, a JDBC database when one is configured.
* wide rows and cells - sparse rows (key -> map of qualifier to value) and
  their long (key, family, qualifier, value) form.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from cinesift.sources.files import path_exists


class KeyedTable:
    """A Parquet table with a primary key.

    Of the rows of a key the greatest under ``order`` counts; of equal ones, or without an
    order, the one merged last.  ``resolve`` replaces this choice, e.g. with
    a hash aggregate that knows the columns.
    """

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str], schema: StructType | str,
                 order: Sequence[str] = (), resolve: Callable[[DataFrame], DataFrame] | None = None, buckets: int = 16):
        self.spark, self.path, self.key, self.order, self.resolve = spark, path, list(key), list(order), resolve
        self.schema = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
        self.columns = [f.name for f in self.schema.fields]
        self.buckets = buckets

    def _one_per_key(self, rows: DataFrame) -> DataFrame:
        if self.resolve:
            return self.resolve(rows)
        rest = [c for c in self.columns if c not in self.key and c not in self.order]
        best = F.max(F.struct(*self.order, "_merge", *rest)).alias("_best")
        return rows.groupBy(*self.key).agg(best).select(*self.key, *[F.col(f"_best.{c}").alias(c) for c in self.columns if c not in self.key])

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.key), F.lit(self.buckets)).cast("int")

    def _rows(self) -> DataFrame:
        held = StructType([*self.schema.fields, StructField("_merge", LongType()), StructField("_bucket", IntegerType())])
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], held)
        return self.spark.read.schema(held).parquet(self.path)

    def read(self) -> DataFrame:
        return self._one_per_key(self._rows()).select(*self.columns)

    def lookup(self, keys: DataFrame) -> DataFrame:
        """The rows of some keys; only their buckets are read."""
        wanted = keys.select(*self.key).distinct().withColumn("_bucket", self._bucket())
        return self._one_per_key(self._rows().join(wanted, [*self.key, "_bucket"], "left_semi")).select(*self.columns)

    def merge(self, rows: DataFrame) -> None:
        """Adds one row per key of ``rows``; buckets without such a key get no file."""
        stamped = rows.select(*self.columns, F.lit(time.time_ns()).alias("_merge"))
        (self._one_per_key(stamped).select(*self.columns, F.lit(time.time_ns()).alias("_merge"), self._bucket().alias("_bucket"))
         .repartition("_bucket").write.mode("append").partitionBy("_bucket").parquet(self.path))

    def upsert(self, rows: DataFrame) -> DataFrame:
        """Merges ``rows`` and returns the table read back."""
        self.merge(rows)
        return self.read()


class DocumentCollection:
    """Append-only JSON documents in a folder."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self.spark = spark
        self.path = path
        self.schema = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)

    def append(self, rows: DataFrame) -> None:
        rows.select(*[f.name for f in self.schema.fields]).write.mode("append").json(self.path)

    def read(self) -> DataFrame:
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).option("mode", "FAILFAST").json(self.path)


def jdbc_write(rows: DataFrame, url: str, table: str, batch: int = 5000,
               mode: str = "append", properties: dict[str, str] | None = None) -> None:
    """Batched insert into a JDBC table (``batch`` rows per round trip)."""
    (rows.write.format("jdbc").option("url", url).option("dbtable", table)
     .option("batchsize", batch).options(**(properties or {})).mode(mode).save())


def jdbc_read(spark: SparkSession, url: str, table: str, columns: Sequence[str],
              properties: dict[str, str] | None = None) -> DataFrame:
    """Read named columns of a JDBC table; the projection is pushed to the database."""
    return (spark.read.format("jdbc").option("url", url).option("dbtable", table)
            .options(**(properties or {})).load().select(*columns))


def wide_rows(cells: DataFrame, key: str, qualifier: Column, value: Column,
              name: str = "cells") -> DataFrame:
    """One row per key mapping each qualifier (unique per key) to its value."""
    return cells.groupBy(key).agg(
        F.map_from_entries(F.collect_list(F.struct(qualifier, value))).alias(name))


def fetch_cells(wide: DataFrame, key: str, keys: DataFrame, cells: str = "cells") -> DataFrame:
    """Every cell of the requested row keys as (key, qualifier, value)."""
    chosen = wide.join(keys.select(key).distinct(), key, "left_semi")
    return chosen.select(key, F.explode(cells).alias("qualifier", "value"))


def to_cells(rows: DataFrame, key: str, columns: Sequence[str], family: str) -> DataFrame:
    """(row_key, family, qualifier, value) for each non-NULL field of ``columns``."""
    as_text = rows.select(F.col(key).cast("string").alias("row_key"),
                          *[F.col(c).cast("string").alias(c) for c in columns])
    long = as_text.unpivot("row_key", list(columns), "qualifier", "value")
    return long.filter(F.col("value").isNotNull()).select(
        "row_key", F.lit(family).alias("family"), "qualifier", "value")
