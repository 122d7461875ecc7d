"""Streaming jobs: equality with batch SQL, restarts and window edges."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from tests.helpers import rows_of


def naive(rows):
    return [tuple(v.replace(tzinfo=None) if isinstance(v, dt.datetime) else v for v in r)
            for r in rows]


def test_time_bucket_edges(spark):
    from cinesift.functions.dates import time_bucket
    df = spark.createDataFrame(
        [(dt.datetime(2026, 3, 2, 10, 9, 59),), (dt.datetime(2026, 3, 2, 10, 10, 0),)], "ts TIMESTAMP")
    day, hhmm = time_bucket(F.col("ts"))
    assert sorted(rows_of(df.select(day, hhmm))) == [("26-03-02", "1000"), ("26-03-02", "1010")]


def test_time_bucket_ignores_session_zone(spark):
    from cinesift.functions.dates import time_bucket, utc_hour
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(1772445599,)], "s BIGINT").select(
            F.timestamp_seconds("s").alias("ts"))
        day, hhmm = time_bucket(F.col("ts"))
        hour = df.select(F.unix_seconds(utc_hour(F.col("ts")))).first()[0]
        assert rows_of(df.select(day, hhmm)) == [("26-03-02", "0950")]
        assert hour == 1772445599 // 3600 * 3600
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
