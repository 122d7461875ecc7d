"""Results that must hold exactly on small made-up rows."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from cinesift.plans import ratings_reports, topic_jobs


class EqualScores:
    """Stands for a model that gives every film the same score."""

    def transform(self, pairs):
        return pairs.withColumn("prediction", pairs["i"] * 0.0)


def test_small_films_have_nearly_exact_rater_counts(spark, scratch):
    rows = spark.range(3000).selectExpr("id AS item_id", "explode(sequence(1, 1 + id % 19)) AS k")
    rows.selectExpr("item_id", "item_id * 1000 + k AS user_id").write.parquet(os.path.join(scratch, "ratings.parquet"))
    found = ratings_reports.approx_distinct_raters(spark, scratch)
    assert found.where("abs(raters_est - (1 + item_id % 19)) > 0.05 * (1 + item_id % 19)").count() == 0


def test_text_lines_keep_carriage_returns(spark, scratch):
    lines = ["plain", "inner\rreturn", "trailing\r", ""]
    folder = os.path.join(scratch, "lines")
    spark.createDataFrame([(x,) for x in lines], "value STRING").write.text(folder)
    assert sorted(r.line for r in topic_jobs._text_lines(spark, folder).collect()) == sorted(lines)


@pytest.mark.parametrize("zone", ["America/New_York", "Asia/Tokyo"])
def test_instants_do_not_depend_on_the_local_zone(spark, zone, monkeypatch):
    import time

    from pyspark.sql import functions as F

    began = dt.datetime(2024, 1, 1, 12, tzinfo=dt.timezone.utc)
    monkeypatch.setenv("TZ", zone)
    time.tzset()
    try:
        assert spark.range(1).select(F.unix_timestamp(F.lit(began))).first()[0] == began.timestamp()
    finally:
        monkeypatch.undo()
        time.tzset()
