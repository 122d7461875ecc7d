"""Activity reports against their SQL and on hand-worked rows."""

from __future__ import annotations

import os

import pytest

from cinesift.plans import activity_reports as activity
from tests.helpers import assert_same_bag, rows_of


@pytest.mark.parametrize("job, sql", [
    (activity.member_activity_by_age, activity.MEMBER_ACTIVITY_BY_AGE_SQL),
    (activity.member_overview, activity.MEMBER_OVERVIEW_SQL),
    (activity.visitor_sessions, activity.VISITOR_SESSIONS_SQL),
    (activity.also_bought, activity.ALSO_BOUGHT_SQL)])
def test_reports_match_sql(spark, sf001, duck001, job, sql):
    actual = rows_of(job(spark, sf001).selectExpr(
        *[f"date_format({c}, 'yyyy-MM-dd HH:mm:ss.SSS') AS {c}" if t == "timestamp" else c
          for c, t in job(spark, sf001).dtypes]))
    names = [f"strftime({c[0]} AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%g')" if "TIME ZONE" in str(c[1]) else c[0]
             for c in duck001.execute(f"DESCRIBE {sql}").fetchall()]
    assert actual
    assert_same_bag(actual, duck001.execute(f"SELECT {', '.join(names)} FROM ({sql})").fetchall())


def test_a_pause_of_half_an_hour_begins_a_session(spark):
    # Made-up requests, not in order of time.
    rows = [("h", "10:59:59", "/b"), ("h", "10:00:00", "/a"), ("h", "10:29:59", "/a"), ("g", "10:29:59", None)]
    requests = spark.createDataFrame(rows, "host STRING, at STRING, url STRING").selectExpr(
        "host", "timestamp(concat('2026-03-02 ', at)) AS time", "url")
    found = activity.sessions_of(requests).selectExpr(
        "host", "date_format(session_start, 'HH:mm:ss')", "date_format(session_end, 'HH:mm:ss')", "requests", "urls")
    assert sorted(rows_of(found)) == [("g", "10:29:59", "10:29:59", 1, 0), ("h", "10:00:00", "10:29:59", 2, 1),
                                      ("h", "10:59:59", "10:59:59", 1, 1)]


def test_sessions_count_repeats_and_leave_out_rows_without_host_or_time(spark):
    # Made-up requests: one session over three half hours, with a repeated row.
    rows = [("h", "10:29:00", "/a"), ("h", "10:29:00", "/a"), ("h", "10:31:00", None), ("h", "11:00:30", "/a"),
            (None, "10:00:00", "/a"), ("h", None, "/b")]
    requests = spark.createDataFrame(rows, "host STRING, at STRING, url STRING").selectExpr(
        "host", "timestamp(concat('2026-03-02 ', at)) AS time", "url")
    found = activity.sessions_of(requests).selectExpr(
        "host", "date_format(session_start, 'HH:mm:ss')", "date_format(session_end, 'HH:mm:ss')", "requests", "urls")
    assert rows_of(found) == [("h", "10:29:00", "11:00:30", 4, 1)]
    assert activity.sessions_of(requests.limit(0)).count() == 0


def test_times_of_sessions_are_found_without_the_urls(spark, sf001):
    """So that urls, most of what is shuffled, do not carry times along."""
    plan = activity.visitor_sessions(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    timed = [line for line in plan.splitlines() if "partial_min(time" in line]
    assert timed and not any("url" in line for line in timed)


def test_products_bought_by_the_same_customers(spark, scratch):
    # Made-up purchases; the refund and the second purchase change nothing.
    rows = [("a", "x", 1), ("a", "x", 2), ("a", "y", 1), ("b", "x", 1), ("b", "z", -1), ("c", "z", 1)]
    spark.createDataFrame(rows, "customer_id STRING, product_id STRING, amount INT").write.parquet(
        os.path.join(scratch, "purchases.parquet"))
    assert sorted(rows_of(activity.also_bought(spark, scratch))) == [("x", 1, "y", 1, 0.5, 1.5), ("y", 1, "x", 1, 1.0, 1.5)]


def test_members_without_ratings_or_profile(spark, scratch):
    # Made-up members and logs.
    spark.createDataFrame([(1, "A", 29), (2, "B", 30), (3, "C", None)], "user_id BIGINT, name STRING, age INT").write.parquet(
        os.path.join(scratch, "members.parquet"))
    spark.createDataFrame([(1, 7, 5, 10), (1, 7, 2, 9), (1, 8, 2, 9), (3, 7, 1, 9), (4, 7, 4, 9)],
                          "user_id BIGINT, item_id BIGINT, rating INT, rated_at BIGINT").write.parquet(
        os.path.join(scratch, "ratings.parquet"))
    spark.sql("SELECT 'audit_trail' AS topic, 'user-2' AS msg_key, timestamp'2026-03-02 10:00:00' AS ts FROM range(2)").write.parquet(
        os.path.join(scratch, "topic_records.parquet"))
    assert sorted(rows_of(activity.member_activity_by_age(spark, scratch)), key=str) == [(20, 2, 3.5), (None, 2, 2.5)]
    found = activity.member_overview(spark, scratch).select("user_id", "n_ratings", "mean_rating", "n_actions")
    assert sorted(rows_of(found)) == [(1, 2, 3.5, 0), (2, 0, None, 2), (3, 1, 1.0, 0)]
