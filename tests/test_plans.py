"""Physical-plan properties: pruned scans, pushed filters, hash aggregates,
no Python row evaluation and no Cartesian products."""

from __future__ import annotations

from cinesift.plans import people_reports as people
from cinesift.plans import ratings_reports as rr
from cinesift.plans import topic_reports as topics
from cinesift.plans import weblog_reports as weblog


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_clean(text: str) -> None:
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
                "ArrowEvalPython", "SortAggregate"):
        assert bad not in text, bad


def test_flagship_plan(spark, sf001):
    text = plan_text(rr.worst_rated_trusted(spark, sf001))
    assert_clean(text)
    assert "TakeOrderedAndProject" in text
    assert "ReadSchema: struct<user_id:bigint,item_id:bigint,rating:int,rated_at:bigint>" in text


def test_user_filter_reaches_scan(spark, sf001):
    text = plan_text(rr.user_history(spark, sf001, user_id=7))
    assert "PushedFilters: [IsNotNull(user_id), EqualTo(user_id,7)]" in text
    assert_clean(text)


def test_replay_filters_reach_scan(spark, sf001):
    text = plan_text(topics.topic_replay(spark, sf001, topic="sensor_feed"))
    assert "EqualTo(topic,sensor_feed)" in text and "GreaterThanOrEqual(log_offset,15)" in text


def test_projection_is_pruned(spark, sf001):
    text = plan_text(people.ages_in_ten_years(spark, sf001))
    assert "ReadSchema: struct<user_id:bigint,name:string,age:int>" in text


def test_log_parse_stays_in_jvm(spark, sf001):
    assert_clean(plan_text(weblog.access_log_table(spark, sf001)))
    assert_clean(plan_text(weblog.request_urls(spark, sf001)))
