"""Graph, similarity, web-log and record-log reports against SQL."""

from __future__ import annotations

import os
import re
from collections import Counter

import pytest
from cinesift.operators.graph import clustering
from cinesift.plans import graph_reports as graph
from cinesift.plans import topic_reports as topics
from cinesift.plans import weblog_reports as weblog
from cinesift.sources.graph_text import adjacency_edges
from tests.helpers import assert_same_bag, assert_same_list, rows_of


def test_clustering_of_a_small_graph(spark):
    lines = spark.createDataFrame([("1 2 3",), ("2 3 1",), ("3 4 3",), ("5 5",)], "line STRING")
    found = clustering(adjacency_edges(lines))
    assert sorted(rows_of(found)) == [(1, 2, 1, 1.0), (2, 2, 1, 1.0), (3, 3, 1, pytest.approx(1 / 3)), (4, 1, 0, None)]
    assert rows_of(clustering(adjacency_edges(lines.limit(0)))) == []


def test_most_connected(spark, sf001, duck001):
    assert_same_list(rows_of(graph.most_connected(spark, sf001)),
                     duck001.execute(graph.MOST_CONNECTED_SQL).fetchall())


@pytest.mark.parametrize("source", [1, 14, 5306])
def test_hop_distances(spark, sf001, duck001, source):
    actual = rows_of(graph.hop_distances(spark, sf001, source=source))
    assert_same_bag(actual, duck001.execute(graph.hop_distances_sql(source)).fetchall())


@pytest.mark.parametrize("source,target", [(1, 14), (14, 1), (3, 3), (5306, 14), (1, 5306)])
def test_degrees_of_separation(spark, sf001, duck001, source, target):
    actual = rows_of(graph.degrees_of_separation(spark, sf001, source, target))
    expected = duck001.execute(graph.degrees_of_separation_sql(source, target)).fetchall()
    if source == target:
        expected = [(0, 0)]
    assert_same_list(actual, expected)


def test_approx_trending_urls_bounds(spark, sf001, duck001):
    got = dict(rows_of(weblog.approx_trending_urls(spark, sf001)))
    exact = dict(duck001.execute(
        f"SELECT url, count(*) FROM ({weblog.REQUEST_URLS_SQL}) WHERE url IS NOT NULL "
        "GROUP BY url").fetchall())
    total = sum(exact.values())
    for url, n in exact.items():
        if n >= 0.01 * total:
            assert url in got
        if n < 0.009 * total:
            assert url not in got
    for url, n_est in got.items():
        assert abs(n_est - exact[url]) <= 0.001 * total


def test_topic_replay(spark, sf001, duck001):
    actual = rows_of(topics.topic_replay(spark, sf001, topic="sensor_feed"))
    assert_same_list(actual, duck001.execute(topics.topic_replay_sql("sensor_feed")).fetchall())


def test_wrap_envelopes_round_trip(spark, sf001, duck001):
    import json
    values = [r[0] for r in rows_of(weblog.wrap_envelopes(spark, sf001))]
    lines = Counter(r[0] for r in duck001.execute("SELECT line FROM access_log").fetchall())
    unwrapped = Counter()
    for v in values:
        obj = json.loads(v)
        assert obj["schema"] == {"type": "string", "optional": False} and len(obj) == 2
        unwrapped[obj["payload"]] += 1
    assert unwrapped == lines


def test_frequent_values_with_more_values_than_tracked(spark):
    from cinesift.operators.relational import frequent_values
    # One value in ten rows is "a", one in fifty "b"; all others occur once.
    rows = spark.range(200_000).selectExpr(
        "CASE WHEN id % 10 = 0 THEN 'a' WHEN id % 50 = 1 THEN 'b' WHEN id % 50 = 2 THEN NULL ELSE CAST(id AS STRING) END AS v")
    total = 196_000
    got = dict(rows_of(frequent_values(rows, "v", 0.01, 0.001)))
    assert set(got) == {"a", "b"}
    assert abs(got["a"] - 20_000) <= 0.001 * total and abs(got["b"] - 4_000) <= 0.001 * total
