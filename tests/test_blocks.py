"""Building blocks on small inputs built by each test (made-up rows)."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from cinesift.operators.graph import join_frontier, merge_adjacency, vertices_with_default
from cinesift.operators.relational import (count_rows, filter_having, join_self_pairs,
                                           limit_rows)
from tests.helpers import rows_of


def test_self_pairs_count_matches_sql(spark, sf001, duck001):
    ratings = spark.read.parquet(f"{sf001}/ratings.parquet")
    n = join_self_pairs(ratings).count()
    expected = duck001.execute("""SELECT count(*) FROM ratings a JOIN ratings b
        ON a.user_id = b.user_id AND a.item_id < b.item_id""").fetchall()[0][0]
    assert n == expected


def test_count_rows_and_having(spark):
    df = spark.createDataFrame([(1, 5.0), (2, 1.0), (3, 4.0)], "id INT, v DOUBLE")
    assert rows_of(count_rows(df, F.col("v") > 3)) == [(3, 2)]
    assert sorted(r[0] for r in rows_of(filter_having(df, "v", above=1.0, below=5.0))) == [3]
    assert rows_of(limit_rows(df, 1, ["id"])) == [(1, 5.0)]


def test_frontier_and_merge(spark):
    edges = spark.createDataFrame([(1, 2), (1, 3), (2, 3)], "src BIGINT, dst BIGINT")
    frontier = spark.createDataFrame([(1, 0), (2, 1)], "id BIGINT, distance INT")
    assert sorted(rows_of(join_frontier(frontier, edges))) == [(2, 1), (3, 1)]
    records = spark.createDataFrame([(1, [3, 2], 4), (1, [5], 2)],
                                    "id BIGINT, neighbours ARRAY<BIGINT>, distance INT")
    assert rows_of(merge_adjacency(records)) == [(1, [2, 3, 5], 2)]
    names = spark.createDataFrame([(9, "NINE")], "id BIGINT, name STRING")
    assert sorted(rows_of(vertices_with_default(edges, names))) == [
        (1, "Nobody"), (2, "Nobody"), (3, "Nobody"), (9, "NINE")]


def test_search_with_shuffle_joins_matches(spark, sf001):
    from cinesift.operators.graph import breadth_first
    from cinesift.sources.graph_text import adjacency_edges
    edges = adjacency_edges(spark.read.parquet(f"{sf001}/graph_lines.parquet"))
    wide = dict(rows_of(breadth_first(edges, 1, 10).reached))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = dict(rows_of(breadth_first(edges, 1, 10).reached))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert wide == shuffled and len(wide) > 100
