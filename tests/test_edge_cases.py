"""Hand-worked edge cases on small tables built by each test.

All rows here are made up for the tests.
"""

from __future__ import annotations

import os

import pytest

from cinesift.plans import graph_reports as graph
from cinesift.plans import people_reports as people
from cinesift.plans import ratings_reports as rr
from cinesift.plans import small_reports as small
from cinesift.plans import topic_reports as topics
from cinesift.plans import weblog_reports as weblog
from tests.helpers import rows_of

RATINGS = "user_id BIGINT, item_id BIGINT, rating INT, rated_at BIGINT"
MOVIES = "item_id BIGINT, title STRING, release_date STRING, video_release STRING, link STRING"
MEMBERS = ("user_id BIGINT, name STRING, age INT, gender STRING, occupation STRING, "
           "zip STRING, num_friends INT")


def write(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(
        os.path.join(folder, f"{name}.parquet"))


def movies_for(spark, folder, ids, dates=None):
    dates = dates or {}
    write(spark, folder, "movies",
          [(i, f"Film {i} ", dates.get(i, "01-Jan-1950"), None, None) for i in ids], MOVIES)


def test_trusted_threshold_is_strict(spark, scratch):
    rows = [(u, 1, 1, 100) for u in range(10)] + [(u, 2, 2, 100) for u in range(11)]
    write(spark, scratch, "ratings", rows, RATINGS)
    movies_for(spark, scratch, [1, 2])
    got = rows_of(rr.worst_rated_trusted(spark, scratch))
    assert [(r[0], r[2], r[3]) for r in got] == [(2, 11, 2.0)]


def test_mean_thresholds_are_strict(spark, scratch):
    rows = [(1, 1, 4, 1), (2, 1, 4, 1), (1, 2, 2, 1), (2, 2, 2, 1), (1, 3, 5, 1), (1, 4, 1, 1)]
    write(spark, scratch, "ratings", rows, RATINGS)
    movies_for(spark, scratch, [1, 2, 3, 4], {3: "", 4: "2-Jan-1970"})
    assert [r[0] for r in rows_of(rr.oldest_top_rated(spark, scratch))] == [3]
    assert [r[0] for r in rows_of(rr.most_rated_bad(spark, scratch))] == [4]


def test_current_rating_wins(spark, scratch):
    # A re-rating later wins; a same-second re-rating keeps the greater value.
    rows = [(1, 7, 2, 10), (1, 7, 5, 20), (2, 7, 1, 30), (2, 7, 3, 30), (2, 7, 3, 30)]
    write(spark, scratch, "ratings", rows, RATINGS)
    assert rows_of(rr.rating_histogram(spark, scratch)) == [(3, 1), (5, 1)]


def test_release_epoch(spark, scratch):
    write(spark, scratch, "ratings", [(1, i, 5, 1) for i in (1, 2, 3)], RATINGS)
    movies_for(spark, scratch, [1, 2, 3], {1: "01-Jan-1970", 2: "2-Jan-1970", 3: ""})
    got = {r[0]: r[3] for r in rows_of(rr.oldest_top_rated(spark, scratch))}
    assert got == {1: 0, 2: 86400, 3: None}


def test_ages(spark, scratch):
    members = [(i, f"n{i}", age, "M", "x", "00501", f) for i, (age, f) in
               enumerate([(12, 1), (13, 1), (19, 1), (20, 1), (30, 1), (30, 2), (None, 5),
                          (21, 0)])]
    write(spark, scratch, "members", members, MEMBERS)
    assert sorted(r[2] for r in rows_of(people.teenagers(spark, scratch))) == [13, 19]
    assert sorted(r[2] for r in rows_of(people.people_under_21(spark, scratch))) == [12, 13, 19, 20]
    assert dict(rows_of(people.friends_by_age(spark, scratch)))[30] == 1
    hist = dict(rows_of(people.age_histogram(spark, scratch)))
    assert hist[None] == 1 and sum(hist.values()) == len(members)


def test_min_temperature_and_line(spark, scratch):
    obs = [("S1", "18830101", "TMIN", -100, "", "", "", None),
           ("S1", "18830102", "TMIN", 0, "", "X", "", None),
           ("S1", "18830103", "TMAX", -200, "", "", "", None)]
    write(spark, scratch, "observations", obs,
          "station_id STRING, obs_date STRING, element STRING, value INT, m_flag STRING, "
          "q_flag STRING, s_flag STRING, obs_time STRING")
    assert rows_of(small.min_temperature(spark, scratch)) == [("S1", 14.0)]
    assert rows_of(small.temperature_report_lines(spark, scratch)) == [
        ("S1", "S1 minimum temperature: 14.00 F")]


def test_customer_totals_text_order(spark, scratch):
    from decimal import Decimal
    rows = [("2", "a", Decimal("0.10")), ("2", "b", Decimal("0.20")),
            ("10", "a", Decimal("0.10")), ("10", "b", Decimal("0.20"))]
    write(spark, scratch, "purchases", rows,
          "customer_id STRING, product_id STRING, amount DECIMAL(12,2)")
    assert rows_of(small.customer_totals(spark, scratch)) == [
        ("10", Decimal("0.30")), ("2", Decimal("0.30"))]


DIAMOND = ["1 2 3", "2 4", "3 4", "4 5"]


def test_diamond_graph(spark, scratch):
    write(spark, scratch, "graph_lines", [(x,) for x in DIAMOND], "line STRING")
    write(spark, scratch, "vertex_names", [('6 "SIX"',), ('1 "ONE"',)], "line STRING")
    got = {r[0]: r[2] for r in rows_of(graph.hop_distances(spark, scratch, source=1))}
    assert got == {1: 0, 2: 1, 3: 1, 4: 2, 5: 3, 6: None}
    assert rows_of(graph.degrees_of_separation(spark, scratch, 1, 4)) == [(2, 2)]
    assert rows_of(graph.degrees_of_separation(spark, scratch, 1, 5)) == [(3, 1)]
    assert rows_of(graph.degrees_of_separation(spark, scratch, 1, 6)) == [(None, 0)]
    assert rows_of(graph.degrees_of_separation(spark, scratch, 4, 4)) == [(0, 0)]


def test_degrees_count_parallel_and_loops(spark, scratch):
    write(spark, scratch, "graph_lines", [("1 2 2",), ("2 2 ",), ("",), ("7",)], "line STRING")
    assert dict(rows_of(graph.vertex_degrees(spark, scratch))) == {1: 2, 2: 4}


def test_vertex_names_rules(spark, scratch):
    lines = ['1 "ONE"', '2 "TWO', "3", ' 4 "A B/C" extra', 'x "BAD"', '5 ""', '1 "ZED"']
    write(spark, scratch, "vertex_names", [(x,) for x in lines], "line STRING")
    assert dict(rows_of(graph.parse_vertex_names(spark, scratch))) == {
        1: "ZED", 2: "TWO", 4: "A B/C"}


def test_log_lines(spark, scratch):
    lines = ['h - u [02/Mar/2026:10:00:00 -0500] "GET /a?x=1 HTTP/1.1" 200 - "r" "ag"',
             'h - - [02/Mar/2026:10:00:00 +0000] "-" 400 10 "-" "-"',
             'h - - [02/Mar/2026:10:00:00 +0000] "GET" 400 10 "-" "-"',
             "truncated line", ""]
    import datetime as dt
    write(spark, scratch, "access_log",
          [("f", dt.datetime(2026, 3, 2), x) for x in lines],
          "file STRING, ingest_ts TIMESTAMP, line STRING")
    parsed = rows_of(weblog.access_log_table(spark, scratch))
    first = parsed[0]
    assert first[2:] == ("h", "u", dt.datetime(2026, 3, 2, 15, 0), "GET /a?x=1 HTTP/1.1",
                         200, None, "r", "ag")
    assert all(v is None for row in parsed[3:] for v in row[2:])
    assert [r[1] for r in rows_of(weblog.request_urls(spark, scratch))] == [
        "/a?x=1", None, None, None, None]


def test_replay_with_gaps(spark, scratch):
    import datetime as dt
    rows = [("t", 0, o, None, f"v{o}", dt.datetime(2026, 3, 2)) for o in (14, 15, 17, 18, 20, 21, 22)]
    write(spark, scratch, "topic_records", rows,
          "topic STRING, part_id INT, log_offset BIGINT, msg_key STRING, msg_value STRING, "
          "ts TIMESTAMP")
    assert [r[2] for r in rows_of(topics.topic_replay(spark, scratch, topic="t"))] == [
        15, 17, 18, 20, 21]


def test_wide_row_keeps_later_rating(spark, scratch):
    from cinesift.plans import store_jobs as stores
    tables = os.path.join(scratch, "t")
    write(spark, tables, "ratings", [(1, 7, 2, 10), (1, 7, 5, 20), (1, 8, 3, 5)], RATINGS)
    got = rows_of(stores.rating_wide_rows(spark, tables, table_dir=os.path.join(scratch, "w")))
    assert got == [(1, {"7": "5", "8": "3"})]
    cells = rows_of(stores.fetch_user_ratings(spark, tables, user_ids=[1, 1, 2],
                                              table_dir=os.path.join(scratch, "w2")))
    assert sorted(cells) == [(1, "7", "5"), (1, "8", "3")]


def test_member_cells_skip_nulls(spark, scratch):
    from cinesift.plans import store_jobs as stores
    write(spark, scratch, "members", [(5, "n", None, "F", "writer", "00501", 3)], MEMBERS)
    got = rows_of(stores.member_cells(spark, scratch, table_dir=os.path.join(scratch, "c")))
    assert sorted(got) == [("5", "userinfo", "gender", "F"), ("5", "userinfo", "occupation", "writer"),
                           ("5", "userinfo", "zip", "00501")]
