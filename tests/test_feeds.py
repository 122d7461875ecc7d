"""Jobs that keep tables up to date: arrival in any order, stops and repeats change no result."""

from __future__ import annotations

import os
import re
from datetime import date, datetime, timezone

import pytest

from cinesift.operators.graph import page_rank
from cinesift.plans import rating_facts
from cinesift.streaming import feeds
from tests.helpers import assert_same_bag, rows_of


def _request(host, day, path, status=200, size="10"):
    return f'{host} - - [{day:02}/Mar/2026:23:30:00 -0100] "GET {path} HTTP/1.1" {status} {size} "-" "agent"'


# Made-up log lines; 23:30 at -0100 is half past midnight UTC of the next day.
FILES = {
    "a.log": [_request("h1", 1, "/a?x=1"), _request("h1", 1, "/a", 404, "-"), "cut off \"GET"],
    "b.log": [_request("h2", 1, "/a"), _request("h1", 2, "/A"), _request("h1", 1, "/a?x=1")],
    "c.log": ["", _request("h3", 1, "/a?y"), '- - - [32/Xyz/2026:00:00:00 +0000] "GET /a HTTP/1.1" 200 1 "-" "-"'],
}
TRAFFIC = [(date(2026, 3, 2), "/a", 5, 3, 40, 1), (date(2026, 3, 3), "/A", 1, 1, 10, 0)]


@pytest.mark.parametrize("order", [("a.log", "b.log", "c.log"), ("c.log", "b.log", "a.log")])
def test_site_traffic_from_a_spool_folder(spark, tmp_path, order):
    spool, work = tmp_path / "spool", str(tmp_path / "work")
    spool.mkdir()
    for name in order:  # a run after each file, as after a stop
        (spool / name).write_text("\n".join(FILES[name]) + "\n")
        found = feeds.daily_site_traffic(spark, None, work, str(spool))
    assert_same_bag(rows_of(found), TRAFFIC)
    assert_same_bag(rows_of(feeds.daily_site_traffic(spark, None, work, str(spool))), TRAFFIC)
    lines, unreadable = feeds.site_log(spark, work)
    assert sorted((os.path.basename(r.file), r.line) for r in unreadable.collect()) == [
        ("a.log", FILES["a.log"][2]), ("c.log", ""), ("c.log", FILES["c.log"][2])]
    assert re.search(r"PartitionFilters: [^\n]*day#\d+ = ", lines.where("day = '2026-03-02'")._jdf.queryExecution().toString())


def _records(rows):
    at = lambda minute: datetime(2026, 3, 2, 10, minute, tzinfo=timezone.utc)
    return [(topic, part, offset, key, value, at(minute)) for topic, part, offset, key, value, minute in rows]


def test_page_rank(spark):
    score = lambda edges: {r.id: r.score for r in page_rank(spark.createDataFrame(edges, "src BIGINT, dst BIGINT")).collect()}
    assert score([(1, 2), (1, 2), (1, 3), (2, 1)]) == pytest.approx({1: 0.4149, 2: 0.3513, 3: 0.2338}, abs=5e-5)
    edges = [(i, (i * i + k) % 40) for i in range(35) for k in range(i % 4)] + [(3, 3)]  # made up; has loops and dead ends
    ids = sorted({v for e in edges for v in e})
    exact = dict.fromkeys(ids, 1 / len(ids))
    for _ in range(300):
        lost = sum(exact[v] for v in ids if all(e[0] != v for e in edges))
        new = dict.fromkeys(ids, (0.15 + 0.85 * lost) / len(ids))
        for a, b in edges:
            new[b] += 0.85 * exact[a] / sum(e[0] == a for e in edges)
        exact = new
    assert score(edges) == pytest.approx(exact, rel=1e-3)
    assert score([]) == {}


def test_renewed_rating_leaves_its_earlier_month(spark):
    movies = spark.createDataFrame([(1, "Film", "4-Nov-1930"), (2, "Undated", "")], "item_id BIGINT, title STRING, release_date STRING")
    members = spark.createDataFrame([(7, None, "F", "artist")], "user_id BIGINT, age INT, gender STRING, occupation STRING")
    march, april = 1772323200, 1775001600
    log = [(7, 1, 3, march), (7, 2, 4, march), (7, 9, 4, march), (8, 1, 4, march)]  # made up; the last two have no film or member

    def load(rows):
        ratings = spark.createDataFrame(rows, "user_id BIGINT, item_id BIGINT, rating INT, rated_at BIGINT")
        facts, orphans = rating_facts.load_rating_facts(ratings, movies, members)
        assert facts.count() + orphans.count() == 4 and orphans.count() == 2
        return sorted((r.item_id, r.rating, r.rated_month, r.release_date, r.age) for r in spark.table("rating_facts").collect())

    assert load(log) == load(log) == [(1, 3, "2026-03", date(1930, 11, 4), None), (2, 4, "2026-03", None, None)]
    assert load([*log, (7, 1, 5, april)]) == [(1, 5, "2026-04", date(1930, 11, 4), None), (2, 4, "2026-03", None, None)]
    assert spark.table("rating_facts").where("rated_month = '2026-03'").count() == 1


def test_rating_periods_from_parts_of_the_log(spark, tmp_path):
    log = [(7, 1, 3, 1), (7, 1, 3, 2), (7, 1, 5, 3), (7, 1, 4, 3), (7, 1, 2, 4), (7, 2, 1, 9)]  # made up
    second = lambda t: t and int(t.timestamp())
    for number, order in enumerate(([4, 5, 0, 2], [1, 3], [1, 2, 3])):
        folder = str(tmp_path / str(number))
        rows = spark.createDataFrame([log[i] for i in order], "user_id BIGINT, item_id BIGINT, rating INT, rated_at BIGINT")
        rows.write.parquet(os.path.join(folder, "ratings.parquet"))
        found = rating_facts.rating_history(spark, folder, str(tmp_path / "work"))
    assert sorted((r.item_id, r.rating, second(r.valid_from), second(r.valid_to)) for r in found.collect()) == [
        (1, 2, 4, None), (1, 3, 1, 3), (1, 5, 3, 4), (2, 1, 9, None)]
