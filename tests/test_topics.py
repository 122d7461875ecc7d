"""Record-log jobs: publish and read back, subscriptions, envelopes."""

from __future__ import annotations

import os
import time
from collections import defaultdict

from pyspark.sql import functions as F

from cinesift.functions.envelopes import envelope_payload, wrap_string
from cinesift.plans import topic_jobs as topics
from tests.helpers import assert_same_bag, rows_of


def test_file_to_topic(spark, sf001, duck001, scratch):
    got = rows_of(topics.file_to_topic(spark, sf001, work_dir=scratch))
    assert_same_bag(got, duck001.execute(topics.FILE_TO_TOPIC_SQL).fetchall())


def test_topic_publish_keyed_keeps_keys_together(spark, sf001, duck001, scratch):
    got = rows_of(topics.topic_publish_keyed(spark, sf001, work_dir=scratch))
    assert_same_bag([(k, v) for k, v, _ in got],
                    duck001.execute(topics.TOPIC_PUBLISH_KEYED_SQL).fetchall())
    parts = defaultdict(set)
    for key, _, part in got:
        assert 0 <= part < 3
        parts[key].add(part)
    assert all(len(p) == 1 for p in parts.values())


def test_topic_subscribe_resumes(spark, sf001, duck001, scratch):
    expected = duck001.execute(topics.TOPIC_SUBSCRIBE_SQL).fetchall()
    assert_same_bag(rows_of(topics.topic_subscribe(spark, sf001, work_dir=scratch)), expected)
    assert_same_bag(rows_of(topics.topic_subscribe(spark, sf001, work_dir=scratch)), expected)


def test_topic_subscribe_latest_skips_existing(spark, sf001, scratch):
    tables = os.path.join(scratch, "tables")
    archive = spark.read.parquet(f"{sf001}/topic_records.parquet")
    target = os.path.join(tables, "topic_records.parquet")
    archive.limit(100).write.parquet(target)
    work = os.path.join(scratch, "work")
    assert rows_of(topics.topic_subscribe(spark, tables, start="latest", work_dir=work)) == []
    time.sleep(1.5)
    archive.limit(7).write.mode("append").parquet(target)
    assert len(rows_of(topics.topic_subscribe(spark, tables, start="latest",
                                              work_dir=work))) == 7


def test_topic_to_files_routes_rejects(spark, sf001, duck001, scratch):
    got = rows_of(topics.topic_to_files(spark, sf001, work_dir=scratch))
    assert_same_bag(got, duck001.execute(topics.TOPIC_TO_FILES_SQL).fetchall())
    rejects = spark.read.parquet(os.path.join(scratch, "rejects")).count()
    total = duck001.execute(
        "SELECT count(*) FROM topic_records WHERE topic = 'audit_trail'").fetchall()[0][0]
    assert rejects + len(got) == total


def test_lines_through_topic_rerun(spark, sf001, duck001, scratch):
    expected = duck001.execute(topics.LINES_THROUGH_TOPIC_SQL).fetchall()
    assert_same_bag(rows_of(topics.lines_through_topic(spark, sf001, work_dir=scratch)), expected)
    assert_same_bag(rows_of(topics.lines_through_topic(spark, sf001, work_dir=scratch)), expected)


def test_envelope_round_trip_and_rejects(spark):
    # Made-up record values for the test, including malformed ones.
    values = ['{"schema":{"type":"string"},"payload":"a\\"b"}', '{"payload":5}', 'bare text',
              '{"payload":"caf\\u00e9"', '[1,2]', '{"payload":"line"}']
    df = spark.createDataFrame([(v,) for v in values], "v STRING")
    got = [r[0] for r in df.select(envelope_payload(F.col("v"))).collect()]
    assert got == ['a"b', None, None, None, None, "line"]
    lines = spark.createDataFrame([("",), ("ü \t x",), ('q"uote',)], "line STRING")
    back = lines.select(envelope_payload(wrap_string(F.col("line")))).collect()
    assert sorted(r[0] for r in back) == sorted(["", "ü \t x", 'q"uote'])


def test_kafka_shaped_rows_decode_and_encode(spark, scratch):
    """The Kafka path's column mapping, on frames shaped like Kafka's own."""
    import datetime as dt

    from cinesift.sources.topics import TopicLog
    log = TopicLog(spark, bootstrap_servers="broker:9092")
    # Made-up records in the Kafka source layout.
    raw = spark.createDataFrame(
        [(b"k1", "v1".encode(), "t", 0, 5, dt.datetime(2026, 3, 2, 10, 0, 0)),
         (None, "ü".encode(), "t", 1, 7, dt.datetime(2026, 3, 2, 10, 0, 1))],
        "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, "
        "timestamp TIMESTAMP")
    got = sorted(rows_of(TopicLog._decode_kafka(raw)), key=lambda r: r[2])
    assert [(r[0], r[1], r[2], r[3], r[4]) for r in got] == [
        ("t", 0, 5, "k1", "v1"), ("t", 1, 7, None, "ü")]
    out = log._kafka_rows(spark.createDataFrame([("a", 1)], "v STRING, k INT"), "dest",
                          F.col("v"), F.col("k"))
    assert rows_of(out.select("topic", "key", "value")) == [("dest", "1", "a")]


def test_topic_subscribe_resumes_with_new_files(spark, sf001, duck001, scratch):
    tables = os.path.join(scratch, "tables")
    target = os.path.join(tables, "topic_records.parquet")
    archive = spark.read.parquet(f"{sf001}/topic_records.parquet")
    archive.filter("topic = 'greetings'").coalesce(1).write.parquet(target)
    work = os.path.join(scratch, "work")
    first = topics.topic_subscribe(spark, tables, work_dir=work).count()
    archive.filter("topic <> 'greetings'").coalesce(1).write.mode("append").parquet(target)
    got = rows_of(topics.topic_subscribe(spark, tables, work_dir=work))
    assert 0 < first < len(got)
    assert_same_bag(got, duck001.execute(topics.TOPIC_SUBSCRIBE_SQL).fetchall())
