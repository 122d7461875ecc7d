"""Jobs that move records between spooled files, topics and text files.

Each job takes the folder it works in (topic log, checkpoints, output);
without one it takes a new folder under the session's shared checkpoint
folder.  A Kafka cluster is used instead of the file-backed topic log when
``bootstrap_servers`` is given.
"""

from __future__ import annotations

import datetime as dt
import json
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinesift.functions.envelopes import envelope_payload, wrap_string
from cinesift.session import shared_folder
from cinesift.sources.files import path_exists, read_small_text, write_small_text
from cinesift.sources.topics import TopicLog
from cinesift.streaming.feeds import records as topic_records
from cinesift.streaming.sources import (RECORD_SCHEMA, STAMPED_LINE_SCHEMA,
                                        parquet_stream)
from cinesift.tables import read_table, table_path

def _work(spark: SparkSession, work_dir: str | None, purpose: str) -> str:
    return work_dir or shared_folder(spark, purpose)


def _log(spark, work: str, bootstrap_servers: str | None, partitions: int = 3) -> TopicLog:
    return TopicLog(spark, root=os.path.join(work, "topics"),
                    bootstrap_servers=bootstrap_servers, partitions=partitions)


FILE_TO_TOPIC_SQL = """SELECT 'weblog-lines' AS topic, CAST(NULL AS VARCHAR) AS msg_key,
  line AS msg_value FROM access_log"""


def file_to_topic(spark: SparkSession, tables_dir: str, topic: str = "weblog-lines",
                  work_dir: str | None = None,
                  bootstrap_servers: str | None = None) -> DataFrame:
    """Publish every spooled line as an unkeyed record and read the topic back."""
    log = _log(spark, _work(spark, work_dir, "file-to-topic"), bootstrap_servers)
    lines = read_table(spark, tables_dir, "access_log").select("line")
    log.publish(lines, topic, F.col("line"))
    return log.read([topic]).select("topic", "msg_key", "msg_value")


TOPIC_PUBLISH_KEYED_SQL = """SELECT msg_key, msg_value FROM topic_records
WHERE msg_key IS NOT NULL"""


def topic_publish_keyed(spark: SparkSession, tables_dir: str, topic: str = "keyed-replay",
                        partitions: int = 3, work_dir: str | None = None,
                        bootstrap_servers: str | None = None) -> DataFrame:
    """Republish keyed archive records so equal keys share a partition; read back."""
    log = _log(spark, _work(spark, work_dir, "keyed-topic"), bootstrap_servers, partitions)
    keyed = read_table(spark, tables_dir, "topic_records").filter(F.col("msg_key").isNotNull())
    log.publish(keyed, topic, F.col("msg_value"), key=F.col("msg_key"), partitions=partitions)
    return log.read([topic]).select("msg_key", "msg_value", "part_id")


TOPIC_SUBSCRIBE_SQL = """SELECT topic, part_id, log_offset, msg_key, msg_value, ts
FROM topic_records"""


def topic_subscribe(spark: SparkSession, tables_dir: str,
                    topics: Sequence[str] | None = None, start: str = "earliest",
                    work_dir: str | None = None, bootstrap_servers: str | None = None) -> DataFrame:
    """Subscribe to ``topics`` (all when None) of the record archive, or of live
    servers, which need the topics' names, and write every record
    through a checkpointed stream; the checkpoint takes the place of
    consumer-group offsets.  With ``start='latest'`` only records that
    arrive after the first run began are taken."""
    work = _work(spark, work_dir, "subscribe")
    if start not in ("earliest", "latest"):
        raise ValueError("start must be 'earliest' or 'latest'")
    if bootstrap_servers:
        if not topics:
            raise ValueError("live servers need the names of the topics")
        stream = TopicLog(spark, bootstrap_servers=bootstrap_servers).read_stream(",".join(topics), start)
    else:
        stream = parquet_stream(spark, table_path(tables_dir, "topic_records"), RECORD_SCHEMA)
    if start == "latest" and not bootstrap_servers:
        marker = os.path.join(work, "started_at.json")
        text = read_small_text(spark, marker)
        if text is None:
            text = json.dumps({"started_at": dt.datetime.now(dt.timezone.utc).isoformat()})
            write_small_text(spark, marker, text)
        began = dt.datetime.fromisoformat(json.loads(text)["started_at"])
        stream = stream.filter(F.col("_metadata.file_modification_time")
                               > F.lit(began))
    if topics is not None:
        stream = stream.filter(F.col("topic").isin(list(topics)))
    chosen = stream.select(
        "topic", "part_id", "log_offset", "msg_key", "msg_value", "ts")
    out = os.path.join(work, "records")
    (chosen.writeStream.format("parquet").option("path", out)
     .option("checkpointLocation", os.path.join(work, "checkpoint"))
     .trigger(availableNow=True).start().awaitTermination())
    if path_exists(spark, out):
        return spark.read.schema(RECORD_SCHEMA).parquet(out)
    return spark.createDataFrame([], RECORD_SCHEMA)


TOPIC_TO_FILES_SQL = """SELECT json_extract_string(msg_value, '$.payload') AS line
FROM topic_records
WHERE topic = 'audit_trail' AND json_valid(msg_value)
  AND json_type(msg_value) = 'OBJECT' AND json_type(msg_value, '$.payload') = 'VARCHAR'"""


def topic_to_files(spark: SparkSession, tables_dir: str, topic: str = "audit_trail",
                   work_dir: str | None = None, bootstrap_servers: str | None = None) -> DataFrame:
    """Append the payload of each enveloped record of ``topic`` to text files;
    records that are not envelopes go to a reject table.  Returns the lines
    of the text files."""
    work = _work(spark, work_dir, "topic-to-files")
    lines_dir, rejects_dir = os.path.join(work, "lines"), os.path.join(work, "rejects")
    records = topic_records(spark, tables_dir, [topic], bootstrap_servers).select(
        "topic", "part_id", "log_offset", envelope_payload(F.col("msg_value")).alias("payload"))
    # Two file sinks over the same records, each with its own checkpoint:
    # payload lines to text files, everything else to the reject table.
    lines = records.filter(F.col("payload").isNotNull()).select(F.col("payload").alias("value"))
    rejects = records.filter(F.col("payload").isNull()).select("topic", "part_id", "log_offset")
    for frame, fmt, out, ckpt in ((lines, "text", lines_dir, "lines-checkpoint"),
                                  (rejects, "parquet", rejects_dir, "rejects-checkpoint")):
        (frame.writeStream.format(fmt).option("path", out)
         .option("checkpointLocation", os.path.join(work, ckpt))
         .trigger(availableNow=True).start().awaitTermination())
    return _text_lines(spark, lines_dir)


def _text_lines(spark: SparkSession, folder: str) -> DataFrame:
    if not path_exists(spark, folder):
        return spark.createDataFrame([], "line STRING")
    return spark.read.option("lineSep", "\n").text(folder).select(F.col("value").alias("line"))


LINES_THROUGH_TOPIC_SQL = "SELECT line FROM access_log"


def lines_through_topic(spark: SparkSession, tables_dir: str, topic: str = "weblog-envelopes",
                        work_dir: str | None = None,
                        bootstrap_servers: str | None = None) -> DataFrame:
    """Carry spooled lines into a topic as string envelopes, then drain the
    topic into text files by unwrapping each payload.  Both legs are
    checkpointed streams, so a rerun after a stop adds no line twice."""
    work = _work(spark, work_dir, "lines-through-topic")
    log = _log(spark, work, bootstrap_servers)
    spooled = parquet_stream(spark, table_path(tables_dir, "access_log"), STAMPED_LINE_SCHEMA)
    log.publish_stream(spooled, topic, wrap_string(F.col("line")),
                       os.path.join(work, "source-checkpoint")).awaitTermination()
    out = os.path.join(work, "lines")
    unwrapped = log.read_stream(topic).select(
        envelope_payload(F.col("msg_value")).alias("line"))
    (unwrapped.writeStream.format("text").option("path", out)
     .option("checkpointLocation", os.path.join(work, "sink-checkpoint"))
     .trigger(availableNow=True).start().awaitTermination())
    return _text_lines(spark, out)
