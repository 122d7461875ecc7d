"""Streaming jobs that keep tables up to date from web logs and topics.

Each job works in a folder on shared storage that holds its checkpoint and
its tables.  Run again with the same ``work_dir`` it takes only what is new.
The order in which input arrives, a stop and a batch that runs twice change no result.
Without ``bootstrap_servers``, topics come from the record archive.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinesift.functions.dates import utc_hour
from cinesift.functions.envelopes import whole_json
from cinesift.functions.weblog import parse_access_log, request_url
from cinesift.plans.weblog_reports import PARSED_LOG_CTE
from cinesift.session import shared_folder
from cinesift.sources.files import path_exists
from cinesift.sources.stores import KeyedTable
from cinesift.sources.topics import TopicLog
from cinesift.streaming.sources import RECORD_SCHEMA, STAMPED_LINE_SCHEMA, parquet_stream, spool_text_stream
from cinesift.tables import table_path


def log_lines(spark: SparkSession, tables_dir: str | None, spool_dir: str | None = None) -> DataFrame:
    """Web-log lines as a stream: those of new text files in ``spool_dir``, or of the stamped table."""
    if spool_dir:
        return spool_text_stream(spark, spool_dir)
    return parquet_stream(spark, table_path(tables_dir, "access_log"), STAMPED_LINE_SCHEMA)


def records(spark: SparkSession, tables_dir: str | None, topics: Sequence[str],
            bootstrap_servers: str | None = None) -> DataFrame:
    """The records of some topics as a stream, from live servers if their addresses are given."""
    if bootstrap_servers:
        return TopicLog(spark, bootstrap_servers=bootstrap_servers).read_stream(",".join(topics))
    archive = parquet_stream(spark, table_path(tables_dir, "topic_records"), RECORD_SCHEMA)
    return archive.where(F.col("topic").isin(*topics))


def _run(stream: DataFrame, work: str, take: Callable[[DataFrame], None]) -> None:
    """Hands every batch of new rows to ``take`` until the available input is processed."""
    (stream.writeStream.foreachBatch(lambda batch, _: take(batch))
     .option("checkpointLocation", os.path.join(work, "checkpoint")).trigger(availableNow=True).start().awaitTermination())


DAILY_SITE_TRAFFIC_SQL = f"""WITH {PARSED_LOG_CTE},
typed AS (
  SELECT try_strptime(g.time, '%d/%b/%Y:%H:%M:%S %z') AS time, g.host AS host, TRY_CAST(g.status AS INTEGER) AS status,
         TRY_CAST(g.size AS BIGINT) AS size, regexp_extract_all(g.request, '\\S+')[2] AS url
  FROM parsed WHERE ok)
SELECT CAST(time AS DATE) AS day, split_part(url, '?', 1) AS path, count(*) AS requests, count(DISTINCT host) AS hosts,
  CAST(sum(coalesce(size, 0)) AS BIGINT) AS bytes, count(*) FILTER (status >= 400) AS errors
FROM typed WHERE time IS NOT NULL GROUP BY ALL"""

SITE_LOG_SCHEMA = ("file STRING, ingest_ts TIMESTAMP, host STRING, user STRING, time TIMESTAMP, request STRING, status INT, size BIGINT, "
                   "referer STRING, agent STRING, path STRING, line STRING, readable BOOLEAN, day DATE")


def ingest_site_log(lines: DataFrame, work: str) -> None:
    """Parses new log lines once and appends them to the table under ``work``.

    Its partitions are the UTC days of the logged times, however late a line arrives, and one for unreadable lines,
    which keep their text.  Spark's file sink records the files of each batch, so a
    batch that runs again adds nothing.
    """
    parsed = parse_access_log(lines, keep=("file", "ingest_ts", "line"))
    readable = F.col("time").isNotNull()
    day = F.date_from_unix_date(F.floor(F.unix_seconds("time") / 86400).cast("int"))
    landed = parsed.select("file", "ingest_ts", "host", "user", "time", "request", "status", "size", "referer", "agent",
                           F.substring_index(request_url(F.col("request")), "?", 1).alias("path"),
                           F.when(~readable, F.col("line")).alias("line"), readable.alias("readable"), day.alias("day"))
    (landed.writeStream.format("parquet").partitionBy("readable", "day").option("path", os.path.join(work, "log"))
     .option("checkpointLocation", os.path.join(work, "checkpoint")).trigger(availableNow=True).start().awaitTermination())


def site_log(spark: SparkSession, work: str) -> tuple[DataFrame, DataFrame]:
    """The parsed lines, partitioned by day, and the unreadable ones with their file."""
    folder = os.path.join(work, "log")
    held = spark.read.schema(SITE_LOG_SCHEMA).parquet(folder) if path_exists(spark, folder) else spark.createDataFrame([], SITE_LOG_SCHEMA)
    return held.where("readable").drop("line", "readable"), held.where("NOT readable").select("file", "ingest_ts", "line")


def traffic_by_page(lines: DataFrame) -> DataFrame:
    """Requests, distinct hosts, bytes and errors of each page and day.

    Hosts are summed up first, so that a page with most of the requests is spread over many tasks.
    """
    by_host = lines.groupBy("day", "path", "host").agg(
        F.count("*").alias("requests"), F.sum(F.coalesce("size", F.lit(0))).alias("bytes"), F.count_if(F.col("status") >= 400).alias("errors"))
    return by_host.groupBy("day", "path").agg(F.sum("requests").alias("requests"), F.count("host").alias("hosts"),
                                              F.sum("bytes").alias("bytes"), F.sum("errors").alias("errors"))


def daily_site_traffic(spark: SparkSession, tables_dir: str, work_dir: str | None = None, spool_dir: str | None = None) -> DataFrame:
    """Takes in new web-log lines and reports the traffic of every page and day.

    ``spool_dir`` names a folder of raw log files to read instead of the table.
    """
    work = work_dir or shared_folder(spark, "site-traffic")
    ingest_site_log(log_lines(spark, tables_dir, spool_dir), work)
    return traffic_by_page(site_log(spark, work)[0])


TOPIC_CURRENT_STATE_SQL = """SELECT topic, msg_key, msg_value, part_id, log_offset, ts FROM (
  SELECT *, row_number() OVER (PARTITION BY topic, msg_key ORDER BY ts DESC, part_id DESC) AS latest FROM (
    SELECT *, row_number() OVER (PARTITION BY topic, msg_key, part_id ORDER BY log_offset DESC) AS last_one
    FROM topic_records WHERE msg_key IS NOT NULL) p
  WHERE last_one = 1) k
WHERE latest = 1"""

ALL_TOPICS = ("greetings", "sensor_feed", "audit_trail")


def latest_by_key(rows: DataFrame) -> DataFrame:
    """The latest record of each key: the last of each partition, and of these the one with the greatest time."""
    return (rows.groupBy("topic", "msg_key").agg(F.max(F.struct("ts", "part_id", "log_offset", "msg_value")).alias("last"))
            .select("topic", "msg_key", "last.msg_value", "last.part_id", "last.log_offset", "last.ts"))


def topic_current_state(spark: SparkSession, tables_dir: str, topics: Sequence[str] = ALL_TOPICS, work_dir: str | None = None,
                        bootstrap_servers: str | None = None, connector: str | None = None,
                        connector_options: dict[str, str] | None = None) -> DataFrame:
    """Merges new records of ``topics`` into a keyed store and returns the latest record of every key.

    The store keeps the last record of each key and partition.  With ``connector``, a Spark data source whose tables
    replace rows of the same key (topic, msg_key, part_id), each batch also goes there.
    """
    work = work_dir or shared_folder(spark, "topic-state")
    store = KeyedTable(spark, os.path.join(work, "records"), ["topic", "msg_key", "part_id"], RECORD_SCHEMA, order=["log_offset"])

    def take(batch: DataFrame) -> None:
        keyed = batch.where(F.col("msg_key").isNotNull())
        store.merge(keyed)
        if connector:
            last = store.lookup(keyed)
            last.write.format(connector).options(**(connector_options or {})).mode("append").save()

    _run(records(spark, tables_dir, topics, bootstrap_servers), work, take)
    return latest_by_key(store.read())


DEVICE_HOURLY_READINGS_SQL = """SELECT device, date_trunc('hour', ts) AS hour_start, count(*) AS n,
  min(reading) AS min_reading, max(reading) AS max_reading, avg(reading) AS mean_reading
FROM (
  SELECT json_extract_string(msg_value, '$.device') AS device, CAST(json_extract_string(msg_value, '$.reading') AS DOUBLE) AS reading,
         min(ts) AS ts
  FROM topic_records
  WHERE topic = 'sensor_feed' AND json_valid(msg_value) AND json_type(msg_value) = 'OBJECT'
    AND json_type(msg_value, '$.device') = 'VARCHAR' AND json_type(msg_value, '$.reading') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
  GROUP BY msg_value, device, reading) r
GROUP BY ALL"""

READING_SCHEMA = "msg_value STRING, device STRING, reading DOUBLE, ts TIMESTAMP, earlier BIGINT"


def reading_of(value: Column) -> tuple[Column, Column]:
    """Device and reading of a sensor message; both NULL unless it is one JSON object with a text and a number there."""
    parsed = whole_json(value)
    kind = lambda path: F.schema_of_variant(F.try_variant_get(parsed, path, "variant"))
    good = (F.schema_of_variant(parsed).startswith("OBJECT") & (kind("$.device") == "STRING")
            & kind("$.reading").rlike("^(BIGINT|DOUBLE|FLOAT|DECIMAL)"))
    return tuple(F.when(good, F.try_variant_get(parsed, f"$.{name}", t)) for name, t in (("device", "string"), ("reading", "double")))


def hourly_readings(readings: DataFrame) -> DataFrame:
    """Number, extremes and mean of the readings of each device and UTC hour."""
    value = F.col("reading")
    return readings.groupBy("device", utc_hour(F.col("ts")).alias("hour_start")).agg(
        F.count("*").alias("n"), F.min(value).alias("min_reading"), F.max(value).alias("max_reading"), F.avg(value).alias("mean_reading"))


def reading_tables(spark: SparkSession, work: str) -> tuple[KeyedTable, KeyedTable]:
    """The readings, each message once at its earliest time, and the places of broken messages."""
    return (KeyedTable(spark, os.path.join(work, "readings"), ["msg_value"], READING_SCHEMA, order=["earlier"]),
            KeyedTable(spark, os.path.join(work, "rejects"), ["topic", "part_id", "log_offset"], "topic STRING, part_id INT, log_offset BIGINT"))


def device_hourly_readings(spark: SparkSession, tables_dir: str, topic: str = "sensor_feed", work_dir: str | None = None,
                           bootstrap_servers: str | None = None) -> DataFrame:
    """Takes in new sensor messages and reports every device by the hour.

    A message sent again counts once, in the hour of its earliest copy; if that one arrives late, the reading moves.
    """
    work = work_dir or shared_folder(spark, "device-readings")
    readings, rejects = reading_tables(spark, work)

    def take(batch: DataFrame) -> None:
        device, reading = reading_of(F.col("msg_value"))
        told = batch.select("*", device.alias("device"), reading.alias("reading"), (-F.unix_micros("ts")).alias("earlier")).persist()
        readings.merge(told.where("device IS NOT NULL"))
        rejects.merge(told.where("device IS NULL"))
        told.unpersist()

    _run(records(spark, tables_dir, [topic], bootstrap_servers), work, take)
    return hourly_readings(readings.read())
