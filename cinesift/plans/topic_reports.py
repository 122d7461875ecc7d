"""Batch reports over an archive of a partitioned message log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinesift.operators.relational import top_k
from cinesift.tables import read_table

RECORD_COLUMNS = ("topic", "part_id", "log_offset", "msg_key", "msg_value", "ts")


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "topic_records").select(*RECORD_COLUMNS)


DELIVERY_AUDIT_SQL = """SELECT topic, part_id, count(*) AS n, min(log_offset) AS first_offset,
  max(log_offset) AS last_offset, max(ts) AS last_ts
FROM topic_records GROUP BY topic, part_id"""


def delivery_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records, offset range and latest time per topic partition."""
    return _records(spark, tables_dir).groupBy("topic", "part_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("log_offset").alias("first_offset"),
        F.max("log_offset").alias("last_offset"), F.max("ts").alias("last_ts"))


KEY_AFFINITY_SQL = """SELECT topic, msg_key, count(DISTINCT part_id) AS n_partitions,
  count(*) AS n
FROM topic_records WHERE msg_key IS NOT NULL GROUP BY topic, msg_key"""


def key_affinity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partitions and records per key; more than one partition breaks affinity.

    The distinct count is planned as a de-duplication on (topic, key,
    partition) followed by a count, both partial aggregates, so a hot key is
    never gathered whole.
    """
    keyed = _records(spark, tables_dir).filter(F.col("msg_key").isNotNull())
    per_partition = keyed.groupBy("topic", "msg_key", "part_id").agg(
        F.count(F.lit(1)).alias("n"))
    return per_partition.groupBy("topic", "msg_key").agg(
        F.count(F.lit(1)).alias("n_partitions"), F.sum("n").alias("n"))


def busiest_topic(records: DataFrame) -> str | None:
    row = (records.groupBy("topic").count().orderBy(F.desc("count"), "topic")
           .select("topic").first())
    return None if row is None else row[0]


def topic_replay(spark: SparkSession, tables_dir: str, topic: str | None = None,
                 partition: int = 0, offset: int = 15, n: int = 5) -> DataFrame:
    """The first ``n`` records of one partition at or after ``offset``.

    Without ``topic`` the topic with the most records is replayed.  The
    filters reach the Parquet scan; each task keeps only n rows.
    """
    records = _records(spark, tables_dir)
    if topic is None:
        topic = busiest_topic(records)
    chosen = records.filter((F.col("topic") == topic) & (F.col("part_id") == partition)
                            & (F.col("log_offset") >= offset))
    return top_k(chosen, [F.asc("log_offset")], n)


def topic_replay_sql(topic: str, partition: int = 0, offset: int = 15, n: int = 5) -> str:
    quoted = topic.replace("'", "''")
    return f"""SELECT topic, part_id, log_offset, msg_key, msg_value, ts FROM topic_records
WHERE topic = '{quoted}' AND part_id = {int(partition)} AND log_offset >= {int(offset)}
ORDER BY log_offset LIMIT {int(n)}"""
