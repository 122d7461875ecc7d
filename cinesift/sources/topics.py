"""Topics of a partitioned record log.

``TopicLog`` publishes string records to topics and reads them back, in
batch or as a stream.  With ``bootstrap_servers`` it talks to a Kafka
cluster through Spark's Kafka source and sink.  Without one, each topic is
a folder of Parquet record files under ``root``, partitioned by record
partition; streaming publishes go through Spark's file sink, whose commit
log lets a streaming reader see only committed files.

Keyed records go to partition pmod(hash(key), partitions), so equal keys
always share a partition.  Unkeyed records stick to one partition per
writing task, as a sticky partitioner does.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

FILE_RECORD_SCHEMA = ("msg_key STRING, msg_value STRING, ts TIMESTAMP, part_id INT")


class TopicLog:
    def __init__(self, spark: SparkSession, root: str | None = None,
                 bootstrap_servers: str | None = None, partitions: int = 3):
        if not root and not bootstrap_servers:
            raise ValueError("a topic log needs a root folder or bootstrap servers")
        self.spark = spark
        self.root = root
        self.servers = bootstrap_servers
        self.partitions = partitions

    # ---------------------------------------------------------------- write
    def _records(self, df: DataFrame, value: Column, key: Column | None,
                 partitions: int) -> DataFrame:
        key = key if key is not None else F.lit(None).cast("string")
        part = F.when(key.isNull(), F.pmod(F.spark_partition_id(), F.lit(partitions))) \
            .otherwise(F.pmod(F.hash(key), F.lit(partitions)))
        return df.select(key.cast("string").alias("msg_key"), value.cast("string").alias("msg_value"),
                         F.current_timestamp().alias("ts"), part.cast("int").alias("part_id"))

    def _kafka_rows(self, df: DataFrame, topic: str, value: Column,
                    key: Column | None) -> DataFrame:
        cols = [value.cast("string").alias("value"), F.lit(topic).alias("topic")]
        if key is not None:
            cols.append(key.cast("string").alias("key"))
        return df.select(*cols)

    def topic_dir(self, topic: str) -> str:
        return os.path.join(self.root, f"topic={topic}")

    def publish(self, df: DataFrame, topic: str, value: Column, key: Column | None = None,
                partitions: int | None = None) -> None:
        """Append ``df`` as records of ``topic`` (value and optional key as strings)."""
        if self.servers:
            (self._kafka_rows(df, topic, value, key).write.format("kafka")
             .option("kafka.bootstrap.servers", self.servers).save())
            return
        records = self._records(df, value, key, partitions or self.partitions)
        records.write.mode("append").partitionBy("part_id").parquet(self.topic_dir(topic))

    def publish_stream(self, stream: DataFrame, topic: str, value: Column,
                       checkpoint_dir: str, key: Column | None = None,
                       partitions: int | None = None) -> StreamingQuery:
        """Publish a stream until its available input is processed."""
        if self.servers:
            writer = (self._kafka_rows(stream, topic, value, key).writeStream.format("kafka")
                      .option("kafka.bootstrap.servers", self.servers))
        else:
            writer = (self._records(stream, value, key, partitions or self.partitions)
                      .writeStream.format("parquet").partitionBy("part_id")
                      .option("path", self.topic_dir(topic)))
        return (writer.option("checkpointLocation", checkpoint_dir)
                .trigger(availableNow=True).start())

    # ----------------------------------------------------------------- read
    def _kafka_reader(self, reader, topics: Sequence[str], start: str):
        return (reader.format("kafka").option("kafka.bootstrap.servers", self.servers)
                .option("subscribe", ",".join(topics)).option("startingOffsets", start))

    @staticmethod
    def _decode_kafka(df: DataFrame) -> DataFrame:
        return df.select("topic", F.col("partition").alias("part_id"),
                         F.col("offset").alias("log_offset"),
                         F.col("key").cast("string").alias("msg_key"),
                         F.col("value").cast("string").alias("msg_value"),
                         F.col("timestamp").alias("ts"))

    def read(self, topics: Sequence[str]) -> DataFrame:
        """Every record of ``topics`` from the earliest offset, decoded as text."""
        if self.servers:
            return self._decode_kafka(self._kafka_reader(self.spark.read, topics, "earliest")
                                      .load())
        frames = [self.spark.read.schema(FILE_RECORD_SCHEMA).parquet(self.topic_dir(t))
                  .select(F.lit(t).alias("topic"), "part_id", "msg_key", "msg_value", "ts")
                  for t in topics]
        out = frames[0]
        for frame in frames[1:]:
            out = out.unionByName(frame)
        return out

    def read_stream(self, topic: str, start: str = "earliest") -> DataFrame:
        """The records of one topic as a stream (checkpoints track progress)."""
        if self.servers:
            return self._decode_kafka(
                self._kafka_reader(self.spark.readStream, [topic], start).load())
        return (self.spark.readStream.schema(FILE_RECORD_SCHEMA).parquet(self.topic_dir(topic))
                .select(F.lit(topic).alias("topic"), "part_id", "msg_key", "msg_value", "ts"))
