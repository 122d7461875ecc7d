"""Connected components of links between rows, by label propagation on Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinesift.session import shared_folder


def stored(frame: DataFrame, purpose: str) -> DataFrame:
    """The frame written to a new shared folder and read again, which cuts its lineage."""
    folder = shared_folder(frame.sparkSession, purpose)
    frame.write.parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that it reaches, for every node of ``links`` (columns a and b).

    Each step gives a node the smallest label among its own and its
    neighbours', and then that node's label, so that chains halve.
    """
    both = stored(links.select("a", "b").unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
                  .where("a <> b").distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.min(F.least("a", "b")).alias("component")), "labels")
    while True:
        near = (both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node"))
                .agg(F.min("component").alias("near")))
        nearer = labels.join(near, "node").select("node", F.col("component").alias("old"), F.least("component", "near").alias("via"))
        next_label = labels.select(F.col("node").alias("via"), F.col("component").alias("beyond"))
        step = stored(nearer.join(next_label, "via").select(
            "node", F.least("via", "beyond").alias("component"), (F.least("via", "beyond") < F.col("old")).alias("moved")), "labels")
        labels = step.select("node", "component")
        if step.where("moved").isEmpty():
            return labels
