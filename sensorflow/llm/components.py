"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.session import new_work_dir


def saved(frame: DataFrame, name: str) -> DataFrame:
    """``frame`` written to a new folder of shared storage and read from there."""
    path = new_work_dir(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def _to_smallest(links: DataFrame) -> DataFrame:
    """``links`` with ``least``, the smallest of each node ``a`` and its partners ``b``."""
    least = links.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    return links.join(least, "a")


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest reachable id, of every node that is not that smallest one.

    ``links`` has node columns ``a`` and ``b`` in any direction; repeats, self
    links and an empty table are fine.  Each round is written out, so a lost
    executor costs one round at most.
    """
    spark = links.sparkSession
    edges, before = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b"), None
    while True:
        both = edges.union(edges.select("b", "a"))
        large = _to_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        near = _to_smallest(large.distinct())
        path = new_work_dir(spark, "components")
        near.select(F.explode(F.array(F.struct("a", F.col("least").alias("b")),
                                      F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("e")).select(
            "e.a", "e.b").where("a <> b").distinct().write.parquet(path)
        edges = spark.read.schema("a long, b long").parquet(path)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
        before = now
