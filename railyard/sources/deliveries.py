"""What a topic's loads received: identity of messages, and gaps in what arrived."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railyard.sources.tables import load_table

OFFSETS_TOGETHER = 100_000


def message_id(part_offset: str, topic_partition: str) -> Column:
    """One number for a message of a topic, whose partitions each count by themselves.

    It rises with the offset within a partition; a topic has fewer than 65,536 partitions.
    """
    return F.col(part_offset).cast("long") * 65536 + F.col(topic_partition)


def lost_messages(log: DataFrame) -> DataFrame:
    """Runs of offsets that never arrived although a lower and a higher one of the partition did.

    ``log`` has a row per delivery: topic, topic_partition, part_offset and
    broker_ts. Repeated deliveries count once, negative offsets are no messages,
    and order does not matter. Neighbours are looked for within ranges of
    offsets, then between the ends of the ranges, so that a topic with most of
    the messages is no one task's work.
    """
    partition = ["topic", F.col("topic_partition").cast("long").alias("topic_partition")]
    came = log.where(F.col("part_offset") >= 0).groupBy(*partition, "part_offset").agg(
        F.min("broker_ts").alias("broker_ts")).withColumn("range", F.floor(F.col("part_offset") / OFFSETS_TOGETHER))
    near = Window.partitionBy("topic", "topic_partition", "range").orderBy("part_offset")
    inside = came.select("topic", "topic_partition", F.col("part_offset").alias("below"), F.lead("part_offset").over(near).alias("above"),
                         F.col("broker_ts").alias("after_ts"), F.lead("broker_ts").over(near).alias("before_ts"))
    ends = came.groupBy("topic", "topic_partition", "range").agg(
        F.min("part_offset").alias("first"), F.min_by("broker_ts", "part_offset").alias("first_ts"),
        F.max("part_offset").alias("last"), F.max_by("broker_ts", "part_offset").alias("last_ts"))
    along = Window.partitionBy("topic", "topic_partition").orderBy("range")
    between = ends.select("topic", "topic_partition", F.col("last"), F.lead("first").over(along),
                          F.col("last_ts"), F.lead("first_ts").over(along))
    return inside.union(between).where(F.col("above") > F.col("below") + 1).select(
        "topic", "topic_partition", (F.col("below") + 1).alias("first_offset"), (F.col("above") - 1).alias("last_offset"),
        (F.col("above") - F.col("below") - 1).alias("lost"), "after_ts", "before_ts")


def run_lost_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lost_messages(load_table(spark, tables_dir, "load_log"))


LOST_MESSAGES_SQL = """
WITH d AS (SELECT topic, topic_partition, part_offset, min(broker_ts) AS ts FROM load_log WHERE part_offset >= 0 GROUP BY ALL),
n AS (SELECT *, lead(part_offset) OVER w AS above, lead(ts) OVER w AS before_ts FROM d
      WINDOW w AS (PARTITION BY topic, topic_partition ORDER BY part_offset))
SELECT topic, topic_partition, part_offset + 1 AS first_offset, above - 1 AS last_offset, above - part_offset - 1 AS lost,
       ts AS after_ts, before_ts
FROM n WHERE above > part_offset + 1
"""
