"""The whole chain into the serving tables the dashboard reads.

Landed timetable pages become typed plan rows (``plan_ingest``); those are
published as schedule messages into a topic folder; the three topic
ingests then load the schedule folder and the landed realtime and delay
topics into the serving tables, each row with an id assigned at load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railyard.functions.records import KIND_SCHEDULE, iso_text, stamp_col
from railyard.plans.delay import REPORT_STAMP
from railyard.plans.publishing import SCHEDULE_MESSAGE_FIELDS
from railyard.session import work_dir
from railyard.sources.pages import FEED_STRIDE, PAGE_CAP, plan_ingest
from railyard.sources.tables import landed_pages
from railyard.sources.topics import TOPIC_DELAY, TOPIC_REALTIME, TOPIC_SCHEDULE, to_message
from railyard.streaming.ingest import SERVING_TABLES, start_ingest
from railyard.streaming.sinks import read_batches
from railyard.streaming.sources import topic_stream

# Offsets of published schedule messages: request id above the feed position.
OFFSET_REQUEST_SHIFT = 1 << 21


def schedule_messages(plans: DataFrame, stamp=REPORT_STAMP) -> DataFrame:
    """Typed plan rows as schedule-topic messages in the landed-topic layout."""
    tagged = plans.withColumns({"data_type": F.lit(KIND_SCHEDULE),
                                "created_at": F.lit(iso_text(stamp))})
    offset = F.col("request_id") * OFFSET_REQUEST_SHIFT + F.col("src_seq")
    return tagged.select(
        offset.alias("msg_offset"), F.lit(TOPIC_SCHEDULE).alias("topic"),
        F.lit(0).alias("topic_partition"), stamp_col(stamp).alias("broker_ts"),
        F.lit(None).cast("binary").alias("msg_key"),
        to_message(tagged, SCHEDULE_MESSAGE_FIELDS).cast("binary").alias("value"))


def end_to_end_serving(spark: SparkSession, pages: DataFrame, topics_dir: str, root: str,
                       stamp=REPORT_STAMP) -> DataFrame:
    """Run the chain into ``root`` and return (table, id, msg_offset, trn_no) of every served row."""
    assert (PAGE_CAP * FEED_STRIDE) < OFFSET_REQUEST_SHIFT
    schedule_messages(plan_ingest(pages), stamp).write.mode("overwrite").parquet(f"{root}/schedule_topic")
    queries = [
        start_ingest(topic_stream(spark, f"{root}/schedule_topic", glob="*.parquet"),
                     TOPIC_SCHEDULE, root, "availableNow", assign_ids=True),
        start_ingest(topic_stream(spark, topics_dir), TOPIC_REALTIME, root, "availableNow",
                     assign_ids=True),
        start_ingest(topic_stream(spark, topics_dir), TOPIC_DELAY, root, "availableNow",
                     assign_ids=True),
    ]
    for q in queries:
        q.awaitTermination()
    parts = [read_batches(spark, f"{root}/{SERVING_TABLES[t]}")
             .select(F.lit(SERVING_TABLES[t]).alias("table"), "id", "msg_offset", "trn_no")
             for t in (TOPIC_SCHEDULE, TOPIC_REALTIME, TOPIC_DELAY)]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def run_end_to_end_serving(spark: SparkSession, tables_dir: str) -> DataFrame:
    return end_to_end_serving(spark, landed_pages(spark, tables_dir), tables_dir,
                              work_dir(spark, "end_to_end_serving"))
