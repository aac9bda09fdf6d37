"""Stream jobs that keep tables up to date: replay dedup, per-line summary, delay upsert, board stream.

* Replays of a delay message carry identical value bytes and reach the broker
  within five minutes of the first copy. Each batch is merged into a table
  with one row per payload, the copy with the lowest offset; only the days
  that lie within five minutes of the batch's own messages are read. A message
  is never late: files may come in any order, and a first copy that comes
  after its replay takes the replay's place.
* The per-line summary is computed from that table.
* The delay upsert keeps, per run, the message with the latest producer
  ``created_at`` (ties: higher offset), merged by service date.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railyard.functions.clock import iso_timestamp
from railyard.functions.records import ymd
from railyard.plans.board import BOARD_COLUMNS, departure_board
from railyard.session import work_dir
from railyard.sources.partitioned import merge_partitions, read_partitions
from railyard.sources.tables import run_plans
from railyard.sources.topics import (DELAY_FIELDS, TOPIC_DELAY, decode, sql_decode, typed_field,
                                     value_doc)
from railyard.streaming.sinks import BatchTableWriter, read_batches
from railyard.streaming.sources import instant_stream, topic_stream

REPLAY_BOUND = "INTERVAL 5 MINUTES"
FIRST_COPY_SCHEMA = ("payload string, msg_offset bigint, broker_ts timestamp_ntz, run_ymd string, "
                     "trn_no string, mrnt_nm string, arr_delay int, broker_ymd string")


def _delay_fields(df: DataFrame, names) -> DataFrame:
    kinds = dict(DELAY_FIELDS)
    doc = value_doc("value")
    return df.select("*", *[typed_field(doc, n, kinds[n]).alias(n) for n in names])


def first_copies(rows: DataFrame) -> DataFrame:
    """Of the rows of each payload, the one with the lowest offset."""
    others = F.struct(*[c for c in rows.columns if c != "payload"])
    return rows.groupBy("payload").agg(F.min_by(others, "msg_offset").alias("first")).select("payload", "first.*")


def merge_first_copies(messages: DataFrame, path: str) -> None:
    """Merge a batch of delay messages into the table of first copies at ``path``."""
    rows = _delay_fields(messages.select("msg_offset", "broker_ts", "value"),
                         ["run_ymd", "trn_no", "mrnt_nm", "arr_delay"])
    rows = rows.withColumns({"payload": F.sha2("value", 256), "broker_ymd": ymd("broker_ts")}).drop("value")
    near = F.array(*[ymd(F.expr(f"broker_ts {sign} {REPLAY_BOUND}")) for sign in "-+"])
    touched = messages.select(F.explode(near).alias("broker_ymd"))
    merge_partitions(rows, touched, path, first_copies)


def read_first_copies(spark: SparkSession, path: str) -> DataFrame:
    return read_partitions(spark, path, FIRST_COPY_SCHEMA)


def line_summary(first: DataFrame) -> DataFrame:
    """Messages, known and late arrivals and mean arrival delay per line (a missing line is its own group)."""
    return first.groupBy("mrnt_nm").agg(
        F.count("*").alias("messages"), F.count("arr_delay").alias("arr_known"),
        F.count_if(F.col("arr_delay") > 0).alias("arr_late"), F.avg("arr_delay").alias("mean_arr_delay"))


UPSERT_COLUMNS = ["run_ymd", "trn_no", "msg_offset", "mrnt_nm", "dptre_stn_nm", "arvl_stn_nm",
                  "plan_dep", "plan_arr", "real_dep", "real_arr", "dep_delay", "arr_delay",
                  "dep_status", "arr_status"]


def latest_per_run(rows: DataFrame) -> DataFrame:
    """One row per (run_ymd, trn_no): latest valid ``created_at``, then highest offset.

    ``rows`` carry ``created_ts`` (null when unreadable, ordered before any
    valid time) and ``msg_offset``.
    """
    order = F.struct(F.col("created_ts").isNotNull().alias("valid"), "created_ts", "msg_offset")
    payload = F.struct(*[c for c in rows.columns if c not in ("run_ymd", "trn_no")])
    return (rows.groupBy("run_ymd", "trn_no").agg(F.max_by(payload, order).alias("p"))
            .select("run_ymd", "trn_no", "p.*"))


def delay_upserts(messages: DataFrame) -> DataFrame:
    """Decoded delay messages reduced to one candidate row per run."""
    d = decode(messages, TOPIC_DELAY)
    d = (d.where(F.col("run_ymd").isNotNull() & F.col("trn_no").isNotNull())
         .withColumn("created_ts", iso_timestamp("created_at")))
    return latest_per_run(d.select(*UPSERT_COLUMNS, "created_ts"))


def merge_delays(messages: DataFrame, path: str) -> None:
    """Merge a batch of delay messages into the serving table at ``path``, one row per run."""
    rows = delay_upserts(messages)
    merge_partitions(rows, rows.select("run_ymd"), path, latest_per_run)


def read_delays(spark: SparkSession, path: str) -> DataFrame:
    """The delay serving table: one current row per run."""
    kinds = dict(DELAY_FIELDS) | {"msg_offset": "bigint"}
    schema = ", ".join(f"{c} {kinds[c] if kinds[c] in ('int', 'bigint') else 'string'}" for c in UPSERT_COLUMNS)
    return read_partitions(spark, path, schema).select(*UPSERT_COLUMNS)


# ------------------------------------------------------------ run functions ---

def _run_batches(query_df: DataFrame, root: str, transform) -> None:
    (query_df.writeStream.foreachBatch(BatchTableWriter(f"{root}/table", transform=transform))
     .option("checkpointLocation", f"{root}/_checkpoint")
     .trigger(availableNow=True).start().awaitTermination())


def merge_topic(stream: DataFrame, root: str, merge: Callable[[DataFrame, str], None],
                topic: str = TOPIC_DELAY) -> None:
    """Merge every batch of one topic that has arrived into the table ``root/table``.

    Merging a batch twice changes nothing, so a restart may replay the last one.
    """
    def each(batch: DataFrame, _batch_id: int) -> None:
        batch = batch.persist()
        try:
            if not batch.isEmpty():
                merge(batch, f"{root}/table")
        finally:
            batch.unpersist()
    (stream.where(F.col("topic") == topic).writeStream.foreachBatch(each)
     .option("checkpointLocation", f"{root}/_checkpoint")
     .trigger(availableNow=True).start().awaitTermination())


def run_stream_delay_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = work_dir(spark, "stream_delay_dedup")
    merge_topic(topic_stream(spark, tables_dir), root, merge_first_copies)
    return read_first_copies(spark, f"{root}/table").select("msg_offset", "broker_ts", "run_ymd", "trn_no", "arr_delay")


def run_stream_line_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = work_dir(spark, "stream_line_delay")
    merge_topic(topic_stream(spark, tables_dir), root, merge_first_copies)
    return line_summary(read_first_copies(spark, f"{root}/table"))


def run_delay_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = work_dir(spark, "delay_upsert")
    merge_topic(topic_stream(spark, tables_dir), root, merge_delays)
    return read_delays(spark, f"{root}/table")


def board_batch(read_plans: Callable[[SparkSession], DataFrame]):
    """``foreachBatch`` transform: the departure board of one batch of poll instants.

    ``read_plans`` is called for every batch, so that a timetable that lands
    while the stream runs is on the next boards. The batch's service dates (a
    handful per trigger) become a literal filter that reaches the timetable
    scan, so a batch reads only its own days.
    """
    def transform(batch: DataFrame, _batch_id: int) -> DataFrame:
        dates = [r[0] for r in batch.select(ymd("as_of")).distinct().collect()]
        return departure_board(read_plans(batch.sparkSession).where(F.col("run_ymd").isin(dates)), batch)
    return transform


def stream_boards(instants: DataFrame, read_plans: Callable[[SparkSession], DataFrame], root: str) -> DataFrame:
    """Append the boards of all polls that have arrived to ``root/table``; returns all boards so far."""
    _run_batches(instants, root, board_batch(read_plans))
    return read_batches(instants.sparkSession, f"{root}/table").select(*BOARD_COLUMNS)


def run_stream_board(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream_boards(instant_stream(spark, tables_dir), lambda session: run_plans(session, tables_dir),
                         work_dir(spark, "stream_board"))


# ------------------------------------------- expected results as DuckDB SQL ---

_DELAY_DECODED = sql_decode(TOPIC_DELAY, "msg_offset, broker_ts, value")

STREAM_DELAY_DEDUP_SQL = f"""
WITH d AS ({_DELAY_DECODED}),
f AS (SELECT value, min(msg_offset) AS msg_offset FROM d GROUP BY value)
SELECT d.msg_offset, d.broker_ts, d.run_ymd, d.trn_no, d.arr_delay FROM d JOIN f USING (msg_offset)
"""

STREAM_LINE_DELAY_SQL = f"""
WITH d AS ({_DELAY_DECODED}),
f AS (SELECT DISTINCT ON (value) * FROM d ORDER BY value, msg_offset)
SELECT mrnt_nm, count(*) AS messages, count(arr_delay) AS arr_known,
       count(*) FILTER (WHERE arr_delay > 0) AS arr_late, avg(arr_delay) AS mean_arr_delay
FROM f GROUP BY mrnt_nm
"""

DELAY_UPSERT_SQL = f"""
WITH d AS ({sql_decode(TOPIC_DELAY)}),
t AS (SELECT *, CASE WHEN regexp_matches(coalesce(created_at, ''),
                      '^\\d{{4}}-\\d{{2}}-\\d{{2}}[T ]\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,6}})?$')
                      THEN try_cast(replace(created_at, 'T', ' ') AS TIMESTAMP) END AS created_ts
      FROM d WHERE run_ymd IS NOT NULL AND trn_no IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY run_ymd, trn_no
                                   ORDER BY created_ts IS NOT NULL DESC, created_ts DESC, msg_offset DESC) AS k
      FROM t)
SELECT run_ymd, trn_no, msg_offset, mrnt_nm, dptre_stn_nm, arvl_stn_nm, plan_dep, plan_arr, real_dep,
       real_arr, dep_delay, arr_delay, dep_status, arr_status
FROM r WHERE k = 1
"""
