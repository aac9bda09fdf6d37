"""A departure board that runs for days while timetables arrive and are revised.

Polls and schedule messages are read as one stream. Both are kept in tables by
service date; after each batch the boards of the dates it touched are made anew
from these tables. A poll sees what had reached the broker by its own time, so
its board is the same whatever came first and however the stream was cut into
batches, and a batch that runs again after a stop changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from railyard.functions.clock import sql_clock_text
from railyard.functions.records import ymd
from railyard.functions.trip import sql_trip_state
from railyard.operators.board import departure_window
from railyard.plans.board import board_rows
from railyard.session import work_dir
from railyard.sources.partitioned import merge_partitions, read_partitions, replace_partitions
from railyard.sources.topics import TOPIC_SCHEDULE, decode, sql_decode
from railyard.streaming.sources import instant_stream, topic_stream

PLAN_SCHEMA = ("msg_offset bigint, broker_ts timestamp_ntz, trn_no string, dptre_stn_nm string, arvl_stn_nm string, "
               "trn_plan_dptre_dt string, trn_plan_arvl_dt string, run_ymd string")
POLL_SCHEMA = "instant_id bigint, station_nm string, as_of timestamp_ntz, poll_ymd string"
BOARD_SCHEMA = ("instant_id bigint, board_pos int, msg_offset bigint, trn_no string, dptre_stn_nm string, "
                "arvl_stn_nm string, plan_dep string, plan_arr string, status string, progress_pct int")
BOARD_COLUMNS = [c.split()[0] for c in BOARD_SCHEMA.split(", ")]


def _names(schema: str) -> list[str]:
    return [c.split()[0] for c in schema.split(", ")]


def scheduled_plans(messages: DataFrame) -> DataFrame:
    """Timetable rows of schedule messages that name a run."""
    rows = decode(messages, TOPIC_SCHEDULE, keep=("msg_offset", "broker_ts"))
    return rows.where(F.col("run_ymd").isNotNull() & F.col("trn_no").isNotNull()).select(*_names(PLAN_SCHEMA))


def known_boards(plans: DataFrame, instants: DataFrame, n: int = 5, lookback_min: int = 15) -> DataFrame:
    """Each poll's next ``n`` departures by the timetable known at that moment.

    ``plans`` are rows of ``scheduled_plans``. A message counts from when it
    reached the broker until one about the same run with a higher offset has,
    also when that moved the run to another station. A poll meets its own
    station's departures of its date, no others.
    """
    later = Window.partitionBy("run_ymd", "trn_no").orderBy(F.desc("msg_offset")).rowsBetween(Window.unboundedPreceding, -1)
    current = plans.withColumn("replaced_ts", F.min("broker_ts").over(later)).where(
        F.col("replaced_ts").isNull() | (F.col("replaced_ts") > F.col("broker_ts")))
    known = departure_window(current, instants, lookback_min).where(
        (F.col("broker_ts") <= F.col("as_of")) & (F.col("replaced_ts").isNull() | (F.col("replaced_ts") > F.col("as_of"))))
    first = Window.partitionBy("instant_id").orderBy("msg_offset")
    rows = known.withColumn("board_pos", F.row_number().over(first)).where(F.col("board_pos") <= n)
    return board_rows(rows, "msg_offset")


def update_boards(polls: DataFrame, messages: DataFrame, root: str) -> None:
    """Add a batch of polls and schedule messages and renew the boards of their dates."""
    spark = polls.sparkSession
    plans = scheduled_plans(messages)
    polls = polls.select("instant_id", "station_nm", "as_of", ymd("as_of").alias("poll_ymd"))
    dates = [r[0] for r in plans.select("run_ymd").union(polls.select("poll_ymd")).distinct().collect()]
    merge_partitions(plans, plans.select("run_ymd"), f"{root}/timetable", lambda t: t.dropDuplicates(["msg_offset"]))
    merge_partitions(polls, polls.select("poll_ymd"), f"{root}/polls", lambda t: t.dropDuplicates(["instant_id"]))
    polled = read_partitions(spark, f"{root}/polls", POLL_SCHEMA).where(F.col("poll_ymd").isin(dates))
    timetable = read_partitions(spark, f"{root}/timetable", PLAN_SCHEMA).where(F.col("run_ymd").isin(dates))
    boards = known_boards(timetable, polled.drop("poll_ymd"))
    replace_partitions(boards.withColumn("poll_ymd", ymd("as_of")).drop("as_of"), polled.select("poll_ymd"), f"{root}/status")


def start_live_board(instants: DataFrame, messages: DataFrame, root: str, trigger: str = "10 seconds") -> StreamingQuery:
    """Keep the status table below ``root`` current from a stream of polls and one of topic messages.

    ``trigger`` is the time between batches, or ``availableNow`` to stop when
    everything has been read. Started again with the same ``root``, the board
    goes on where it stopped.
    """
    schedule = messages.where(F.col("topic") == TOPIC_SCHEDULE).select("topic", "msg_offset", "broker_ts", "value")

    def each(batch: DataFrame, _batch_id: int) -> None:
        batch = batch.persist()
        try:
            if not batch.isEmpty():
                update_boards(batch.where(F.col("topic").isNull()), batch.where(F.col("topic").isNotNull()), root)
        finally:
            batch.unpersist()
    writer = (instants.unionByName(schedule, allowMissingColumns=True).writeStream.foreachBatch(each)
              .option("checkpointLocation", f"{root}/_checkpoint"))
    writer = writer.trigger(availableNow=True) if trigger == "availableNow" else writer.trigger(processingTime=trigger)
    return writer.start()


def read_live_boards(spark: SparkSession, root: str) -> DataFrame:
    return read_partitions(spark, f"{root}/status", f"{BOARD_SCHEMA}, poll_ymd string").select(*BOARD_COLUMNS)


def run_live_timetable_board(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = work_dir(spark, "live_timetable_board")
    start_live_board(instant_stream(spark, tables_dir), topic_stream(spark, tables_dir), root,
                     "availableNow").awaitTermination()
    return read_live_boards(spark, root)


# ------------------------------------------- expected results as DuckDB SQL ---

_STATE = sql_trip_state("as_of", "plan_dep", "plan_arr")

LIVE_TIMETABLE_BOARD_SQL = f"""
WITH d AS ({sql_decode(TOPIC_SCHEDULE, "msg_offset, broker_ts")}),
k AS (SELECT i.instant_id, i.as_of, i.station_nm, d.*,
             row_number() OVER (PARTITION BY i.instant_id, d.trn_no ORDER BY d.msg_offset DESC) AS nth
      FROM board_instants i JOIN d ON d.run_ymd = strftime(i.as_of, '%Y%m%d') AND d.broker_ts <= i.as_of
      WHERE d.trn_no IS NOT NULL),
b AS (SELECT *, CAST(row_number() OVER (PARTITION BY instant_id ORDER BY msg_offset) AS INTEGER) AS board_pos,
             {sql_clock_text('trn_plan_dptre_dt', '--:--')} AS plan_dep,
             {sql_clock_text('trn_plan_arvl_dt', '--:--')} AS plan_arr
      FROM k WHERE nth = 1 AND dptre_stn_nm = station_nm
        AND {sql_clock_text('trn_plan_dptre_dt', '99:99')} >= strftime(as_of - INTERVAL 15 MINUTE, '%H:%M'))
SELECT instant_id, board_pos, msg_offset, coalesce(trn_no, '?') AS trn_no,
       coalesce(dptre_stn_nm, '?') AS dptre_stn_nm, coalesce(arvl_stn_nm, '?') AS arvl_stn_nm,
       plan_dep, plan_arr, {_STATE[1]} AS status, {_STATE[2]} AS progress_pct
FROM b WHERE board_pos <= 5
"""
