"""Departure board, train trace and live board jobs over board polls.

The board shows, for each poll, the next planned departures from the polled
station with an estimated status; status is an estimate from the timetable
and the clock, since recorded times arrive only the next morning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railyard.functions.clock import (clock_minute, clock_text, feed_timestamp, sql_clock_minute,
                                      sql_clock_text, sql_feed_timestamp)
from railyard.functions.delay import delay_minutes, sql_delay_minutes
from railyard.functions.records import (KIND_ESTIMATED, board_default, iso_text_col,
                                        service_local, ymd)
from railyard.functions.trip import sql_trip_state, with_trip_state
from railyard.operators.board import (board_top_n, departure_window, not_yet_arrived,
                                      plan_at_instants, tracked_train)
from railyard.operators.stops import first_stops, run_endpoints
from railyard.sources.tables import board_instants, run_plans, stop_records

# Placeholders of the train trace: unknown train, unknown origin or
# destination, unknown station, stop kind / arrival while running, and the
# departure text before the train has left.
TRACE_NO_TRAIN = "00000"
TRACE_NO_STATION = "모름"
TRACE_NO_STOP_STATION = "미확인역"
TRACE_RUNNING = "운행중"
TRACE_NOT_DEPARTED = "출발 전"

BOARD_COLUMNS = ["instant_id", "board_pos", "src_seq", "trn_no", "dptre_stn_nm",
                 "arvl_stn_nm", "plan_dep", "plan_arr", "status", "progress_pct",
                 "data_type", "created_at"]


def departure_board(plans: DataFrame, instants: DataFrame, n: int = 5,
                    lookback_min: int = 15, time_mode: str = "clock") -> DataFrame:
    """For every poll, up to ``n`` next departures with status and progress.

    ``time_mode="clock"`` follows the board's clock-text rules (feed order,
    ``HH:mm`` comparisons, anchors on the poll's date); ``"timestamp"`` uses
    the full planned instants for selection, order and status.
    """
    rows = board_top_n(plans, instants, n, lookback_min, time_mode)
    return board_rows(rows, "src_seq", time_mode).select(
        *BOARD_COLUMNS[:-2], F.lit(KIND_ESTIMATED).alias("data_type"), iso_text_col("as_of").alias("created_at"))


def board_rows(rows: DataFrame, order: str, time_mode: str = "clock") -> DataFrame:
    """Selected (poll, plan) rows with the texts, status and progress that a board shows.

    ``order`` names the column that gives the plan rows' feed order.
    """
    rows = rows.withColumns({
        "plan_dep": clock_text("trn_plan_dptre_dt", "--:--"),
        "plan_arr": clock_text("trn_plan_arvl_dt", "--:--"),
    })
    if time_mode == "timestamp":
        rows = with_trip_state(rows, "as_of", "plan_dep", "plan_arr",
                               feed_timestamp("trn_plan_dptre_dt"),
                               feed_timestamp("trn_plan_arvl_dt"))
    else:
        rows = with_trip_state(rows, "as_of", "plan_dep", "plan_arr")
    return rows.select(
        "instant_id", F.col("board_pos").cast("int"), order,
        board_default("trn_no").alias("trn_no"),
        board_default("dptre_stn_nm").alias("dptre_stn_nm"),
        board_default("arvl_stn_nm").alias("arvl_stn_nm"),
        "plan_dep", "plan_arr", "status", "progress_pct", "as_of")


def board_accuracy(plans: DataFrame, instants: DataFrame, stops: DataFrame, n: int = 5,
                   lookback_min: int = 15) -> DataFrame:
    """Each board row's estimated state against the departure recorded later.

    The board estimates from the timetable and the clock only.  Once the
    run's stops have landed, its first recorded departure shows whether the
    train had really left at the poll instant: ``actual_departed`` is null
    when the run has no readable recorded departure.
    """
    rows = board_top_n(plans, instants, n, lookback_min).withColumns({
        "plan_dep": clock_text("trn_plan_dptre_dt", "--:--"),
        "plan_arr": clock_text("trn_plan_arvl_dt", "--:--"),
    })
    rows = with_trip_state(rows, "as_of", "plan_dep", "plan_arr")
    ends = run_endpoints(stops).select(F.col("run_ymd").alias("poll_ymd"), "trn_no", "first_dep")
    j = rows.join(ends, ["poll_ymd", "trn_no"], "left")
    real_ts = feed_timestamp("first_dep")
    est = F.col("status_code").isin("running", "arrived")
    actual = F.when(real_ts.isNotNull(), real_ts <= F.col("as_of"))
    real_dep = clock_text("first_dep", "--:--")
    return j.select(
        "instant_id", F.col("board_pos").cast("int"), "src_seq", "trn_no", "plan_dep",
        real_dep.alias("real_dep"), delay_minutes("plan_dep", real_dep).alias("dep_delay"),
        "status_code", est.alias("est_departed"), actual.alias("actual_departed"),
        (est == actual).alias("agrees"))


def train_trace(plans: DataFrame, instants: DataFrame, stops: DataFrame, n: int = 5,
                time_mode: str = "clock") -> DataFrame:
    """Per poll, the tracked train and its first ``n`` recorded stops on the previous day."""
    plans = plans.select("src_seq", "run_ymd", "trn_no", "dptre_stn_nm", "arvl_stn_nm", "trn_plan_arvl_dt")
    tracked = tracked_train(plans, instants, time_mode).join(
        instants.select("instant_id", "as_of"), "instant_id")
    tracked = tracked.withColumn("prev_ymd", ymd(F.date_sub(F.to_date("as_of"), 1)))
    keys = tracked.select(F.col("prev_ymd").alias("run_ymd"), "trn_no").distinct()
    wanted = stops.join(keys, ["run_ymd", "trn_no"], "left_semi")
    firsts = first_stops(wanted, n).select(
        F.col("run_ymd").alias("prev_ymd"), "trn_no", "stop_pos", "stn_nm", "stop_se_nm",
        "trn_dptre_dt", "trn_arvl_dt")
    j = tracked.select("instant_id", "prev_ymd", "trn_no", "dptre_stn_nm", "arvl_stn_nm") \
        .join(firsts, ["prev_ymd", "trn_no"], "left")
    has = F.col("stop_pos").isNotNull()
    return j.select(
        "instant_id",
        F.coalesce("trn_no", F.lit(TRACE_NO_TRAIN)).alias("trn_no"),
        F.coalesce("dptre_stn_nm", F.lit(TRACE_NO_STATION)).alias("dptre_stn_nm"),
        F.coalesce("arvl_stn_nm", F.lit(TRACE_NO_STATION)).alias("arvl_stn_nm"),
        F.col("stop_pos").cast("int"),
        F.when(has, F.coalesce("stn_nm", F.lit(TRACE_NO_STOP_STATION))).alias("stn_nm"),
        F.when(has, F.coalesce("stop_se_nm", F.lit(TRACE_RUNNING))).alias("stop_se_nm"),
        F.when(has, clock_text("trn_dptre_dt", TRACE_NOT_DEPARTED)).alias("real_dep"),
        F.when(has, clock_text("trn_arvl_dt", TRACE_RUNNING)).alias("real_arr"))


def live_board(plans: DataFrame, instants: DataFrame) -> DataFrame:
    """Live state, progress and countdown of each station's latest plans at each poll.

    Second-of-day arithmetic: a difference below -43,200 s gains a day. Time
    texts are read before plans meet polls, so each pair costs only arithmetic.
    """
    timed = plans.select("dptre_stn_nm", "run_ymd", "trn_no", "src_seq",
                         clock_text("trn_plan_dptre_dt", "--:--").alias("dep"),
                         clock_text("trn_plan_arvl_dt", "--:--").alias("arr"))
    times = F.struct((clock_minute("dep") * 60).alias("dep_s"), (clock_minute("arr") * 60).alias("arr_s"))
    latest = (timed.groupBy("dptre_stn_nm", "run_ymd", "trn_no")
              .agg(F.max_by(times, "src_seq").alias("p"))
              .select("dptre_stn_nm", "run_ymd", "trn_no", "p.*"))
    now_s = F.hour("as_of") * 3600 + F.minute("as_of") * 60 + F.second("as_of")
    pairs = plan_at_instants(latest, instants.withColumn("now_s", now_s))

    def wrap(x):
        return F.when(x < -43200, x + 86400).otherwise(x)

    t = pairs.select("instant_id", "trn_no", wrap(F.col("dep_s") - F.col("now_s")).alias("to_dep"),
                     wrap(F.col("arr_s") - F.col("now_s")).alias("to_arr"))
    state = (F.when(F.col("to_dep").isNull() | F.col("to_arr").isNull(), F.lit("unknown"))
             .when(F.col("to_dep") > 0, F.lit("waiting"))
             .when(F.col("to_arr") > 0, F.lit("running"))
             .otherwise(F.lit("arrived")))
    span = F.col("to_arr") - F.col("to_dep")
    t = t.withColumn("state", state)
    progress = (F.when(F.col("state") == "arrived", F.lit(100))
                .when((F.col("state") == "running") & (span > 0),
                      F.floor(100 * -F.col("to_dep") / span))
                .otherwise(F.lit(0)))
    return t.select("instant_id", "trn_no", "state", progress.cast("int").alias("progress"),
                    F.when(F.col("state") == "waiting", F.floor(F.col("to_dep") / 60))
                    .cast("int").alias("countdown_min"))


def service_dates(instants: DataFrame, source_zone: str | None = None) -> DataFrame:
    """Today's and yesterday's service date for each poll, in the service zone."""
    local = service_local("as_of", source_zone)
    return instants.select("instant_id", ymd(local).alias("today"),
                           ymd(F.date_sub(local.cast("date"), 1)).alias("yesterday"))


# ------------------------------------------------------------ run functions ---

def _tables(spark, tables_dir):
    return run_plans(spark, tables_dir), board_instants(spark, tables_dir)


def run_plan_at_instants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan_at_instants(*_tables(spark, tables_dir)).select("instant_id", "src_seq")


def run_departure_window(spark: SparkSession, tables_dir: str, lookback_min: int = 15) -> DataFrame:
    return departure_window(*_tables(spark, tables_dir), lookback_min).select(
        "instant_id", "src_seq", "plan_dep")


def run_not_yet_arrived(spark: SparkSession, tables_dir: str) -> DataFrame:
    return not_yet_arrived(*_tables(spark, tables_dir)).select("instant_id", "src_seq", "plan_arr")


def run_board_top_n(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    return board_top_n(*_tables(spark, tables_dir), n).select(
        "instant_id", F.col("board_pos").cast("int"), "src_seq")


def run_tracked_train(spark: SparkSession, tables_dir: str) -> DataFrame:
    plans, instants = _tables(spark, tables_dir)
    plans = plans.select("src_seq", "run_ymd", "dptre_stn_nm", "trn_no", "trn_plan_arvl_dt")
    return tracked_train(plans, instants).select("instant_id", "src_seq", "trn_no")


def run_departure_board(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    return departure_board(*_tables(spark, tables_dir), n)


def run_train_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    plans, instants = _tables(spark, tables_dir)
    return train_trace(plans, instants, stop_records(spark, tables_dir))


def run_board_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    plans, instants = _tables(spark, tables_dir)
    return board_accuracy(plans, instants, stop_records(spark, tables_dir))


def run_live_board(spark: SparkSession, tables_dir: str) -> DataFrame:
    return live_board(*_tables(spark, tables_dir))


def run_service_dates(spark: SparkSession, tables_dir: str, source_zone: str | None = "UTC") -> DataFrame:
    return service_dates(board_instants(spark, tables_dir), source_zone)


# ------------------------------------------- expected results as DuckDB SQL ---

_PAIRS = """
pairs AS (
  SELECT i.instant_id, i.as_of, strftime(i.as_of, '%H:%M') AS now_hm, p.*
  FROM board_instants i JOIN run_plans p
    ON p.run_ymd = strftime(i.as_of, '%Y%m%d') AND p.dptre_stn_nm = i.station_nm)
"""

PLAN_AT_INSTANTS_SQL = f"WITH {_PAIRS} SELECT instant_id, src_seq FROM pairs"

DEPARTURE_WINDOW_SQL = f"""
WITH {_PAIRS},
d AS (SELECT instant_id, src_seq, {sql_clock_text('trn_plan_dptre_dt', '99:99')} AS plan_dep,
             strftime(as_of - INTERVAL 15 MINUTE, '%H:%M') AS cutoff FROM pairs)
SELECT instant_id, src_seq, plan_dep FROM d WHERE plan_dep >= cutoff
"""

NOT_YET_ARRIVED_SQL = f"""
WITH {_PAIRS},
d AS (SELECT instant_id, src_seq, {sql_clock_text('trn_plan_arvl_dt', '00:00')} AS plan_arr, now_hm FROM pairs)
SELECT instant_id, src_seq, plan_arr FROM d WHERE plan_arr >= now_hm
"""

_BOARD = f"""
{_PAIRS},
w AS (SELECT *, {sql_clock_text('trn_plan_dptre_dt', '99:99')} AS wdep,
             strftime(as_of - INTERVAL 15 MINUTE, '%H:%M') AS cutoff FROM pairs),
b AS (SELECT *, CAST(row_number() OVER (PARTITION BY instant_id ORDER BY src_seq) AS INTEGER) AS board_pos
      FROM w WHERE wdep >= cutoff)
"""

BOARD_TOP_N_SQL = f"WITH {_BOARD} SELECT instant_id, board_pos, src_seq FROM b WHERE board_pos <= 5"

TRACKED_TRAIN_SQL = f"""
WITH {_PAIRS},
d AS (SELECT *, {sql_clock_text('trn_plan_arvl_dt', '00:00')} AS parr FROM pairs)
SELECT instant_id, min(src_seq) AS src_seq, arg_min_null(trn_no, src_seq) AS trn_no
FROM d WHERE parr >= now_hm GROUP BY instant_id
"""

_STATE = sql_trip_state("as_of", "plan_dep", "plan_arr")

DEPARTURE_BOARD_SQL = f"""
WITH {_BOARD},
c AS (SELECT *, {sql_clock_text('trn_plan_dptre_dt', '--:--')} AS plan_dep,
             {sql_clock_text('trn_plan_arvl_dt', '--:--')} AS plan_arr FROM b WHERE board_pos <= 5)
SELECT instant_id, board_pos, src_seq, coalesce(trn_no, '?') AS trn_no,
       coalesce(dptre_stn_nm, '?') AS dptre_stn_nm, coalesce(arvl_stn_nm, '?') AS arvl_stn_nm,
       plan_dep, plan_arr, {_STATE[1]} AS status, {_STATE[2]} AS progress_pct,
       'estimated' AS data_type, strftime(as_of, '%Y-%m-%dT%H:%M:%S.%f') AS created_at
FROM c
"""

TRAIN_TRACE_SQL = f"""
WITH {_PAIRS},
d AS (SELECT *, {sql_clock_text('trn_plan_arvl_dt', '00:00')} AS parr FROM pairs),
t AS (SELECT instant_id, arg_min_null(trn_no, src_seq) AS trn_no,
             arg_min_null(dptre_stn_nm, src_seq) AS dptre_stn_nm, arg_min_null(arvl_stn_nm, src_seq) AS arvl_stn_nm,
             strftime(CAST(min(as_of) AS DATE) - 1, '%Y%m%d') AS prev_ymd
      FROM d WHERE parr >= now_hm GROUP BY instant_id),
s AS (SELECT *, row_number() OVER (PARTITION BY run_ymd, trn_no ORDER BY stop_seq, stop_rec_id) AS pos
      FROM stop_records)
SELECT t.instant_id, coalesce(t.trn_no, '00000') AS trn_no, coalesce(t.dptre_stn_nm, '모름') AS dptre_stn_nm,
       coalesce(t.arvl_stn_nm, '모름') AS arvl_stn_nm, CAST(s.pos AS INTEGER) AS stop_pos,
       CASE WHEN s.pos IS NOT NULL THEN coalesce(s.stn_nm, '미확인역') END AS stn_nm,
       CASE WHEN s.pos IS NOT NULL THEN coalesce(s.stop_se_nm, '운행중') END AS stop_se_nm,
       CASE WHEN s.pos IS NOT NULL THEN {sql_clock_text('s.trn_dptre_dt', '출발 전')} END AS real_dep,
       CASE WHEN s.pos IS NOT NULL THEN {sql_clock_text('s.trn_arvl_dt', '운행중')} END AS real_arr
FROM t LEFT JOIN s ON s.run_ymd = t.prev_ymd AND s.trn_no = t.trn_no AND s.pos <= 5
"""

LIVE_BOARD_SQL = f"""
WITH l AS (
  SELECT dptre_stn_nm, run_ymd, trn_no, arg_max_null(trn_plan_dptre_dt, src_seq) AS pdep,
         arg_max_null(trn_plan_arvl_dt, src_seq) AS parr
  FROM run_plans GROUP BY dptre_stn_nm, run_ymd, trn_no),
p AS (
  SELECT i.instant_id, l.trn_no,
         {sql_clock_minute(sql_clock_text('l.pdep', '--:--'))} * 60 AS dep_s,
         {sql_clock_minute(sql_clock_text('l.parr', '--:--'))} * 60 AS arr_s,
         hour(i.as_of) * 3600 + minute(i.as_of) * 60 + second(i.as_of) AS now_s
  FROM board_instants i JOIN l ON l.run_ymd = strftime(i.as_of, '%Y%m%d') AND l.dptre_stn_nm = i.station_nm),
t AS (
  SELECT instant_id, trn_no,
         CASE WHEN dep_s - now_s < -43200 THEN dep_s - now_s + 86400 ELSE dep_s - now_s END AS to_dep,
         CASE WHEN arr_s - now_s < -43200 THEN arr_s - now_s + 86400 ELSE arr_s - now_s END AS to_arr
  FROM p),
s AS (
  SELECT *, CASE WHEN to_dep IS NULL OR to_arr IS NULL THEN 'unknown' WHEN to_dep > 0 THEN 'waiting'
                 WHEN to_arr > 0 THEN 'running' ELSE 'arrived' END AS state FROM t)
SELECT instant_id, trn_no, state,
       CAST(CASE WHEN state = 'arrived' THEN 100
                 WHEN state = 'running' AND to_arr - to_dep > 0 THEN floor(100 * -to_dep / (to_arr - to_dep))
                 ELSE 0 END AS INTEGER) AS progress,
       CAST(CASE WHEN state = 'waiting' THEN floor(to_dep / 60) END AS INTEGER) AS countdown_min
FROM s
"""

SERVICE_DATES_SQL = """
SELECT instant_id,
       strftime(timezone('Asia/Seoul', timezone('UTC', as_of)), '%Y%m%d') AS today,
       strftime(CAST(timezone('Asia/Seoul', timezone('UTC', as_of)) AS DATE) - 1, '%Y%m%d') AS yesterday
FROM board_instants
"""

BOARD_ACCURACY_SQL = f"""
WITH {_BOARD},
c AS (SELECT *, {sql_clock_text('trn_plan_dptre_dt', '--:--')} AS plan_dep,
             {sql_clock_text('trn_plan_arvl_dt', '--:--')} AS plan_arr FROM b WHERE board_pos <= 5),
e AS (SELECT run_ymd, trn_no,
             arg_min(trn_dptre_dt, (stop_seq, stop_rec_id)) FILTER (WHERE coalesce(trn_dptre_dt, '') <> '') AS first_dep
      FROM stop_records GROUP BY run_ymd, trn_no),
j AS (SELECT c.*, e.first_dep, {_STATE[0]} AS status_code FROM c
      LEFT JOIN e ON e.run_ymd = c.run_ymd AND e.trn_no = c.trn_no),
k AS (SELECT *, {sql_clock_text('first_dep', '--:--')} AS real_dep, {sql_feed_timestamp('first_dep')} AS real_ts,
             status_code IN ('running', 'arrived') AS est FROM j)
SELECT instant_id, board_pos, src_seq, trn_no, plan_dep, real_dep,
       {sql_delay_minutes('plan_dep', 'real_dep')} AS dep_delay, status_code, est AS est_departed,
       CASE WHEN real_ts IS NOT NULL THEN real_ts <= as_of END AS actual_departed,
       est = (CASE WHEN real_ts IS NOT NULL THEN real_ts <= as_of END) AS agrees
FROM k
"""
