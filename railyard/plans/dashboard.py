"""Dashboard summaries of the timetable and the plan/stop joins behind them.

All are grouped aggregations (partial aggregation before the shuffle) or
equi-joins on ``(run_ymd, trn_no)``; rankings run on the already-aggregated
rows.  Per-row trip reports (anchors, countdowns, progress, status) apply
the column functions of ``railyard.functions.trip`` to every timetable row
at one report instant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railyard.functions.clock import clock_minute, sql_clock_minute, sql_clock_text
from railyard.functions.records import ntz_lit, shift_ymd
from railyard.functions.trip import (anchor_timestamps, countdown_minutes, duration_text,
                                     progress_pct, sql_anchor_minutes, sql_countdowns,
                                     sql_duration_text, sql_progress, sql_trip_state,
                                     trip_minutes, with_trip_state)
from railyard.operators.plans import DEFAULT_ORIGIN, latest_plan, with_clock_times
from railyard.sources.tables import run_plans, stop_records

RUN_KEY = ["run_ymd", "trn_no"]
# The report instant the standard trip reports run at.
REPORT_NOW = "2026-02-10 12:00:00"


def runs_per_day(plans: DataFrame) -> DataFrame:
    """Timetable rows and distinct train numbers per service date."""
    return plans.groupBy("run_ymd").agg(F.count("*").alias("plan_rows"),
                                        F.countDistinct("trn_no").alias("runs"))


def destination_share(plans: DataFrame) -> DataFrame:
    """Share of each date's latest runs going to each destination."""
    runs = latest_plan(plans)
    per = runs.groupBy("run_ymd", "arvl_stn_nm").agg(F.count("*").alias("runs"))
    day = Window.partitionBy("run_ymd")
    return per.withColumn("share", F.col("runs") / F.sum("runs").over(day))


def hourly_departures(plans: DataFrame) -> DataFrame:
    """Latest runs per departure hour of each date, ranked from the peak and the trough."""
    runs = with_clock_times(latest_plan(plans))
    m = clock_minute("plan_dep")
    per = (runs.where(m.isNotNull()).withColumn("hour", F.floor(m / 60).cast("int"))
           .groupBy("run_ymd", "hour").agg(F.count("*").alias("runs")))
    return per.withColumns({
        "peak_rank": F.rank().over(Window.partitionBy("run_ymd").orderBy(F.col("runs").desc())),
        "trough_rank": F.rank().over(Window.partitionBy("run_ymd").orderBy(F.col("runs").asc())),
    })


def od_matrix(plans: DataFrame) -> DataFrame:
    """Runs, distinct trains and mean planned trip minutes per origin-destination pair."""
    runs = with_clock_times(latest_plan(plans)).withColumn(
        "trip_minutes", trip_minutes("plan_dep", "plan_arr"))
    return runs.groupBy("dptre_stn_nm", "arvl_stn_nm").agg(
        F.count("*").alias("runs"), F.countDistinct("trn_no").alias("trains"),
        F.avg("trip_minutes").alias("mean_trip_minutes"))


def unmatched_runs(plans: DataFrame, stops: DataFrame) -> DataFrame:
    """Runs present only in the timetable or only in the stop records."""
    p = plans.groupBy(*RUN_KEY).agg(F.count("*").alias("p_rows"))
    s = stops.groupBy(*RUN_KEY).agg(F.count("*").alias("s_rows"))
    j = p.join(s, RUN_KEY, "full_outer").where(
        F.col("p_rows").isNull() | F.col("s_rows").isNull())
    return j.select(*RUN_KEY,
                    F.when(F.col("s_rows").isNull(), "plan_only").otherwise("stops_only").alias("side"),
                    F.coalesce("p_rows", "s_rows").alias("rows"))


def run_coverage(plans: DataFrame, stops: DataFrame) -> DataFrame:
    """Per service date: planned runs, recorded runs, and how many of each are matched.

    One full outer join of per-run presence flags (each side pre-aggregated to
    one row per run), then one grouped count per date.
    """
    p = plans.select(*RUN_KEY).distinct().withColumn("planned", F.lit(1))
    s = stops.select(*RUN_KEY).distinct().withColumn("recorded", F.lit(1))
    j = p.join(s, RUN_KEY, "full_outer")
    both = F.col("planned").isNotNull() & F.col("recorded").isNotNull()
    return j.groupBy("run_ymd").agg(
        F.count("planned").alias("planned_runs"), F.count("recorded").alias("recorded_runs"),
        F.count_if(both).alias("matched_runs"),
        F.count_if(F.col("recorded").isNull()).alias("plan_only"),
        F.count_if(F.col("planned").isNull()).alias("stops_only"))


def plan_actual_join(plans: DataFrame, stops: DataFrame, origin=DEFAULT_ORIGIN) -> DataFrame:
    """Each latest plan from ``origin`` paired with each of its stop records."""
    latest = latest_plan(plans, origin).select(*RUN_KEY, "src_seq")
    return latest.join(stops.select(*RUN_KEY, "stop_rec_id"), RUN_KEY, "inner")


def previous_day_stops(plans: DataFrame, stops: DataFrame) -> DataFrame:
    """For every planned run, how many stop records the same train number has a day earlier."""
    runs = plans.select(*RUN_KEY).distinct().withColumn("prev_ymd", shift_ymd("run_ymd", -1))
    counts = stops.groupBy("run_ymd", "trn_no").agg(F.count("*").alias("prev_stops")) \
        .withColumnRenamed("run_ymd", "prev_ymd")
    j = runs.join(counts, ["prev_ymd", "trn_no"], "left").fillna(0, ["prev_stops"])
    return j.select(*RUN_KEY, "prev_ymd", "prev_stops",
                    (F.col("prev_stops") > 0).alias("has_prev"))


def _at(now) -> F.Column:
    return ntz_lit(now)


def anchor_trips(plans: DataFrame, now) -> DataFrame:
    dep_ts, arr_ts = anchor_timestamps(_at(now), "plan_dep", "plan_arr")
    return with_clock_times(plans).select("src_seq", dep_ts.alias("dep_ts"), arr_ts.alias("arr_ts"))


def countdowns(plans: DataFrame, now) -> DataFrame:
    d, a = countdown_minutes(_at(now), "plan_dep", "plan_arr")
    return with_clock_times(plans).select("src_seq", d.alias("mins_to_dep"), a.alias("mins_to_arr"))


def trip_progress(plans: DataFrame, now) -> DataFrame:
    return with_clock_times(plans).select(
        "src_seq", progress_pct(_at(now), "plan_dep", "plan_arr").alias("progress_pct"))


def trip_durations(plans: DataFrame) -> DataFrame:
    m = trip_minutes("plan_dep", "plan_arr")
    return with_clock_times(plans).select("src_seq", m.alias("trip_minutes"),
                                          duration_text(m).alias("trip_text"))


def trip_status(plans: DataFrame, now) -> DataFrame:
    rows = with_trip_state(with_clock_times(plans), _at(now), "plan_dep", "plan_arr")
    return rows.select("src_seq", "status_code", "status", "progress_pct")


# ------------------------------------------------------------ run functions ---

def run_runs_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runs_per_day(run_plans(spark, tables_dir))


def run_destination_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return destination_share(run_plans(spark, tables_dir))


def run_hourly_departures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hourly_departures(run_plans(spark, tables_dir))


def run_od_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return od_matrix(run_plans(spark, tables_dir))


def run_unmatched_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unmatched_runs(run_plans(spark, tables_dir), stop_records(spark, tables_dir))


def run_run_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_coverage(run_plans(spark, tables_dir), stop_records(spark, tables_dir))


def run_plan_actual_join(spark: SparkSession, tables_dir: str, origin: str = DEFAULT_ORIGIN) -> DataFrame:
    return plan_actual_join(run_plans(spark, tables_dir), stop_records(spark, tables_dir), origin)


def run_previous_day_stops(spark: SparkSession, tables_dir: str) -> DataFrame:
    return previous_day_stops(run_plans(spark, tables_dir), stop_records(spark, tables_dir))


def run_anchor_trips(spark: SparkSession, tables_dir: str, now=REPORT_NOW) -> DataFrame:
    return anchor_trips(run_plans(spark, tables_dir), now)


def run_countdowns(spark: SparkSession, tables_dir: str, now="2026-02-10 12:00:30") -> DataFrame:
    return countdowns(run_plans(spark, tables_dir), now)


def run_trip_progress(spark: SparkSession, tables_dir: str, now=REPORT_NOW) -> DataFrame:
    return trip_progress(run_plans(spark, tables_dir), now)


def run_duration_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trip_durations(run_plans(spark, tables_dir))


def run_trip_status(spark: SparkSession, tables_dir: str, now=REPORT_NOW) -> DataFrame:
    return trip_status(run_plans(spark, tables_dir), now)


# ------------------------------------------- expected results as DuckDB SQL ---

_LATEST_ANY = """
runs AS (
  SELECT run_ymd, trn_no, arg_max_null(dptre_stn_nm, src_seq) AS dptre_stn_nm,
         arg_max_null(arvl_stn_nm, src_seq) AS arvl_stn_nm,
         arg_max_null(trn_plan_dptre_dt, src_seq) AS pdep, arg_max_null(trn_plan_arvl_dt, src_seq) AS parr
  FROM run_plans GROUP BY run_ymd, trn_no)
"""

RUNS_PER_DAY_SQL = """
SELECT run_ymd, count(*) AS plan_rows, count(DISTINCT trn_no) AS runs FROM run_plans GROUP BY run_ymd
"""

DESTINATION_SHARE_SQL = f"""
WITH {_LATEST_ANY}
SELECT run_ymd, arvl_stn_nm, count(*) AS runs,
       count(*) / sum(count(*)) OVER (PARTITION BY run_ymd) AS share
FROM runs GROUP BY run_ymd, arvl_stn_nm
"""

_HOUR = f"{sql_clock_minute(sql_clock_text('pdep', '--:--'))}"

HOURLY_DEPARTURES_SQL = f"""
WITH {_LATEST_ANY},
per AS (SELECT run_ymd, CAST({_HOUR} // 60 AS INTEGER) AS hour, count(*) AS runs
        FROM runs WHERE {_HOUR} IS NOT NULL GROUP BY ALL)
SELECT run_ymd, hour, runs,
       CAST(rank() OVER (PARTITION BY run_ymd ORDER BY runs DESC) AS INTEGER) AS peak_rank,
       CAST(rank() OVER (PARTITION BY run_ymd ORDER BY runs ASC) AS INTEGER) AS trough_rank
FROM per
"""

_TRIP_MIN = "({a} - {d})".format(
    a=sql_anchor_minutes(sql_clock_text('pdep', '--:--'), sql_clock_text('parr', '--:--'))[1],
    d=sql_anchor_minutes(sql_clock_text('pdep', '--:--'), sql_clock_text('parr', '--:--'))[0])

OD_MATRIX_SQL = f"""
WITH {_LATEST_ANY}
SELECT dptre_stn_nm, arvl_stn_nm, count(*) AS runs, count(DISTINCT trn_no) AS trains,
       avg({_TRIP_MIN}) AS mean_trip_minutes
FROM runs GROUP BY dptre_stn_nm, arvl_stn_nm
"""

UNMATCHED_RUNS_SQL = """
WITH p AS (SELECT run_ymd, trn_no, count(*) AS n FROM run_plans GROUP BY ALL),
     s AS (SELECT run_ymd, trn_no, count(*) AS n FROM stop_records GROUP BY ALL)
SELECT run_ymd, trn_no, 'plan_only' AS side, n AS rows FROM p ANTI JOIN s USING (run_ymd, trn_no)
UNION ALL
SELECT run_ymd, trn_no, 'stops_only' AS side, n AS rows FROM s ANTI JOIN p USING (run_ymd, trn_no)
"""

PLAN_ACTUAL_JOIN_SQL = """
WITH l AS (SELECT run_ymd, trn_no, max(src_seq) AS src_seq FROM run_plans
           WHERE dptre_stn_nm = '한빛' GROUP BY ALL)
SELECT l.run_ymd, l.trn_no, l.src_seq, s.stop_rec_id FROM l JOIN stop_records s USING (run_ymd, trn_no)
"""

PREVIOUS_DAY_STOPS_SQL = """
WITH r AS (SELECT DISTINCT run_ymd, trn_no,
                  strftime(CAST(strptime(run_ymd, '%Y%m%d') AS DATE) - 1, '%Y%m%d') AS prev_ymd FROM run_plans),
     c AS (SELECT run_ymd, trn_no, count(*) AS n FROM stop_records GROUP BY ALL)
SELECT r.run_ymd, r.trn_no, r.prev_ymd, coalesce(c.n, 0) AS prev_stops, coalesce(c.n, 0) > 0 AS has_prev
FROM r LEFT JOIN c ON c.run_ymd = r.prev_ymd AND c.trn_no = r.trn_no
"""

_PD, _PA = sql_clock_text('trn_plan_dptre_dt', '--:--'), sql_clock_text('trn_plan_arvl_dt', '--:--')
_CLOCKS = f"c AS (SELECT src_seq, {_PD} AS plan_dep, {_PA} AS plan_arr FROM run_plans)"

ANCHOR_TRIPS_SQL = f"""
WITH {_CLOCKS}
SELECT src_seq,
       TIMESTAMP '2026-02-10 00:00:00' + to_minutes(CAST({sql_anchor_minutes('plan_dep', 'plan_arr')[0]} AS BIGINT)) AS dep_ts,
       TIMESTAMP '2026-02-10 00:00:00' + to_minutes(CAST({sql_anchor_minutes('plan_dep', 'plan_arr')[1]} AS BIGINT)) AS arr_ts
FROM c
"""

_CD = sql_countdowns("TIMESTAMP '2026-02-10 12:00:30'", "plan_dep", "plan_arr")
COUNTDOWNS_SQL = f"""
WITH {_CLOCKS}
SELECT src_seq, {_CD[0]} AS mins_to_dep, {_CD[1]} AS mins_to_arr FROM c
"""

TRIP_PROGRESS_SQL = f"""
WITH {_CLOCKS}
SELECT src_seq, {sql_progress("TIMESTAMP '2026-02-10 12:00:00'", 'plan_dep', 'plan_arr')} AS progress_pct FROM c
"""

_AM = sql_anchor_minutes("plan_dep", "plan_arr")
DURATION_TEXT_SQL = f"""
WITH {_CLOCKS},
m AS (SELECT src_seq, CAST({_AM[1]} - {_AM[0]} AS INTEGER) AS trip_minutes FROM c)
SELECT src_seq, trip_minutes, {sql_duration_text('trip_minutes')} AS trip_text FROM m
"""

_ST = sql_trip_state("TIMESTAMP '2026-02-10 12:00:00'", "plan_dep", "plan_arr")
TRIP_STATUS_SQL = f"""
WITH {_CLOCKS}
SELECT src_seq, {_ST[0]} AS status_code, {_ST[1]} AS status, {_ST[2]} AS progress_pct FROM c
"""

RUN_COVERAGE_SQL = """
WITH p AS (SELECT DISTINCT run_ymd, trn_no FROM run_plans),
     s AS (SELECT DISTINCT run_ymd, trn_no FROM stop_records),
     j AS (SELECT coalesce(p.run_ymd, s.run_ymd) AS run_ymd, p.trn_no IS NOT NULL AS planned,
                  s.trn_no IS NOT NULL AS recorded
           FROM p FULL OUTER JOIN s ON p.run_ymd = s.run_ymd AND p.trn_no = s.trn_no)
SELECT run_ymd, count(*) FILTER (WHERE planned) AS planned_runs,
       count(*) FILTER (WHERE recorded) AS recorded_runs,
       count(*) FILTER (WHERE planned AND recorded) AS matched_runs,
       count(*) FILTER (WHERE planned AND NOT recorded) AS plan_only,
       count(*) FILTER (WHERE recorded AND NOT planned) AS stops_only
FROM j GROUP BY run_ymd
"""
