"""Planned-versus-actual delay analysis and the reports built on it.

``delay_analysis`` is the flagship job: for every service date at once, the
latest plan of each run leaving a station is joined to that run's recorded
endpoints, and both ends get clock texts, signed delays and delay labels.

Plan: stop records are shuffled once to their runs, those of runs without a plan
are dropped, and the rest is reduced to one row per run (``run_endpoints``), so that no task sorts more than its share of the
runs; the origin's plans are filtered at the scan and deduplicated by
``(run_ymd, trn_no)``; the two sides then join on the same keys, so Catalyst
reuses one hash partitioning.  No Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railyard.functions.clock import (clock_minute, clock_text, feed_timestamp, sql_clock_minute,
                                      sql_clock_text)
from railyard.functions.delay import (delay_code, delay_label, delay_minutes, sql_delay_code,
                                      sql_delay_label, sql_delay_minutes)
from railyard.functions.records import KIND_DELAY, delay_default, iso_text
from railyard.operators.plans import DEFAULT_ORIGIN, latest_plan
from railyard.operators.stops import run_endpoints
from railyard.sources.tables import run_plans, stop_records

# Stamp written as created_at by the standard report runs, so reruns agree.
REPORT_STAMP = "2026-03-05 06:00:00"

DELAY_COLUMNS = ["run_ymd", "trn_no", "mrnt_nm", "dptre_stn_nm", "arvl_stn_nm",
                 "plan_dep", "plan_arr", "real_dep", "real_arr", "dep_delay", "arr_delay",
                 "dep_status", "arr_status", "data_type", "created_at"]


def _epoch_minute(ts):
    # Whole minutes since 1970-01-01 of a zone-less timestamp (seconds dropped).
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.floor(F.timestamp_diff("SECOND", epoch, ts) / 60)


def delay_analysis(plans: DataFrame, stops: DataFrame, origin=DEFAULT_ORIGIN,
                   stamp=REPORT_STAMP, time_mode: str = "clock") -> DataFrame:
    """One delay row per latest plan from ``origin`` that has recorded stops.

    ``time_mode="clock"`` subtracts ``HH:mm`` texts with the feed's asymmetric
    midnight correction; ``"timestamp"`` subtracts the full instants (seconds
    dropped), which needs no correction and has no range limit.
    """
    if time_mode not in ("clock", "timestamp"):
        raise ValueError("time_mode must be 'clock' or 'timestamp'")
    latest = latest_plan(plans, origin).select(
        "run_ymd", "trn_no", "dptre_stn_nm", "arvl_stn_nm",
        "trn_plan_dptre_dt", "trn_plan_arvl_dt")
    # Only the records of these runs are sorted; the hash join that picks them sorts nothing.
    planned = latest.select("run_ymd", "trn_no").hint("shuffle_hash")
    ends = run_endpoints(stops.join(planned, ["run_ymd", "trn_no"], "left_semi")).select(
        "run_ymd", "trn_no", "first_dep", "last_arr", "line")
    joined = latest.join(ends, ["run_ymd", "trn_no"], "inner")
    timed = joined.select(
        "run_ymd", "trn_no",
        delay_default("line").alias("mrnt_nm"),
        delay_default("dptre_stn_nm").alias("dptre_stn_nm"),
        delay_default("arvl_stn_nm").alias("arvl_stn_nm"),
        clock_text("trn_plan_dptre_dt", "--:--").alias("plan_dep"),
        clock_text("trn_plan_arvl_dt", "--:--").alias("plan_arr"),
        clock_text("first_dep", "--:--").alias("real_dep"),
        clock_text("last_arr", "--:--").alias("real_arr"),
        *([feed_timestamp(c).alias(f"_{c}") for c in
           ("trn_plan_dptre_dt", "trn_plan_arvl_dt", "first_dep", "last_arr")]
          if time_mode == "timestamp" else []))
    if time_mode == "timestamp":
        delays = timed.withColumns({
            "dep_delay": (_epoch_minute(F.col("_first_dep"))
                          - _epoch_minute(F.col("_trn_plan_dptre_dt"))).cast("int"),
            "arr_delay": (_epoch_minute(F.col("_last_arr"))
                          - _epoch_minute(F.col("_trn_plan_arvl_dt"))).cast("int"),
        }).drop("_trn_plan_dptre_dt", "_trn_plan_arvl_dt", "_first_dep", "_last_arr")
    else:
        delays = timed.withColumns({
            "dep_delay": delay_minutes("plan_dep", "real_dep"),
            "arr_delay": delay_minutes("plan_arr", "real_arr"),
        })
    return delays.select(
        *delays.columns,
        delay_label("dep_delay").alias("dep_status"),
        delay_label("arr_delay").alias("arr_status"),
        F.lit(KIND_DELAY).alias("data_type"),
        F.lit(iso_text(stamp)).alias("created_at"))


def on_time_rate(delays: DataFrame) -> DataFrame:
    """Per date and line: known arrivals, on time (<= 0) and within five minutes."""
    g = delays.groupBy("run_ymd", "mrnt_nm").agg(
        F.count("arr_delay").alias("known"),
        F.count_if(F.col("arr_delay") <= 0).alias("on_time"),
        F.count_if(F.col("arr_delay") <= 5).alias("within_5"))
    return g.withColumns({
        "on_time_rate": F.try_divide(F.col("on_time").cast("double"), F.col("known")),
        "within_5_rate": F.try_divide(F.col("within_5").cast("double"), F.col("known")),
    })


def line_delay_trend(delays: DataFrame, days: int = 7) -> DataFrame:
    """Rolling mean arrival delay per line over the ``days`` calendar days ending on each date.

    Rows are first reduced to (line, date) sums, so the window only sees one
    row per line and date.
    """
    daily = delays.groupBy("mrnt_nm", "run_ymd").agg(
        F.count("arr_delay").alias("n"), F.sum("arr_delay").alias("s"))
    day_no = F.unix_date(F.to_date("run_ymd", "yyyyMMdd"))
    w = (Window.partitionBy("mrnt_nm").orderBy(day_no)
         .rangeBetween(-(days - 1), 0))
    out = daily.select("mrnt_nm", "run_ymd",
                       F.sum("n").over(w).alias("window_runs"),
                       F.sum("s").over(w).alias("window_sum"))
    return out.select("mrnt_nm", "run_ymd", F.col("window_runs").cast("bigint"),
                      F.try_divide(F.col("window_sum").cast("double"),
                                   F.col("window_runs")).alias("rolling_mean"))


def delay_recovery(delays: DataFrame) -> DataFrame:
    """Minutes made up (positive) or lost between departure and arrival, per line."""
    rec = (delays.where(F.col("dep_delay").isNotNull() & F.col("arr_delay").isNotNull())
           .withColumn("recovery", F.col("dep_delay") - F.col("arr_delay")))
    return rec.groupBy("mrnt_nm").agg(
        F.count("*").alias("runs"), F.avg("recovery").alias("mean_recovery"),
        F.count_if(F.col("recovery") > 0).alias("recovered"),
        F.count_if(F.col("recovery") < 0).alias("lost"))


def worst_trains(delays: DataFrame, k: int = 10, min_known: int = 5) -> DataFrame:
    """The ``k`` train numbers most often more than five minutes late on arrival.

    The ranking runs on one row per train number; ``orderBy().limit()`` keeps
    only the top ``k`` per partition before the final merge.
    """
    per = delays.groupBy("trn_no").agg(
        F.count("arr_delay").alias("known"),
        F.count_if(F.col("arr_delay") > 5).alias("late"))
    per = (per.where(F.col("known") >= min_known)
           .withColumn("late_share", F.try_divide(F.col("late").cast("double"), F.col("known"))))
    order = [F.col("late_share").desc(), F.col("late").desc(), F.col("trn_no").asc()]
    top = per.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).alias("pos"), "trn_no", "known", "late",
                      "late_share")


def delayed_runs(delays: DataFrame, column: str = "arr_delay", threshold: int = 0) -> DataFrame:
    """Per date: analysed runs, runs with a known delay, and runs late beyond ``threshold``."""
    if column not in ("arr_delay", "dep_delay"):
        raise ValueError("column must be arr_delay or dep_delay")
    return delays.groupBy("run_ymd").agg(
        F.count("*").alias("analysed"), F.count(column).alias("known"),
        F.count_if(F.col(column) > threshold).alias("delayed"))


def line_delay_ranking(delays: DataFrame) -> DataFrame:
    """Mean arrival delay per line, the worst line ranked first."""
    per = delays.groupBy("mrnt_nm").agg(
        F.count("*").alias("runs"), F.count("arr_delay").alias("arr_known"),
        F.avg("arr_delay").alias("mean_arr_delay"))
    w = Window.orderBy(F.col("mean_arr_delay").desc_nulls_last())
    return per.withColumn(
        "worst_rank",
        F.when(F.col("mean_arr_delay").isNotNull(), F.rank().over(w)).cast("int"))


def station_delay_profile(delays: DataFrame) -> DataFrame:
    """Mean arrival delay by destination and planned departure hour."""
    m = clock_minute("plan_dep")
    rows = delays.where(m.isNotNull()).withColumn("hour", F.floor(m / 60).cast("int"))
    return rows.groupBy("arvl_stn_nm", "hour").agg(
        F.count("*").alias("runs"), F.count("arr_delay").alias("arr_known"),
        F.avg("arr_delay").alias("mean_arr_delay"))


def arrival_band_mix(delays: DataFrame) -> DataFrame:
    """Per date: analysed runs in each arrival delay band and their share of the date."""
    per = (delays.withColumn("arr_band", delay_code("arr_delay"))
           .groupBy("run_ymd", "arr_band").agg(F.count("*").alias("runs")))
    day = Window.partitionBy("run_ymd")
    return per.withColumn("share", F.col("runs") / F.sum("runs").over(day))


def delay_quantiles_approx(delays: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 arrival delay per line (rank error <= n / accuracy)."""
    known = delays.where(F.col("arr_delay").isNotNull())
    q = F.percentile_approx("arr_delay", [0.5, 0.9, 0.99], accuracy)
    g = known.groupBy("mrnt_nm").agg(F.count("*").alias("n"), q.alias("q"))
    return g.select("mrnt_nm", "n", F.col("q")[0].cast("int").alias("p50"),
                    F.col("q")[1].cast("int").alias("p90"),
                    F.col("q")[2].cast("int").alias("p99"))


# ------------------------------------------------------------ run functions ---

def _delays(spark: SparkSession, tables_dir: str, origin: str, stamp=REPORT_STAMP) -> DataFrame:
    return delay_analysis(run_plans(spark, tables_dir), stop_records(spark, tables_dir),
                          origin, stamp)


def run_delay_analysis(spark: SparkSession, tables_dir: str, origin: str = DEFAULT_ORIGIN,
                       stamp=REPORT_STAMP) -> DataFrame:
    return _delays(spark, tables_dir, origin, stamp).select(*DELAY_COLUMNS)


def run_on_time_rate(spark: SparkSession, tables_dir: str, origin: str = DEFAULT_ORIGIN) -> DataFrame:
    return on_time_rate(_delays(spark, tables_dir, origin))


def run_line_delay_trend(spark: SparkSession, tables_dir: str, origin: str = DEFAULT_ORIGIN) -> DataFrame:
    return line_delay_trend(_delays(spark, tables_dir, origin))


def run_delay_recovery(spark: SparkSession, tables_dir: str, origin: str = DEFAULT_ORIGIN) -> DataFrame:
    return delay_recovery(_delays(spark, tables_dir, origin))


def run_worst_trains(spark: SparkSession, tables_dir: str, origin: str = DEFAULT_ORIGIN,
                     k: int = 10, min_known: int = 5) -> DataFrame:
    return worst_trains(_delays(spark, tables_dir, origin), k, min_known)


def run_delayed_runs(spark: SparkSession, tables_dir: str, origin: str = DEFAULT_ORIGIN,
                     column: str = "arr_delay", threshold: int = 0) -> DataFrame:
    return delayed_runs(_delays(spark, tables_dir, origin), column, threshold)


def run_line_delay_ranking(spark: SparkSession, tables_dir: str, origin: str = DEFAULT_ORIGIN) -> DataFrame:
    return line_delay_ranking(_delays(spark, tables_dir, origin))


def run_station_delay_profile(spark: SparkSession, tables_dir: str, origin: str = DEFAULT_ORIGIN) -> DataFrame:
    return station_delay_profile(_delays(spark, tables_dir, origin))


def run_arrival_band_mix(spark: SparkSession, tables_dir: str, origin: str = DEFAULT_ORIGIN) -> DataFrame:
    return arrival_band_mix(_delays(spark, tables_dir, origin))


def run_delay_quantiles_approx(spark: SparkSession, tables_dir: str, origin: str = DEFAULT_ORIGIN) -> DataFrame:
    return delay_quantiles_approx(_delays(spark, tables_dir, origin))


# ------------------------------------------- expected results as DuckDB SQL ---

# The delay rows for the hub as a DuckDB CTE named ``delays``.
DELAY_ROWS_CTE = f"""
p AS (
  SELECT run_ymd, trn_no, arg_max_null(dptre_stn_nm, src_seq) AS dptre_stn_nm,
         arg_max_null(arvl_stn_nm, src_seq) AS arvl_stn_nm,
         arg_max_null(trn_plan_dptre_dt, src_seq) AS pdep, arg_max_null(trn_plan_arvl_dt, src_seq) AS parr
  FROM run_plans WHERE dptre_stn_nm = '한빛' GROUP BY run_ymd, trn_no),
e AS (
  SELECT run_ymd, trn_no,
         arg_min(trn_dptre_dt, (stop_seq, stop_rec_id)) FILTER (WHERE coalesce(trn_dptre_dt, '') <> '') AS first_dep,
         arg_max(trn_arvl_dt, (stop_seq, stop_rec_id)) FILTER (WHERE coalesce(trn_arvl_dt, '') <> '') AS last_arr,
         arg_min_null(mrnt_nm, (stop_seq, stop_rec_id)) AS line
  FROM stop_records GROUP BY run_ymd, trn_no),
t AS (
  SELECT p.run_ymd, p.trn_no, coalesce(line, '') AS mrnt_nm, coalesce(dptre_stn_nm, '') AS dptre_stn_nm,
         coalesce(arvl_stn_nm, '') AS arvl_stn_nm,
         {sql_clock_text('pdep', '--:--')} AS plan_dep, {sql_clock_text('parr', '--:--')} AS plan_arr,
         {sql_clock_text('first_dep', '--:--')} AS real_dep, {sql_clock_text('last_arr', '--:--')} AS real_arr
  FROM p JOIN e USING (run_ymd, trn_no)),
d AS (
  SELECT *, {sql_delay_minutes('plan_dep', 'real_dep')} AS dep_delay,
         {sql_delay_minutes('plan_arr', 'real_arr')} AS arr_delay FROM t),
delays AS (
  SELECT *, {sql_delay_label('dep_delay')} AS dep_status, {sql_delay_label('arr_delay')} AS arr_status,
         'delay_analysis' AS data_type, '2026-03-05T06:00:00.000000' AS created_at FROM d)
"""

DELAY_ANALYSIS_SQL = f"""
WITH {DELAY_ROWS_CTE}
SELECT run_ymd, trn_no, mrnt_nm, dptre_stn_nm, arvl_stn_nm, plan_dep, plan_arr, real_dep, real_arr,
       dep_delay, arr_delay, dep_status, arr_status, data_type, created_at FROM delays
"""

ON_TIME_RATE_SQL = f"""
WITH {DELAY_ROWS_CTE}
SELECT run_ymd, mrnt_nm, count(arr_delay) AS known, count(*) FILTER (WHERE arr_delay <= 0) AS on_time,
       count(*) FILTER (WHERE arr_delay <= 5) AS within_5,
       CASE WHEN count(arr_delay) > 0 THEN (count(*) FILTER (WHERE arr_delay <= 0)) / count(arr_delay) END AS on_time_rate,
       CASE WHEN count(arr_delay) > 0 THEN (count(*) FILTER (WHERE arr_delay <= 5)) / count(arr_delay) END AS within_5_rate
FROM delays GROUP BY run_ymd, mrnt_nm
"""

LINE_DELAY_TREND_SQL = f"""
WITH {DELAY_ROWS_CTE},
k AS (SELECT DISTINCT mrnt_nm, run_ymd, CAST(strptime(run_ymd, '%Y%m%d') AS DATE) AS d FROM delays),
x AS (SELECT mrnt_nm, CAST(strptime(run_ymd, '%Y%m%d') AS DATE) AS d, arr_delay FROM delays)
SELECT k.mrnt_nm, k.run_ymd, count(x.arr_delay) AS window_runs, avg(x.arr_delay) AS rolling_mean
FROM k LEFT JOIN x ON k.mrnt_nm IS NOT DISTINCT FROM x.mrnt_nm AND x.d BETWEEN k.d - 6 AND k.d
GROUP BY k.mrnt_nm, k.run_ymd
"""

DELAY_RECOVERY_SQL = f"""
WITH {DELAY_ROWS_CTE}
SELECT mrnt_nm, count(*) AS runs, avg(dep_delay - arr_delay) AS mean_recovery,
       count(*) FILTER (WHERE dep_delay - arr_delay > 0) AS recovered,
       count(*) FILTER (WHERE dep_delay - arr_delay < 0) AS lost
FROM delays WHERE dep_delay IS NOT NULL AND arr_delay IS NOT NULL GROUP BY mrnt_nm
"""

WORST_TRAINS_SQL = f"""
WITH {DELAY_ROWS_CTE},
per AS (
  SELECT trn_no, count(arr_delay) AS known, count(*) FILTER (WHERE arr_delay > 5) AS late
  FROM delays GROUP BY trn_no HAVING count(arr_delay) >= 5)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY late / known DESC, late DESC, trn_no) AS INTEGER) AS pos,
         trn_no, known, late, late / known AS late_share FROM per) WHERE pos <= 10
"""

DELAYED_RUNS_SQL = f"""
WITH {DELAY_ROWS_CTE}
SELECT run_ymd, count(*) AS analysed, count(arr_delay) AS known,
       count(*) FILTER (WHERE arr_delay > 0) AS delayed
FROM delays GROUP BY run_ymd
"""

LINE_DELAY_RANKING_SQL = f"""
WITH {DELAY_ROWS_CTE},
per AS (SELECT mrnt_nm, count(*) AS runs, count(arr_delay) AS arr_known, avg(arr_delay) AS mean_arr_delay
        FROM delays GROUP BY mrnt_nm)
SELECT *, CAST(CASE WHEN mean_arr_delay IS NOT NULL
                    THEN rank() OVER (ORDER BY mean_arr_delay DESC NULLS LAST) END AS INTEGER) AS worst_rank
FROM per
"""

STATION_DELAY_PROFILE_SQL = f"""
WITH {DELAY_ROWS_CTE}
SELECT arvl_stn_nm, CAST({sql_clock_minute('plan_dep')} // 60 AS INTEGER) AS hour, count(*) AS runs,
       count(arr_delay) AS arr_known, avg(arr_delay) AS mean_arr_delay
FROM delays WHERE {sql_clock_minute('plan_dep')} IS NOT NULL GROUP BY ALL
"""

ARRIVAL_BAND_MIX_SQL = f"""
WITH {DELAY_ROWS_CTE}
SELECT run_ymd, {sql_delay_code('arr_delay')} AS arr_band, count(*) AS runs,
       count(*) / sum(count(*)) OVER (PARTITION BY run_ymd) AS share
FROM delays GROUP BY run_ymd, arr_band
"""
