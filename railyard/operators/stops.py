"""Operators over recorded stops (``stop_records``).

Listing position ``stop_seq`` (ties broken by ``stop_rec_id``) is the only
stop order; never the time.  Per-run windows partition by
``(run_ymd, trn_no)``, whose groups are a run's stops; station-level
summaries use grouped aggregation with map-side partial aggregation, so the
hub station's large share is combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railyard.functions.clock import feed_timestamp, sql_feed_timestamp
from railyard.sources.tables import stop_records

RUN_KEY = ["run_ymd", "trn_no"]
# Kind of stop for an intermediate station where the train stops.
STOP_KIND_INTERMEDIATE = "정차"


def _listing_order():
    return Window.partitionBy(*RUN_KEY).orderBy("stop_seq", "stop_rec_id")


def _nonempty(c):
    return F.col(c).isNotNull() & (F.col(c) != "")


def stop_scan(stops: DataFrame) -> DataFrame:
    """Every record with a gap-free 1-based position in its run, and the run's size."""
    w = _listing_order()
    return stops.select(
        "stop_rec_id", "run_ymd", "trn_no",
        F.row_number().over(w).alias("stop_pos"),
        F.count("*").over(Window.partitionBy(*RUN_KEY)).cast("int").alias("n_stops"),
        *[c for c in stops.columns if c not in ("stop_rec_id", "run_ymd", "trn_no")])


def run_endpoints(stops: DataFrame) -> DataFrame:
    """Per run: first non-empty departure, last non-empty arrival, first record's line.

    Each run's records are read in listing order, skipping those whose time is
    null or empty. Records go to their runs before they are sorted, so that no
    task sorts more than its share of the runs, however much one file holds.
    """
    w = _listing_order()
    run = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return stops.select(
        *RUN_KEY,
        F.first(F.when(_nonempty("trn_dptre_dt"), F.col("trn_dptre_dt")), ignorenulls=True).over(run).alias("first_dep"),
        F.last(F.when(_nonempty("trn_arvl_dt"), F.col("trn_arvl_dt")), ignorenulls=True).over(run).alias("last_arr"),
        F.first("mrnt_nm").over(run).alias("line"),
        F.count("*").over(run).cast("int").alias("n_records"),
        F.row_number().over(w).alias("_pos")).where(F.col("_pos") == 1).drop("_pos")


def first_stops(stops: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` records of every run in listing order (``stop_pos`` 1..n)."""
    w = _listing_order()
    return (stops.withColumn("stop_pos", F.row_number().over(w))
            .where(F.col("stop_pos") <= n))


def stop_order_check(stops: DataFrame) -> DataFrame:
    """Per run: records, unreadable times, and times going backwards along the listing.

    Each record contributes its arrival then its departure.  One window per
    run over the records (not over exploded events) carries the last
    readable time before each record: that record's departure if readable,
    else its arrival.  A record's arrival is compared with it, its departure
    with its own arrival when readable, else with it.  One aggregate on the
    same partitioning then counts, so stop records are shuffled once.
    """
    rec = stops.select(*RUN_KEY, "stop_seq", "stop_rec_id", "trn_arvl_dt", "trn_dptre_dt",
                       feed_timestamp("trn_arvl_dt").alias("arr_ts"),
                       feed_timestamp("trn_dptre_dt").alias("dep_ts"))

    def bad(text, ts):
        # Present (not null, not empty) but unreadable; reuses the parsed column.
        return F.col(text).isNotNull() & (F.col(text) != "") & F.col(ts).isNull()
    w = (Window.partitionBy(*RUN_KEY).orderBy("stop_seq", "stop_rec_id")
         .rowsBetween(Window.unboundedPreceding, -1))
    rec = rec.withColumn("prev", F.last(F.coalesce("dep_ts", "arr_ts"), ignorenulls=True).over(w))
    arr_back = F.col("arr_ts") < F.col("prev")
    dep_back = F.col("dep_ts") < F.coalesce("arr_ts", "prev")
    out = rec.groupBy(*RUN_KEY).agg(
        F.count("*").cast("int").alias("n_records"),
        (F.count_if(bad("trn_arvl_dt", "arr_ts")) + F.count_if(bad("trn_dptre_dt", "dep_ts")))
        .cast("int").alias("bad_times"),
        (F.count_if(arr_back) + F.count_if(dep_back)).cast("int").alias("backwards"))
    return out.withColumn("ok", (F.col("bad_times") == 0) & (F.col("backwards") == 0))


def late_stop_report(stops: DataFrame) -> DataFrame:
    """Per service date: runs, runs landed after noon of the next day, and how late."""
    runs = stops.groupBy(*RUN_KEY).agg(F.min("fetched_at").alias("landed"))
    next_day = F.date_add(F.to_date("run_ymd", "yyyyMMdd"), 1)
    cutoff = next_day.cast("timestamp_ntz") + F.make_dt_interval(hours=F.lit(12))
    runs = runs.withColumns({
        "late": F.col("landed") > cutoff,
        "late_days": F.datediff(F.to_date("landed"), next_day),
    })
    return runs.groupBy("run_ymd").agg(
        F.count("*").alias("runs"),
        F.count_if("late").alias("late_runs"),
        F.max(F.when(F.col("late"), F.col("late_days"))).cast("int").alias("max_late_days"))


def station_hourly_load(stops: DataFrame) -> DataFrame:
    """Readable departures and arrivals per station and hour of day, all dates."""
    dep_ts, arr_ts = feed_timestamp("trn_dptre_dt"), feed_timestamp("trn_arvl_dt")
    events = stops.select("stn_nm", F.inline(F.array(
        F.struct(F.hour(dep_ts).alias("hour"), F.lit(1).alias("dep"), F.lit(0).alias("arr")),
        F.struct(F.hour(arr_ts).alias("hour"), F.lit(0).alias("dep"), F.lit(1).alias("arr")))))
    return (events.where(F.col("hour").isNotNull())
            .groupBy("stn_nm", "hour")
            .agg(F.sum("dep").cast("bigint").alias("departures"),
                 F.sum("arr").cast("bigint").alias("arrivals"))
            .select("stn_nm", F.col("hour").cast("int"), "departures", "arrivals"))


def dwell_times(stops: DataFrame) -> DataFrame:
    """Dwell (departure minus arrival, seconds) at intermediate stops, per station."""
    arr, dep = feed_timestamp("trn_arvl_dt"), feed_timestamp("trn_dptre_dt")
    dwell = F.timestamp_diff("MICROSECOND", arr, dep) / 1e6
    rows = (stops.where(F.col("stop_se_nm") == STOP_KIND_INTERMEDIATE)
            .select("stn_nm", dwell.alias("dwell"))
            .where(F.col("dwell").isNotNull()))
    return rows.groupBy("stn_nm").agg(
        F.count("*").alias("stops"), F.avg("dwell").alias("mean_dwell_s"),
        F.max("dwell").cast("bigint").alias("max_dwell_s"),
        F.count_if(F.col("dwell") < 0).alias("negative"))


def segment_run_times(stops: DataFrame) -> DataFrame:
    """Running minutes between consecutive records of a run, per station pair."""
    w = _listing_order()
    seg = stops.select(
        F.col("stn_nm").alias("from_stn"),
        feed_timestamp("trn_dptre_dt").alias("dep"),
        F.lead("stn_nm").over(w).alias("to_stn"),
        feed_timestamp(F.lead("trn_arvl_dt").over(w)).alias("arr"))
    seg = (seg.where(F.col("from_stn").isNotNull() & F.col("to_stn").isNotNull()
                     & F.col("dep").isNotNull() & F.col("arr").isNotNull())
           .withColumn("minutes", F.timestamp_diff("MICROSECOND", "dep", "arr") / 1e6 / 60))
    return seg.groupBy("from_stn", "to_stn").agg(
        F.count("*").alias("segments"), F.avg("minutes").alias("mean_min"),
        F.min("minutes").alias("min_min"), F.max("minutes").alias("max_min"))


def station_headways(stops: DataFrame) -> DataFrame:
    """Gaps between successive distinct departures at each station, per service date.

    A busy station-day would be one window partition, so each station-day is
    split into hour buckets: gaps inside a bucket come from a window per
    bucket, and the gap across each bucket edge from the bucket's first time
    and the previous non-empty bucket's last time (a tiny table).  Every gap
    between consecutive distinct departures is counted exactly once.  Records
    without a readable departure form an empty bucket, so every named station
    gets a row.
    """
    ts = feed_timestamp("trn_dptre_dt")
    deps = (stops.where(F.col("stn_nm").isNotNull())
            .select("stn_nm", "run_ymd", ts.alias("ts"),
                    F.date_trunc("hour", ts.cast("timestamp")).alias("bucket"))
            # Repeated times are dropped before the shuffle already.
            .dropDuplicates(["stn_nm", "run_ymd", "bucket", "ts"]))
    day = ["stn_nm", "run_ymd"]
    inner = Window.partitionBy(*day, "bucket").orderBy("ts")
    inside = deps.select(
        "stn_nm",
        (F.timestamp_diff("MICROSECOND", F.lag("ts").over(inner), F.col("ts")) / 1e6 / 60)
        .alias("gap"))
    edges = deps.groupBy(*day, "bucket").agg(F.min("ts").alias("lo"), F.max("ts").alias("hi"),
                                             F.count("ts").alias("n"))
    across_w = Window.partitionBy(*day).orderBy("bucket")
    across = edges.where(F.col("n") > 0).select(
        "stn_nm",
        (F.timestamp_diff("MICROSECOND", F.lag("hi").over(across_w), F.col("lo")) / 1e6 / 60)
        .alias("gap"))
    gaps = inside.unionByName(across).where(F.col("gap").isNotNull())
    per_gap = gaps.groupBy("stn_nm").agg(
        F.count("*").alias("headways"), F.avg("gap").alias("mean_headway_min"),
        F.max("gap").alias("max_headway_min"))
    counts = edges.groupBy("stn_nm").agg(F.sum("n").cast("bigint").alias("departures"))
    return (counts.join(per_gap, "stn_nm", "left").fillna(0, ["headways"])
            .select("stn_nm", "departures", "headways", "mean_headway_min", "max_headway_min"))


def distinct_trains_approx(stops: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct runs per station from mergeable HLL sketches.

    Sketches are built per (station, service date) and merged per station, so
    daily sketches can be kept and unioned instead of rescanning history.
    """
    run_id = F.concat_ws("\u0001", "run_ymd", "trn_no")
    daily = (stops.where(F.col("stn_nm").isNotNull())
             .groupBy("stn_nm", "run_ymd")
             .agg(F.hll_sketch_agg(run_id, lg_config_k).alias("sk")))
    return daily.groupBy("stn_nm").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sk")).alias("runs_est"))


# ------------------------------------------------------------ run functions ---

def run_stop_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stop_scan(stop_records(spark, tables_dir)).select(
        "stop_rec_id", "run_ymd", "trn_no", "stop_pos", "n_stops")


def run_run_endpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_endpoints(stop_records(spark, tables_dir))


def run_first_stops(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    return first_stops(stop_records(spark, tables_dir), n).select(
        "run_ymd", "trn_no", "stop_pos", "stop_rec_id", "stn_nm")


def run_stop_order_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stop_order_check(stop_records(spark, tables_dir))


def run_late_stop_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_stop_report(stop_records(spark, tables_dir))


def run_station_hourly_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return station_hourly_load(stop_records(spark, tables_dir))


def run_dwell_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dwell_times(stop_records(spark, tables_dir))


def run_segment_run_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segment_run_times(stop_records(spark, tables_dir))


def run_station_headways(spark: SparkSession, tables_dir: str) -> DataFrame:
    return station_headways(stop_records(spark, tables_dir))


def run_distinct_trains_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_trains_approx(stop_records(spark, tables_dir))


# ------------------------------------------- expected results as DuckDB SQL ---

STOP_SCAN_SQL = """
SELECT stop_rec_id, run_ymd, trn_no,
       CAST(row_number() OVER (PARTITION BY run_ymd, trn_no ORDER BY stop_seq, stop_rec_id) AS INTEGER) AS stop_pos,
       CAST(count(*) OVER (PARTITION BY run_ymd, trn_no) AS INTEGER) AS n_stops
FROM stop_records
"""

RUN_ENDPOINTS_SQL = """
SELECT run_ymd, trn_no,
       arg_min(trn_dptre_dt, (stop_seq, stop_rec_id)) FILTER (WHERE coalesce(trn_dptre_dt, '') <> '') AS first_dep,
       arg_max(trn_arvl_dt, (stop_seq, stop_rec_id)) FILTER (WHERE coalesce(trn_arvl_dt, '') <> '') AS last_arr,
       arg_min_null(mrnt_nm, (stop_seq, stop_rec_id)) AS line,
       CAST(count(*) AS INTEGER) AS n_records
FROM stop_records GROUP BY run_ymd, trn_no
"""

FIRST_STOPS_SQL = """
SELECT run_ymd, trn_no, stop_pos, stop_rec_id, stn_nm FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY run_ymd, trn_no ORDER BY stop_seq, stop_rec_id) AS INTEGER) AS stop_pos
  FROM stop_records) WHERE stop_pos <= 5
"""

_ARR_TS = sql_feed_timestamp("trn_arvl_dt")
_DEP_TS = sql_feed_timestamp("trn_dptre_dt")

STOP_ORDER_CHECK_SQL = f"""
WITH ev AS (
  SELECT run_ymd, trn_no, stop_seq, stop_rec_id, 0 AS ord, trn_arvl_dt AS t, {_ARR_TS} AS ts FROM stop_records
  UNION ALL
  SELECT run_ymd, trn_no, stop_seq, stop_rec_id, 1 AS ord, trn_dptre_dt AS t, {_DEP_TS} AS ts FROM stop_records),
k AS (
  SELECT run_ymd, trn_no, ts, lag(ts) OVER (PARTITION BY run_ymd, trn_no ORDER BY stop_seq, stop_rec_id, ord) AS prev
  FROM ev WHERE ts IS NOT NULL),
b AS (SELECT run_ymd, trn_no, count(*) FILTER (WHERE ts < prev) AS backwards FROM k GROUP BY ALL),
r AS (SELECT run_ymd, trn_no, count(*) FILTER (WHERE ord = 0) AS n_records,
             count(*) FILTER (WHERE coalesce(t, '') <> '' AND ts IS NULL) AS bad_times
      FROM ev GROUP BY ALL)
SELECT r.run_ymd, r.trn_no, CAST(n_records AS INTEGER) AS n_records, CAST(bad_times AS INTEGER) AS bad_times,
       CAST(coalesce(backwards, 0) AS INTEGER) AS backwards,
       bad_times = 0 AND coalesce(backwards, 0) = 0 AS ok
FROM r LEFT JOIN b USING (run_ymd, trn_no)
"""

LATE_STOP_REPORT_SQL = """
WITH runs AS (
  SELECT run_ymd, trn_no, min(fetched_at) AS landed,
         CAST(strptime(run_ymd, '%Y%m%d') AS DATE) + 1 AS next_day
  FROM stop_records GROUP BY run_ymd, trn_no)
SELECT run_ymd, count(*) AS runs,
       count(*) FILTER (WHERE landed > CAST(next_day AS TIMESTAMP) + INTERVAL 12 HOUR) AS late_runs,
       CAST(max(CASE WHEN landed > CAST(next_day AS TIMESTAMP) + INTERVAL 12 HOUR
                     THEN datediff('day', next_day, CAST(landed AS DATE)) END) AS INTEGER) AS max_late_days
FROM runs GROUP BY run_ymd
"""

STATION_HOURLY_LOAD_SQL = f"""
WITH ev AS (
  SELECT stn_nm, hour({_DEP_TS}) AS hour, 1 AS dep, 0 AS arr FROM stop_records
  UNION ALL
  SELECT stn_nm, hour({_ARR_TS}) AS hour, 0 AS dep, 1 AS arr FROM stop_records)
SELECT stn_nm, CAST(hour AS INTEGER) AS hour, CAST(sum(dep) AS BIGINT) AS departures,
       CAST(sum(arr) AS BIGINT) AS arrivals
FROM ev WHERE hour IS NOT NULL GROUP BY stn_nm, hour
"""

DWELL_TIMES_SQL = f"""
WITH d AS (
  SELECT stn_nm, (epoch_us({_DEP_TS}) - epoch_us({_ARR_TS})) / 1e6 AS dwell
  FROM stop_records WHERE stop_se_nm = '정차')
SELECT stn_nm, count(*) AS stops, avg(dwell) AS mean_dwell_s,
       CAST(trunc(max(dwell)) AS BIGINT) AS max_dwell_s, count(*) FILTER (WHERE dwell < 0) AS negative
FROM d WHERE dwell IS NOT NULL GROUP BY stn_nm
"""

SEGMENT_RUN_TIMES_SQL = f"""
WITH s AS (
  SELECT stn_nm AS from_stn, {_DEP_TS} AS dep,
         lead(stn_nm) OVER w AS to_stn, lead({_ARR_TS}) OVER w AS arr
  FROM stop_records WINDOW w AS (PARTITION BY run_ymd, trn_no ORDER BY stop_seq, stop_rec_id))
SELECT from_stn, to_stn, count(*) AS segments, avg(m) AS mean_min, min(m) AS min_min, max(m) AS max_min
FROM (SELECT from_stn, to_stn, (epoch_us(arr) - epoch_us(dep)) / 1e6 / 60 AS m FROM s
      WHERE from_stn IS NOT NULL AND to_stn IS NOT NULL AND dep IS NOT NULL AND arr IS NOT NULL)
GROUP BY from_stn, to_stn
"""

STATION_HEADWAYS_SQL = f"""
WITH d AS (
  SELECT DISTINCT stn_nm, run_ymd, {_DEP_TS} AS ts FROM stop_records WHERE stn_nm IS NOT NULL),
g AS (
  SELECT stn_nm, (epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY stn_nm, run_ymd ORDER BY ts))) / 1e6 / 60 AS gap
  FROM d WHERE ts IS NOT NULL)
SELECT st.stn_nm, count(g.stn_nm) AS departures, count(gap) AS headways, avg(gap) AS mean_headway_min,
       max(gap) AS max_headway_min
FROM (SELECT DISTINCT stn_nm FROM stop_records WHERE stn_nm IS NOT NULL) st
LEFT JOIN g ON g.stn_nm = st.stn_nm GROUP BY st.stn_nm
"""
