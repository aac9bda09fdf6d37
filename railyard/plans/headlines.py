"""The dashboard's headline figures, one row per service date, kept current.

A refresh compares how many rows each date has, and a checksum of their ids,
with what the date's stored row was made from. Only dates that differ are
computed and written again, in whatever order their rows arrive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railyard.functions.records import ntz_lit
from railyard.operators.plans import DEFAULT_ORIGIN
from railyard.plans.dashboard import (DESTINATION_SHARE_SQL, HOURLY_DEPARTURES_SQL, RUNS_PER_DAY_SQL,
                                      destination_share, hourly_departures, runs_per_day)
from railyard.plans.delay import DELAY_ANALYSIS_SQL, delay_analysis
from railyard.session import work_dir
from railyard.sources.partitioned import read_partitions, replace_partitions
from railyard.sources.tables import run_plans, stop_records

HEADLINES = ["run_ymd", "runs", "delayed", "top_dest", "worst_line", "peak_hour", "quiet_hour"]
#: What a date's row was made from: rows and id checksum of its timetable and of its stop records.
SEEN = ["plan_rows", "plan_ids", "stop_rows", "stop_ids"]
HEADLINE_SCHEMA = ("run_ymd string, runs bigint, delayed bigint, top_dest string, worst_line string, "
                   "peak_hour int, quiet_hour int, " + ", ".join(f"{name} bigint" for name in SEEN))


def _first(order: Column, name: str) -> Column:
    """The ``name`` with the lowest ``order`` of a group; of equals the first by code point or number."""
    return F.min(F.struct(order.alias("order"), F.col(name)))[name]


def headlines(plans: DataFrame, stops: DataFrame, origin: str = DEFAULT_ORIGIN) -> DataFrame:
    """Runs, late runs from ``origin``, top destination, worst line and busiest and quietest hour of each date."""
    dest = destination_share(plans).where("arvl_stn_nm IS NOT NULL").groupBy("run_ymd").agg(
        _first(-F.col("runs"), "arvl_stn_nm").alias("top_dest"))
    hours = hourly_departures(plans).groupBy("run_ymd").agg(
        _first(-F.col("runs"), "hour").alias("peak_hour"), _first(F.col("runs"), "hour").alias("quiet_hour"))
    lines = delay_analysis(plans, stops, origin).groupBy("run_ymd", "mrnt_nm").agg(
        F.count_if(F.col("arr_delay") > 0).alias("late"), F.avg("arr_delay").alias("mean"))
    ranked = F.when(F.col("mean").isNotNull() & (F.col("mrnt_nm") != ""), F.struct(-F.col("mean"), "mrnt_nm"))
    delays = lines.groupBy("run_ymd").agg(F.sum("late").alias("delayed"), F.min(ranked)["mrnt_nm"].alias("worst_line"))
    rows = runs_per_day(plans)
    for part in (delays, dest, hours):
        rows = rows.join(part, "run_ymd", "left")
    return rows.select(*HEADLINES)


def _seen(plans: DataFrame, stops: DataFrame) -> DataFrame:
    def per_date(rows: DataFrame, key: str, name: str) -> DataFrame:
        return rows.groupBy("run_ymd").agg(F.count("*").alias(f"{name}_rows"),
                                           F.bit_xor(F.xxhash64(key)).alias(f"{name}_ids"))
    return per_date(plans, "src_seq", "plan").join(per_date(stops, "stop_rec_id", "stop"), "run_ymd", "left")


def refresh_headlines(plans: DataFrame, stops: DataFrame, path: str, origin: str = DEFAULT_ORIGIN) -> list[str]:
    """Bring the table at ``path`` up to date with the rows there are now; return the dates that were rewritten.

    Stopped midway, every date keeps its old row. One small row for each date
    passes through the driver; as literals the dates prune the reads.
    """
    spark = plans.sparkSession
    stored = read_partitions(spark, path, HEADLINE_SCHEMA).select("run_ymd", F.struct(*SEEN).alias("stored"))
    changed = (_seen(plans, stops).join(stored, "run_ymd", "left")
               .where(~F.struct(*SEEN).eqNullSafe(F.col("stored"))).select("run_ymd", *SEEN).collect())
    if not changed:
        return []
    dates = [r.run_ymd for r in changed]
    seen = spark.createDataFrame(changed, "run_ymd string, " + ", ".join(f"{name} bigint" for name in SEEN))
    new = headlines(plans.where(F.col("run_ymd").isin(dates)), stops.where(F.col("run_ymd").isin(dates)), origin)
    replace_partitions(new.join(seen, "run_ymd"), seen.select("run_ymd"), path)
    return sorted(dates)


def read_headlines(spark: SparkSession, path: str) -> DataFrame:
    return read_partitions(spark, path, HEADLINE_SCHEMA).select(*HEADLINES)


# ------------------------------------------------------------ run functions ---

def run_dashboard_refresh(spark: SparkSession, tables_dir: str, station: str = DEFAULT_ORIGIN) -> DataFrame:
    """Fill the table from the stop records of the first half of the time they landed in, then refresh it."""
    plans, stops = run_plans(spark, tables_dir), stop_records(spark, tables_dir)
    path = work_dir(spark, "dashboard_refresh")
    first, last = stops.agg(F.min("fetched_at"), F.max("fetched_at")).first()
    if first is not None:
        refresh_headlines(plans, stops.where(F.col("fetched_at") <= ntz_lit(first + (last - first) / 2)), path, station)
    refresh_headlines(plans, stops, path, station)
    return read_headlines(spark, path)


# ------------------------------------------- expected results as DuckDB SQL ---

DASHBOARD_REFRESH_SQL = f"""
WITH d AS ({DELAY_ANALYSIS_SQL}), s AS ({DESTINATION_SHARE_SQL}), h AS ({HOURLY_DEPARTURES_SQL}),
m AS (SELECT run_ymd, mrnt_nm, avg(arr_delay) AS late FROM d WHERE mrnt_nm <> '' GROUP BY ALL)
SELECT run_ymd, runs,
  (SELECT CAST(count(*) FILTER (WHERE arr_delay > 0) AS BIGINT) FROM d WHERE d.run_ymd = r.run_ymd HAVING count(*) > 0) AS delayed,
  (SELECT arvl_stn_nm FROM s WHERE s.run_ymd = r.run_ymd AND arvl_stn_nm IS NOT NULL
   ORDER BY s.runs DESC, arvl_stn_nm LIMIT 1) AS top_dest,
  (SELECT mrnt_nm FROM m WHERE m.run_ymd = r.run_ymd AND late IS NOT NULL ORDER BY late DESC, mrnt_nm LIMIT 1) AS worst_line,
  (SELECT hour FROM h WHERE h.run_ymd = r.run_ymd ORDER BY h.runs DESC, hour LIMIT 1) AS peak_hour,
  (SELECT hour FROM h WHERE h.run_ymd = r.run_ymd ORDER BY h.runs, hour LIMIT 1) AS quiet_hour
FROM ({RUNS_PER_DAY_SQL}) r
"""
