"""Where planned runs are expected to call, and when, from the same trains' archived runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railyard.functions.clock import clock_minute, feed_timestamp, sql_clock_minute, sql_clock_text, sql_feed_timestamp
from railyard.operators.plans import latest_plan, with_clock_times
from railyard.sources.tables import load_table, run_plans

# Kind of stop for a station that the train passes without stopping.
STOP_KIND_PASSED = "통과"
_MINUTE = 60_000_000  # microseconds


def usual_calls(archive: DataFrame) -> DataFrame:
    """Per train and station it usually calls at: microseconds from planned departure to the call.

    A station counts if the train called there on at least half of the days on
    which it called anywhere; the time is the median of the known ones. Each
    archived run is reduced to its calls before anything is grouped by train.
    """
    newest = Window.partitionBy("trn_no", "run_ymd").orderBy(F.desc("run_id"))
    runs = archive.withColumn("_age", F.row_number().over(newest)).where("_age = 1")
    called = F.filter("stops", lambda s: s["stn_nm"].isNotNull() & ~s["stop_se_nm"].eqNullSafe(STOP_KIND_PASSED))
    calls = runs.select("trn_no", "run_ymd", "trn_plan_dptre_dt", F.posexplode(called).alias("pos", "call"))
    at = F.coalesce(feed_timestamp("arrived"), feed_timestamp("left"))
    calls = calls.select(
        "trn_no", "run_ymd", "trn_plan_dptre_dt", "pos", F.trim("call.stn_nm").alias("stn_nm"),
        F.col("call.trn_arvl_dt").alias("arrived"), F.col("call.trn_dptre_dt").alias("left"))
    offset = F.timestamp_diff("MICROSECOND", feed_timestamp("trn_plan_dptre_dt"), at)
    first = calls.groupBy("trn_no", "run_ymd", "stn_nm").agg(F.min(F.struct("pos", offset.alias("offset"))).alias("first"))
    # Every run has exactly one first call, so these add up to the train's runs.
    stations = first.groupBy("trn_no", "stn_nm").agg(
        F.count("*").alias("days"), F.count_if(F.col("first.pos") == 0).alias("begun"), F.median("first.offset").alias("usual"))
    runs_known = F.sum("begun").over(Window.partitionBy("trn_no"))
    return (stations.withColumn("runs", runs_known)
            .where((2 * F.col("days") >= F.col("runs")) & F.col("usual").isNotNull()).select("trn_no", "stn_nm", "usual"))


def calling_points(plans: DataFrame, archive: DataFrame) -> DataFrame:
    """Expected calls of every planned run in order, with the expected clock time of each.

    Trains without archived calls have no rows; a run whose planned departure
    is unknown has its stations, with ``--:--`` as their time.
    """
    order = Window.partitionBy("trn_no").orderBy("usual", "stn_nm")
    calls = usual_calls(archive).withColumn("call_pos", F.row_number().over(order))
    runs = with_clock_times(latest_plan(plans)).select("run_ymd", "trn_no", clock_minute("plan_dep").alias("_dep"))
    minute = F.pmod(F.col("_dep") + F.floor(F.col("usual") / _MINUTE), F.lit(1440))
    text = F.format_string("%02d:%02d", F.floor(minute / 60), minute % 60)
    return runs.join(calls, "trn_no").select(
        "run_ymd", "trn_no", "call_pos", "stn_nm", F.when(minute.isNull(), "--:--").otherwise(text).alias("exp_call"))


def run_calling_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return calling_points(run_plans(spark, tables_dir), load_table(spark, tables_dir, "run_archive"))


# ------------------------------------------- expected results as DuckDB SQL ---

CALLING_POINTS_SQL = f"""
WITH h AS (SELECT *, row_number() OVER () AS run FROM run_archive
           QUALIFY row_number() OVER (PARTITION BY trn_no, run_ymd ORDER BY run_id DESC) = 1),
e AS (SELECT run, trn_no, trn_plan_dptre_dt AS planned, unnest(stops) AS s, unnest(range(len(stops))) AS pos FROM h),
c AS (SELECT run, trn_no, planned, pos, trim(s.stn_nm) AS stn_nm, s.trn_arvl_dt AS arrived, s.trn_dptre_dt AS gone
      FROM e WHERE s.stn_nm IS NOT NULL AND s.stop_se_nm IS DISTINCT FROM '{STOP_KIND_PASSED}'
      QUALIFY row_number() OVER (PARTITION BY run, trim(s.stn_nm) ORDER BY pos) = 1),
n AS (SELECT trn_no, count(DISTINCT run) AS runs FROM c GROUP BY ALL),
u AS (SELECT trn_no, stn_nm, count(*) AS days, median(date_diff('microsecond', {sql_feed_timestamp('planned')},
             coalesce({sql_feed_timestamp('arrived')}, {sql_feed_timestamp('gone')}))) AS usual FROM c GROUP BY ALL),
k AS (SELECT trn_no, stn_nm, usual, CAST(row_number() OVER (PARTITION BY trn_no ORDER BY usual, stn_nm) AS INTEGER) AS call_pos
      FROM u JOIN n USING (trn_no) WHERE usual IS NOT NULL AND days >= runs / 2),
p AS (SELECT run_ymd, trn_no, {sql_clock_text('trn_plan_dptre_dt', '--:--')} AS dep FROM run_plans
      QUALIFY row_number() OVER (PARTITION BY run_ymd, trn_no ORDER BY src_seq DESC) = 1),
m AS (SELECT *, CAST(floor({sql_clock_minute('dep')} + usual / {_MINUTE}) AS BIGINT) AS due FROM p JOIN k USING (trn_no))
SELECT run_ymd, trn_no, call_pos, stn_nm,
       CASE WHEN due IS NULL THEN '--:--' ELSE printf('%02d:%02d', ((due % 1440 + 1440) % 1440) // 60, (due % 60 + 60) % 60) END AS exp_call
FROM m
"""
