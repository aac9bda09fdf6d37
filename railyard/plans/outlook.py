"""Looking along the timetable: what changed since last week, and how late runs will be."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railyard.functions.clock import clock_minute, sql_clock_text
from railyard.operators.plans import DEFAULT_ORIGIN, latest_plan, with_clock_times
from railyard.plans.delay import delay_analysis
from railyard.sources.tables import run_plans, stop_records

#: Recorded days after which a train's own delays weigh as much as the station's.
EVEN_DAYS = 20


def timetable_changes(plans: DataFrame, days: int = 7) -> DataFrame:
    """Trains added, dropped, rerouted or retimed against the date ``days`` earlier.

    Only dates are compared whose earlier date has a timetable too. Unknown
    names and times never count as a difference.
    """
    runs = with_clock_times(latest_plan(plans)).select(
        "run_ymd", "trn_no", F.trim("dptre_stn_nm").alias("origin"), F.trim("arvl_stn_nm").alias("target"),
        F.col("plan_dep").alias("dep"), F.col("plan_arr").alias("arr"))
    later = F.date_format(F.date_add(F.to_date("run_ymd", "yyyyMMdd"), days), "yyyyMMdd")
    dates = plans.select("run_ymd").distinct()
    compared = dates.join(dates.select(later.alias("run_ymd")), "run_ymd", "left_semi")
    now = runs.join(compared, "run_ymd", "left_semi").select(
        "run_ymd", "trn_no", F.struct("origin", "target", "dep", "arr").alias("now"))
    before = runs.withColumn("run_ymd", later).join(compared, "run_ymd", "left_semi").select(
        "run_ymd", "trn_no", F.struct("origin", "target", "dep", "arr").alias("before"))

    def differs(field: str, unknown: str | None = None) -> Column:
        a, b = F.col(f"before.{field}"), F.col(f"now.{field}")
        if unknown:
            a, b = F.nullif(a, F.lit(unknown)), F.nullif(b, F.lit(unknown))
        return F.coalesce(a != b, F.lit(False))
    change = (F.when(F.col("before").isNull(), "added").when(F.col("now").isNull(), "dropped")
              .when(differs("origin") | differs("target"), "rerouted")
              .when(differs("dep", "--:--") | differs("arr", "--:--"), "retimed"))
    return now.join(before, ["run_ymd", "trn_no"], "full").select(
        "run_ymd", "trn_no", change.alias("change"), F.col("before.dep").alias("prev_dep"), F.col("now.dep").alias("plan_dep"),
        F.col("before.arr").alias("prev_arr"), F.col("now.arr").alias("plan_arr")).where("change IS NOT NULL")


def delay_forecast(plans: DataFrame, stops: DataFrame, first: str, origin=DEFAULT_ORIGIN) -> DataFrame:
    """Expected arrival of every planned run from ``origin`` from date ``first`` on.

    Learns from recorded delays before ``first`` only. A train is expected to
    be as late as its median delay so far, drawn towards the station's median
    the fewer days it has been seen; a new train takes the station's median,
    and 0 stands in where nothing was recorded.
    """
    past = F.col("run_ymd") < first
    seen = delay_analysis(plans.where(past), stops.where(past), origin).where("arr_delay IS NOT NULL")
    usual = seen.agg(F.median("arr_delay")).first()[0] or 0.0
    trains = seen.groupBy("trn_no").agg(F.count("*").alias("n"), F.median("arr_delay").alias("own"))
    runs = with_clock_times(latest_plan(plans.where(~past), origin)).select("run_ymd", "trn_no", "plan_arr")
    drawn = F.lit(usual) + (F.col("own") - usual) * F.col("n") / (F.col("n") + EVEN_DAYS)
    runs = runs.join(trains, "trn_no", "left").withColumn(
        "exp_delay", F.round(F.coalesce(drawn, F.lit(usual))).cast("int"))
    minute = F.pmod(clock_minute("plan_arr") + F.col("exp_delay"), F.lit(1440))
    moved = F.format_string("%02d:%02d", F.floor(minute / 60), minute % 60)
    return runs.select("run_ymd", "trn_no", "exp_delay",
                       F.when(minute.isNull(), "--:--").otherwise(moved).alias("exp_arr"))


def run_timetable_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timetable_changes(run_plans(spark, tables_dir))


def run_delay_forecast(spark: SparkSession, tables_dir: str, first: str = "20260224",
                       station: str = DEFAULT_ORIGIN) -> DataFrame:
    return delay_forecast(run_plans(spark, tables_dir), stop_records(spark, tables_dir), first, station)


# ------------------------------------------- expected results as DuckDB SQL ---

TIMETABLE_CHANGES_SQL = f"""
WITH r AS (SELECT *, {sql_clock_text('trn_plan_dptre_dt', '--:--')} AS dep, {sql_clock_text('trn_plan_arvl_dt', '--:--')} AS arr,
                  trim(dptre_stn_nm) AS o, trim(arvl_stn_nm) AS t,
                  strftime(strptime(run_ymd, '%Y%m%d') + INTERVAL 7 DAY, '%Y%m%d') AS later
           FROM run_plans QUALIFY row_number() OVER (PARTITION BY run_ymd, trn_no ORDER BY src_seq DESC) = 1),
a AS (SELECT * FROM r WHERE run_ymd IN (SELECT later FROM r)),
b AS (SELECT * FROM r WHERE later IN (SELECT run_ymd FROM r)),
j AS (SELECT coalesce(a.run_ymd, b.later) AS run_ymd, coalesce(a.trn_no, b.trn_no) AS trn_no,
             CASE WHEN b.trn_no IS NULL THEN 'added' WHEN a.trn_no IS NULL THEN 'dropped'
                  WHEN a.o <> b.o OR a.t <> b.t THEN 'rerouted'
                  WHEN nullif(a.dep, '--:--') <> nullif(b.dep, '--:--') OR nullif(a.arr, '--:--') <> nullif(b.arr, '--:--')
                  THEN 'retimed' END AS change,
             b.dep AS prev_dep, a.dep AS plan_dep, b.arr AS prev_arr, a.arr AS plan_arr
      FROM a FULL JOIN b ON a.run_ymd = b.later AND a.trn_no = b.trn_no)
SELECT * FROM j WHERE change IS NOT NULL
"""
