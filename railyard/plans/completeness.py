"""How complete the stop feed is: when a day's records are in, and which runs to fetch again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railyard.operators.plans import DEFAULT_ORIGIN, latest_plan
from railyard.sources.pages import ENDPOINT_STOPS, PAGING_CTE, paging_state
from railyard.sources.tables import landed_pages, run_plans, stop_records


def feed_readiness(stops: DataFrame) -> DataFrame:
    """Per full hour of the day after each service date: how many runs have all their stops.

    A run is complete once every one of its stops has landed for the first
    time. ``worst_share`` is the share of the least complete service date.
    Records go to their runs first: hardly any stop lands twice, so grouping
    stops where they are read would hold nearly every record in memory. Runs
    are then reduced to 25 counts a date, so the hours are filled in on a tiny
    table.
    """
    parts = int(stops.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    by_run = stops.select("run_ymd", "trn_no", "stop_seq", "fetched_at").repartition(parts, "run_ymd", "trn_no")
    landed = by_run.withColumn("landed", F.min("fetched_at").over(Window.partitionBy("run_ymd", "trn_no", "stop_seq")))
    runs = landed.groupBy("run_ymd", "trn_no").agg(F.max("landed").alias("done"))
    midnight = F.date_add(F.to_date("run_ymd", "yyyyMMdd"), 1).cast("timestamp_ntz")
    late = F.timestamp_diff("MICROSECOND", midnight, F.col("done"))
    hour = F.least(F.greatest(F.ceil(late / 3_600_000_000), F.lit(0)), F.lit(24))
    counted = runs.groupBy("run_ymd", hour.alias("from_hour")).agg(F.count("*").alias("n"))
    hours = counted.select("run_ymd", "from_hour", "n", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    dates = hours.groupBy("run_ymd", "hour").agg(
        F.sum("n").alias("runs"), F.sum(F.when(F.col("from_hour") <= F.col("hour"), F.col("n")).otherwise(0)).alias("complete"))
    return dates.groupBy("hour").agg(
        F.sum("runs").alias("runs"), F.sum("complete").alias("complete"),
        (F.sum("complete") / F.sum("runs")).alias("share"),
        F.min(F.col("complete") / F.col("runs")).alias("worst_share"))


def refetch_list(plans: DataFrame, pages: DataFrame, origin=DEFAULT_ORIGIN) -> DataFrame:
    """Planned runs from ``origin`` whose stops must be fetched, with the reason.

    ``never_fetched``: no request for the run has landed; ``no_items``: none of
    its requests gave a stop; ``short``: the request whose stops are in use
    gave fewer than the server announced.
    """
    state = paging_state(pages.where(F.col("endpoint") == ENDPOINT_STOPS)).drop("arr")
    kept = F.when(F.col("kept"), F.col("page_no"))
    fetches = state.groupBy("request_id").agg(
        F.first("run_ymd").alias("run_ymd"), F.first("trn_no").alias("trn_no"),
        F.sum(F.when(F.col("kept"), F.col("items"))).alias("rows"),
        F.max_by("total_count", kept).alias("total"),
        F.min(F.when(kept == 1, F.col("fetched_at"))).alias("landed"))
    used = F.when(F.col("rows") > 0, F.struct("landed", "request_id"))
    per_run = fetches.groupBy("run_ymd", "trn_no").agg(
        F.count("*").alias("fetches"), F.max_by(F.col("rows") < F.col("total"), used).alias("short"))
    runs = latest_plan(plans, origin).select("run_ymd", "trn_no").join(per_run, ["run_ymd", "trn_no"], "left")
    reason = (F.when(F.col("fetches").isNull(), "never_fetched").when(F.col("short").isNull(), "no_items")
              .when(F.col("short"), "short"))
    return runs.select("run_ymd", "trn_no", reason.alias("reason"),
                       F.coalesce("fetches", F.lit(0)).cast("bigint").alias("fetches")).where("reason IS NOT NULL")


def run_feed_readiness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_readiness(stop_records(spark, tables_dir))


def run_refetch_list(spark: SparkSession, tables_dir: str, station: str = DEFAULT_ORIGIN) -> DataFrame:
    return refetch_list(run_plans(spark, tables_dir), landed_pages(spark, tables_dir), station)


# ------------------------------------------- expected results as DuckDB SQL ---

FEED_READINESS_SQL = """
WITH s AS (SELECT run_ymd, trn_no, stop_seq, min(fetched_at) AS landed FROM stop_records GROUP BY ALL),
r AS (SELECT run_ymd, trn_no, max(landed) AS done FROM s GROUP BY ALL),
h AS (SELECT CAST(range AS INTEGER) AS hour FROM range(24)),
d AS (SELECT hour, run_ymd, count(*) AS runs,
             count(*) FILTER (WHERE done <= strptime(run_ymd, '%Y%m%d') + to_hours(24 + hour)) AS complete
      FROM r, h GROUP BY ALL)
SELECT hour, CAST(sum(runs) AS BIGINT) AS runs, CAST(sum(complete) AS BIGINT) AS complete,
       sum(complete) / sum(runs) AS share, min(complete / runs) AS worst_share
FROM d GROUP BY hour
"""

REFETCH_LIST_SQL = f"""
WITH {PAGING_CTE},
asked AS (SELECT request_id, any_value(run_ymd) AS run_ymd, any_value(trn_no) AS trn_no,
             sum(items) FILTER (WHERE kept) AS n, arg_max(total_count, page_no) FILTER (WHERE kept) AS total,
             min(fetched_at) FILTER (WHERE page_no = 1) AS landed
      FROM paging WHERE endpoint = 'runInfo' GROUP BY request_id),
used AS (SELECT run_ymd, trn_no, count(*) AS fetches,
             arg_max(n < total, (landed, request_id)) FILTER (WHERE n > 0) AS short
      FROM asked GROUP BY run_ymd, trn_no),
due AS (SELECT DISTINCT run_ymd, trn_no FROM run_plans WHERE dptre_stn_nm = '한빛')
SELECT due.run_ymd, due.trn_no, CASE WHEN fetches IS NULL THEN 'never_fetched' WHEN short IS NULL THEN 'no_items'
                                 ELSE 'short' END AS reason, coalesce(fetches, 0) AS fetches
FROM due LEFT JOIN used ON used.run_ymd = due.run_ymd AND used.trn_no = due.trn_no WHERE coalesce(short, true)
"""
