"""Both daily publishing jobs over a range of days.

On each calendar day the schedule job publishes that day's timetable and the
delay job the delays of the day before. Dates that the ledger holds with rows
are left alone, so a range can be run again at any time.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railyard.operators.plans import DEFAULT_ORIGIN
from railyard.plans.delay import REPORT_STAMP, delay_analysis
from railyard.plans.jobs import publish_delay_rows
from railyard.plans.publishing import (JOB_DELAY, JOB_SCHEDULE, JOB_TOPICS, published_dates, read_ledger,
                                       run_schedule_publish_job)
from railyard.session import work_dir
from railyard.sources.tables import publish_ledger, run_plans, stop_records

log = logging.getLogger(__name__)


def daily_outcomes(plans: DataFrame, stops: DataFrame, ledger: DataFrame, first: str, last: str,
                   origin=DEFAULT_ORIGIN) -> DataFrame:
    """What each job has to do for each service date of the days ``first`` to ``last`` (yyyyMMdd).

    outcome is already_published, no_plan, no_rows (delays only) or published,
    with the number of messages to publish.
    """
    if first > last:
        raise ValueError(f"the first day {first} lies after the last day {last}")
    day = F.explode(F.expr(f"sequence(to_date('{first}', 'yyyyMMdd'), to_date('{last}', 'yyyyMMdd'))"))
    days = plans.sparkSession.range(1).select(day.alias("day"))
    handled = days.select(F.lit(JOB_SCHEDULE).alias("job"), F.date_format("day", "yyyyMMdd").alias("run_ymd")).union(
        days.select(F.lit(JOB_DELAY), F.date_format(F.date_sub("day", 1), "yyyyMMdd")))
    done = published_dates(ledger, JOB_SCHEDULE).select(F.lit(JOB_SCHEDULE).alias("job"), "run_ymd").union(
        published_dates(ledger, JOB_DELAY).select(F.lit(JOB_DELAY), "run_ymd")).withColumn("done", F.lit(True))
    planned = plans.groupBy("run_ymd").agg(F.count("*").alias("planned"))
    delayed = delay_analysis(plans, stops, origin).groupBy("run_ymd").agg(F.count("*").alias("delayed"))
    found = handled.join(done, ["job", "run_ymd"], "left").join(planned, "run_ymd", "left").join(delayed, "run_ymd", "left")
    rows = F.when(F.col("job") == JOB_SCHEDULE, F.col("planned")).otherwise(F.col("delayed"))
    outcome = (F.when(F.col("done"), "already_published").when(F.col("planned").isNull(), "no_plan")
               .when(rows.isNull(), "no_rows").otherwise("published"))
    return found.select("job", "run_ymd", outcome.alias("outcome"), rows.alias("rows")).select(
        "job", "run_ymd", "outcome", F.when(F.col("outcome") == "published", F.col("rows")).otherwise(0).alias("messages"))


def run_daily_publish_job(spark: SparkSession, plans: DataFrame, stops: DataFrame, ledger: DataFrame, first: str,
                          last: str, out_dir: str, origin=DEFAULT_ORIGIN, stamp=REPORT_STAMP) -> DataFrame:
    """Publish what is due below ``out_dir``: a folder per topic, and the ledger after its messages.

    Returns the outcomes, one row per job and date; they pass through the
    driver, two for each day of the range.
    """
    known = ledger.unionByName(read_ledger(spark, f"{out_dir}/ledger"))
    outcomes = daily_outcomes(plans, stops, known, first, last, origin)
    rows = outcomes.collect()
    due = {job: [r.run_ymd for r in rows if r.job == job and r.outcome == "published"] for job in JOB_TOPICS}
    for r in rows:
        if r.outcome == "no_rows":
            log.warning("no delay rows for %s: its stop records may be missing", r.run_ymd)
    if due[JOB_SCHEDULE]:
        run_schedule_publish_job(spark, plans, known, f"{out_dir}/{JOB_TOPICS[JOB_SCHEDULE]}", f"{out_dir}/ledger",
                                 due[JOB_SCHEDULE], stamp)
    if due[JOB_DELAY]:
        wanted = F.col("run_ymd").isin(due[JOB_DELAY])
        publish_delay_rows(spark, delay_analysis(plans.where(wanted), stops.where(wanted), origin, stamp),
                           f"{out_dir}/{JOB_TOPICS[JOB_DELAY]}", f"{out_dir}/ledger", stamp)
    return spark.createDataFrame(rows, outcomes.schema)


def run_daily_publish(spark: SparkSession, tables_dir: str, first: str = "20260202", last: str = "20260304",
                      station: str = DEFAULT_ORIGIN, stamp: str = REPORT_STAMP, out_dir: str | None = None) -> DataFrame:
    return run_daily_publish_job(spark, run_plans(spark, tables_dir), stop_records(spark, tables_dir),
                                 publish_ledger(spark, tables_dir), first, last,
                                 out_dir or work_dir(spark, "daily_publish"), station, stamp)


# ------------------------------------------- expected results as DuckDB SQL ---

DAILY_PUBLISH_SQL = """
WITH days AS (SELECT unnest(generate_series(DATE '2026-02-02', DATE '2026-03-04', INTERVAL 1 DAY)) AS day),
h AS (SELECT 'schedule' AS job, strftime(day, '%Y%m%d') AS run_ymd FROM days
      UNION ALL SELECT 'delay', strftime(day - INTERVAL 1 DAY, '%Y%m%d') FROM days),
n AS (SELECT 'schedule' AS job, run_ymd, count(*) AS n FROM run_plans GROUP BY run_ymd
      UNION ALL
      SELECT 'delay', run_ymd, count(*) FROM (
        SELECT DISTINCT run_ymd, trn_no FROM run_plans WHERE dptre_stn_nm = '한빛'
        INTERSECT SELECT run_ymd, trn_no FROM stop_records) GROUP BY run_ymd),
o AS (SELECT h.job, h.run_ymd, n.n, CASE
        WHEN (h.job, h.run_ymd) IN (SELECT (job, run_ymd) FROM publish_ledger WHERE row_count > 0) THEN 'already_published'
        WHEN h.run_ymd NOT IN (SELECT run_ymd FROM run_plans) THEN 'no_plan'
        WHEN n.n IS NULL THEN 'no_rows' ELSE 'published' END AS outcome
      FROM h LEFT JOIN n ON n.job = h.job AND n.run_ymd = h.run_ymd)
SELECT job, run_ymd, outcome, CASE WHEN outcome = 'published' THEN n ELSE 0 END AS messages FROM o
"""
