"""Publishing timetables and delay tables, with a ledger that makes reruns safe.

The ledger holds one row per published (job, service date) with its row
count, appended only after the data is written and only for non-empty
output.  A date counts as published when it has a ledger row with
``row_count > 0``, so rerunning a job, or backfilling dates in any order,
never publishes a date twice.  The delay table is overwritten by service
date (dynamic partition overwrite), so a rerun replaces rather than
appends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railyard.functions.records import KIND_SCHEDULE, iso_text, stamp_col
from railyard.operators.plans import DEFAULT_ORIGIN
from railyard.plans.delay import DELAY_COLUMNS, DELAY_ROWS_CTE, REPORT_STAMP, delay_analysis
from railyard.session import work_dir
from railyard.sources.partitioned import read_partitions, replace_partitions
from railyard.sources.tables import (publish_ledger, run_plans, stop_records, table_path,
                                     topic_messages)
from railyard.sources.topics import (TOPIC_DELAY, TOPIC_SCHEDULE, decode, publish_dates,
                                     sql_decode)

JOB_SCHEDULE = "schedule"
JOB_DELAY = "delay"
JOB_TOPICS = {JOB_SCHEDULE: TOPIC_SCHEDULE, JOB_DELAY: TOPIC_DELAY}
LEDGER_SCHEMA = "job string, run_ymd string, row_count bigint, published_at timestamp_ntz"
DELAY_TABLE_SCHEMA = (
    "trn_no string, mrnt_nm string, dptre_stn_nm string, arvl_stn_nm string, plan_dep string, "
    "plan_arr string, real_dep string, real_arr string, dep_delay int, arr_delay int, "
    "dep_status string, arr_status string, data_type string, created_at string, run_ymd string")
SCHEDULE_COLUMNS = ["src_seq", "run_ymd", "trn_no", "dptre_stn_cd", "dptre_stn_nm",
                    "arvl_stn_cd", "arvl_stn_nm", "trn_plan_dptre_dt", "trn_plan_arvl_dt",
                    "data_type", "created_at"]
SCHEDULE_MESSAGE_FIELDS = SCHEDULE_COLUMNS[1:]


def published_dates(ledger: DataFrame, job: str) -> DataFrame:
    return (ledger.where((F.col("job") == job) & (F.col("row_count") > 0))
            .select("run_ymd").distinct())


def unpublished_dates(plans: DataFrame, ledger: DataFrame,
                      jobs=(JOB_SCHEDULE, JOB_DELAY)) -> DataFrame:
    """(job, date) pairs with timetable rows but no non-empty ledger row."""
    dates = plans.select("run_ymd").distinct()
    pairs = dates.select(F.explode(F.array(*[F.lit(j) for j in jobs])).alias("job"), "run_ymd")
    done = ledger.where(F.col("row_count") > 0).select("job", "run_ymd")
    return pairs.join(done, ["job", "run_ymd"], "left_anti")


def latest_ledger(ledger: DataFrame) -> DataFrame:
    """One row per (job, date): the row count of its latest publication."""
    order = F.struct("published_at", "row_count")
    return ledger.groupBy("job", "run_ymd").agg(
        F.max_by("row_count", order).alias("row_count"),
        F.max("published_at").alias("published_at"),
        F.max((F.col("row_count") > 0).cast("int")).alias("any_rows"))


def ledger_update(ledger: DataFrame) -> DataFrame:
    """Per job: last published date, when, how many dates and how many rows."""
    last = ledger.groupBy("job").agg(
        F.max_by("run_ymd", F.struct("published_at", "run_ymd")).alias("last_run_ymd"),
        F.max("published_at").alias("last_published_at"))
    per = latest_ledger(ledger).groupBy("job").agg(
        F.sum("any_rows").cast("bigint").alias("dates_published"),
        F.sum("row_count").cast("bigint").alias("total_rows"))
    return last.join(per, "job").select("job", "last_run_ymd", "last_published_at",
                                        "dates_published", "total_rows")


def publish_audit(plans: DataFrame, stops: DataFrame, origin=DEFAULT_ORIGIN,
                  stamp=REPORT_STAMP) -> DataFrame:
    """Per date: timetable rows, origin trains, delay rows, and a zero-output flag."""
    per = plans.groupBy("run_ymd").agg(
        F.count("*").alias("plan_rows"),
        F.countDistinct(F.when(F.col("dptre_stn_nm") == origin, F.col("trn_no")))
        .alias("origin_trains"))
    rows = delay_analysis(plans, stops, origin, stamp).groupBy("run_ymd").agg(
        F.count("*").alias("delay_rows"))
    out = per.join(rows, "run_ymd", "left").fillna(0, ["delay_rows"])
    return out.withColumn("zero_output", (F.col("plan_rows") > 0) & (F.col("delay_rows") == 0))


def publish_reconcile(ledger: DataFrame, messages: DataFrame) -> DataFrame:
    """Each ledger entry against the distinct payloads on its topic for that date."""
    counts = []
    for job, topic in JOB_TOPICS.items():
        d = decode(messages, topic, keep=("value",)).where(F.col("run_ymd").isNotNull())
        counts.append(d.select("run_ymd", F.sha2("value", 256).alias("digest")).distinct().groupBy("run_ymd")
                      .agg(F.count("*").alias("message_count"))
                      .withColumn("job", F.lit(job)))
    msg = counts[0].unionByName(counts[1])
    lat = latest_ledger(ledger).select("job", "run_ymd", F.col("row_count").alias("ledger_count"))
    out = lat.join(msg, ["job", "run_ymd"], "left").fillna(0, ["message_count"])
    return out.select("job", "run_ymd", "ledger_count", "message_count",
                      (F.col("message_count") - F.col("ledger_count")).alias("diff"))


def schedule_publish(plans: DataFrame, ledger: DataFrame, dates=None,
                     stamp=REPORT_STAMP) -> DataFrame:
    """The timetable rows to publish: every row of each requested, not yet published date."""
    rows = plans if dates is None else plans.where(F.col("run_ymd").isin(list(dates)))
    rows = rows.join(published_dates(ledger, JOB_SCHEDULE), "run_ymd", "left_anti")
    return rows.select(*SCHEDULE_COLUMNS[:-2], F.lit(KIND_SCHEDULE).alias("data_type"),
                       F.lit(iso_text(stamp)).alias("created_at"))


def read_ledger(spark: SparkSession, path: str | None) -> DataFrame:
    """The ledger table at ``path``; empty when nothing was published there yet."""
    empty = spark.createDataFrame([], LEDGER_SCHEMA)
    if path is None:
        return empty
    try:
        return spark.read.schema(LEDGER_SCHEMA).parquet(path)
    except Exception as exc:  # a ledger folder that does not exist yet
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return empty
        raise


def append_ledger(rows_per_date: DataFrame, job: str, ledger_path: str, stamp) -> None:
    """Append one ledger row per date with rows; dates with none are not recorded."""
    (rows_per_date.where(F.col("row_count") > 0)
     .select(F.lit(job).alias("job"), "run_ymd", F.col("row_count").cast("bigint"),
             stamp_col(stamp).alias("published_at"))
     .write.mode("append").parquet(ledger_path))


def run_schedule_publish_job(spark: SparkSession, plans: DataFrame, ledger: DataFrame,
                             topic_path: str, ledger_path: str, dates=None,
                             stamp=REPORT_STAMP) -> DataFrame:
    """Publish unpublished dates as JSON messages, then record them in the ledger.

    ``ledger`` is combined with the rows already at ``ledger_path``, so a
    rerun publishes nothing more, and one after a crash between the messages
    and the ledger replaces the dates' messages.  Returns the per-date counts published.
    """
    known = ledger.unionByName(read_ledger(spark, ledger_path))
    rows = schedule_publish(plans, known, dates, stamp)
    publish_dates(rows, SCHEDULE_MESSAGE_FIELDS, topic_path, "src_seq")
    counts = rows.groupBy("run_ymd").agg(F.count("*").alias("row_count"))
    append_ledger(counts, JOB_SCHEDULE, ledger_path, stamp)
    return counts


def run_delay_backfill_job(spark: SparkSession, plans: DataFrame, stops: DataFrame,
                           table_path: str, ledger_path: str, first: str, last: str,
                           origin=DEFAULT_ORIGIN, stamp=REPORT_STAMP) -> DataFrame:
    """Recompute the delay table for service dates ``first..last`` and overwrite them.

    Dates are ``yyyyMMdd`` text, so text order is date order and the range
    filter reaches the scans.  The table is partitioned by origin station and
    date: each requested date's partition of ``origin`` is replaced, also when
    it no longer has rows, and other stations keep theirs.  A ledger row is
    appended per date with rows, after the data.  Returns the requested dates
    that produced no rows.
    """
    in_range = F.col("run_ymd").between(first, last)
    p, s = plans.where(in_range), stops.where(in_range)
    rows = delay_analysis(p, s, origin, stamp).select(*DELAY_COLUMNS).persist()
    station = F.lit(origin if isinstance(origin, str) else ",".join(sorted(origin)))
    stored = read_partitions(spark, table_path, f"{DELAY_TABLE_SCHEMA}, origin string").where(in_range)
    requested = p.select("run_ymd").union(stored.select("run_ymd")).distinct().persist()
    replace_partitions(rows.withColumn("origin", station),
                       requested.select(station.alias("origin"), "run_ymd"), table_path)
    counts = rows.groupBy("run_ymd").agg(F.count("*").alias("row_count"))
    append_ledger(counts, JOB_DELAY, ledger_path, stamp)
    empty = [r[0] for r in requested.join(counts, "run_ymd", "left_anti").collect()]
    rows.unpersist()
    requested.unpersist()
    return spark.createDataFrame([(d,) for d in empty], "run_ymd string")


def read_delay_table(spark: SparkSession, path: str) -> DataFrame:
    return read_partitions(spark, path, f"{DELAY_TABLE_SCHEMA}, origin string").select(*DELAY_COLUMNS)


def date_span(plans: DataFrame) -> tuple[str, str]:
    """First and last service date of a timetable (two scalars from one aggregate)."""
    r = plans.agg(F.min("run_ymd"), F.max("run_ymd")).first()
    return r[0], r[1]


# ------------------------------------------------------------ run functions ---

def run_unpublished_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unpublished_dates(run_plans(spark, tables_dir), publish_ledger(spark, tables_dir))


def run_ledger_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger_update(publish_ledger(spark, tables_dir))


def run_publish_audit(spark: SparkSession, tables_dir: str, origin: str = DEFAULT_ORIGIN) -> DataFrame:
    return publish_audit(run_plans(spark, tables_dir), stop_records(spark, tables_dir), origin)


def run_publish_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return publish_reconcile(publish_ledger(spark, tables_dir), topic_messages(spark, tables_dir))


def run_schedule_publish(spark: SparkSession, tables_dir: str, dates=None,
                         stamp=REPORT_STAMP) -> DataFrame:
    return schedule_publish(run_plans(spark, tables_dir), publish_ledger(spark, tables_dir),
                            dates, stamp)


def run_delay_backfill(spark: SparkSession, tables_dir: str, origin: str = DEFAULT_ORIGIN,
                       first: str | None = None, last: str | None = None,
                       stamp=REPORT_STAMP) -> DataFrame:
    """Backfill the whole span (by default) into a fresh table and return the table."""
    plans, stops = run_plans(spark, tables_dir), stop_records(spark, tables_dir)
    if first is None or last is None:
        lo, hi = date_span(plans)
        first, last = first or lo, last or hi
    root = work_dir(spark, "delay_backfill")
    run_delay_backfill_job(spark, plans, stops, f"{root}/train_delay", f"{root}/ledger",
                           first, last, origin, stamp)
    return read_delay_table(spark, f"{root}/train_delay")


# ------------------------------------------- expected results as DuckDB SQL ---

UNPUBLISHED_DATES_SQL = """
WITH d AS (SELECT DISTINCT run_ymd FROM run_plans),
p AS (SELECT j.job, d.run_ymd FROM d, (VALUES ('schedule'), ('delay')) j(job))
SELECT job, run_ymd FROM p
WHERE NOT EXISTS (SELECT 1 FROM publish_ledger l WHERE l.job = p.job AND l.run_ymd = p.run_ymd AND l.row_count > 0)
"""

LEDGER_UPDATE_SQL = """
WITH d AS (SELECT job, run_ymd, arg_max(row_count, (published_at, row_count)) AS latest,
                  bool_or(row_count > 0) AS any_rows FROM publish_ledger GROUP BY ALL)
SELECT l.job, arg_max(l.run_ymd, (l.published_at, l.run_ymd)) AS last_run_ymd,
       max(l.published_at) AS last_published_at,
       (SELECT count(*) FROM d WHERE d.job = l.job AND any_rows) AS dates_published,
       (SELECT CAST(sum(latest) AS BIGINT) FROM d WHERE d.job = l.job) AS total_rows
FROM publish_ledger l GROUP BY l.job
"""

PUBLISH_AUDIT_SQL = f"""
WITH {DELAY_ROWS_CTE},
dr AS (SELECT run_ymd, count(*) AS n FROM delays GROUP BY run_ymd)
SELECT p.run_ymd, count(*) AS plan_rows,
       count(DISTINCT CASE WHEN dptre_stn_nm = '한빛' THEN trn_no END) AS origin_trains,
       coalesce(any_value(dr.n), 0) AS delay_rows,
       count(*) > 0 AND coalesce(any_value(dr.n), 0) = 0 AS zero_output
FROM run_plans p LEFT JOIN dr USING (run_ymd) GROUP BY p.run_ymd
"""

PUBLISH_RECONCILE_SQL = f"""
WITH l AS (SELECT job, run_ymd, arg_max(row_count, (published_at, row_count)) AS ledger_count
           FROM publish_ledger GROUP BY ALL),
s AS (SELECT 'schedule' AS job, run_ymd, count(DISTINCT value) AS n
      FROM ({sql_decode(TOPIC_SCHEDULE, 'value')}) WHERE run_ymd IS NOT NULL GROUP BY run_ymd),
d AS (SELECT 'delay' AS job, run_ymd, count(DISTINCT value) AS n
      FROM ({sql_decode(TOPIC_DELAY, 'value')}) WHERE run_ymd IS NOT NULL GROUP BY run_ymd),
m AS (SELECT * FROM s UNION ALL SELECT * FROM d)
SELECT l.job, l.run_ymd, l.ledger_count, coalesce(m.n, 0) AS message_count,
       coalesce(m.n, 0) - l.ledger_count AS diff
FROM l LEFT JOIN m USING (job, run_ymd)
"""

SCHEDULE_PUBLISH_SQL = """
SELECT src_seq, run_ymd, trn_no, dptre_stn_cd, dptre_stn_nm, arvl_stn_cd, arvl_stn_nm,
       trn_plan_dptre_dt, trn_plan_arvl_dt, 'schedule' AS data_type,
       '2026-03-05T06:00:00.000000' AS created_at
FROM run_plans p
WHERE NOT EXISTS (SELECT 1 FROM publish_ledger l
                  WHERE l.job = 'schedule' AND l.run_ymd = p.run_ymd AND l.row_count > 0)
"""

DELAY_BACKFILL_SQL = f"""
WITH {DELAY_ROWS_CTE}
SELECT run_ymd, trn_no, mrnt_nm, dptre_stn_nm, arvl_stn_nm, plan_dep, plan_arr, real_dep, real_arr,
       dep_delay, arr_delay, dep_status, arr_status, data_type, created_at FROM delays
"""
