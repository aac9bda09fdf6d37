"""Operators over the timetable feed (``run_plans``).

The feed lists one row per planned run, but ``(run_ymd, trn_no)`` is not
unique: revisions arrive later in the feed and some rows repeat exactly.
Feed order (``src_seq``) is the only order, so "latest" always means the
highest ``src_seq``.  Every operator here is a narrow projection or a
grouped aggregation with map-side partial aggregation, so the hub's share of
the rows never lands in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railyard.functions.clock import clock_text, feed_timestamp, sql_clock_text, sql_feed_timestamp
from railyard.functions.records import (KIND_SCHEDULE, board_default, delay_default,
                                        iso_text)
from railyard.sources.tables import run_plans

# The origin station the standard reports run for: the network's hub.
DEFAULT_ORIGIN = "한빛"

# Feed positions that one task numbers.
SCAN_RANGE = 1_000_000

PLAN_CONTENT_COLS = ["dptre_stn_cd", "dptre_stn_nm", "arvl_stn_cd", "arvl_stn_nm",
                     "trn_plan_dptre_dt", "trn_plan_arvl_dt"]

# Column widths (characters) of the plan serving table, in check order.
PLAN_SERVING_WIDTHS = [("run_ymd", 8), ("trn_no", 20), ("dptre_stn_cd", 10),
                       ("dptre_stn_nm", 50), ("arvl_stn_cd", 10), ("arvl_stn_nm", 50),
                       ("trn_plan_dptre_dt", 50), ("trn_plan_arvl_dt", 50)]


def origin_filter(plans: DataFrame, stations=None, col: str = "dptre_stn_nm") -> DataFrame:
    """Rows whose origin equals one of ``stations`` exactly; None keeps all rows."""
    if stations is None:
        return plans
    if isinstance(stations, str):
        stations = [stations]
    return plans.where(F.col(col).isin(list(stations)))


def latest_plan(plans: DataFrame, origin=None) -> DataFrame:
    """One row per ``(run_ymd, trn_no)``: the highest ``src_seq`` wins.

    The origin filter runs first, so a revision that moved a run to another
    origin does not hide the earlier row from this origin.
    """
    rows = origin_filter(plans, origin)
    other = [c for c in rows.columns if c not in ("run_ymd", "trn_no")]
    best = F.max_by(F.struct(*other), "src_seq").alias("p")
    return rows.groupBy("run_ymd", "trn_no").agg(best).select("run_ymd", "trn_no", "p.*")


def with_clock_times(plans: DataFrame, dep_default: str = "--:--",
                     arr_default: str = "--:--") -> DataFrame:
    return plans.withColumns({
        "plan_dep": clock_text("trn_plan_dptre_dt", dep_default),
        "plan_arr": clock_text("trn_plan_arvl_dt", arr_default),
    })


def plan_revisions(plans: DataFrame) -> DataFrame:
    """Runs listed more than once with different content, and what changed."""
    versions = (plans.groupBy("run_ymd", "trn_no", *PLAN_CONTENT_COLS)
                .agg(F.count("*").alias("n"), F.min("src_seq").alias("lo"),
                     F.max("src_seq").alias("hi")))

    def changed(c):
        # More than one distinct value, a null counting as a value.
        return (F.coalesce(F.min(c) != F.max(c), F.lit(False))
                | ((F.count(c) > 0) & (F.count(c) < F.count("*"))))

    return (versions.groupBy("run_ymd", "trn_no")
            .agg(F.sum("n").alias("n_rows"), F.count("*").alias("n_versions"),
                 F.min("lo").alias("first_src_seq"), F.max("hi").alias("last_src_seq"),
                 changed("dptre_stn_nm").alias("origin_changed"),
                 changed("trn_plan_arvl_dt").alias("arrival_changed"))
            .where(F.col("n_versions") >= 2)
            .select("run_ymd", "trn_no", F.col("n_rows").cast("bigint"), "n_versions",
                    "first_src_seq", "last_src_seq", "origin_changed", "arrival_changed"))


def duplicate_plans(plans: DataFrame) -> DataFrame:
    """Sets of rows equal in every column but ``src_seq``."""
    key = [c for c in plans.columns if c != "src_seq"]
    return (plans.groupBy(*key)
            .agg(F.count("*").alias("copies"), F.min("src_seq").alias("first_src_seq"))
            .where(F.col("copies") >= 2)
            .select("first_src_seq", "run_ymd", "trn_no", "copies"))


def overnight_runs(plans: DataFrame) -> DataFrame:
    """Latest plans whose readable arrival falls on a later date than the departure."""
    runs = latest_plan(plans)
    runs = with_clock_times(runs).withColumns({
        "dep_ts": feed_timestamp("trn_plan_dptre_dt"),
        "arr_ts": feed_timestamp("trn_plan_arvl_dt"),
    })
    return (runs.where(F.col("dep_ts").isNotNull() & F.col("arr_ts").isNotNull()
                       & (F.to_date("arr_ts") > F.to_date("dep_ts")))
            .select("run_ymd", "trn_no", "dep_ts", "arr_ts",
                    (F.col("plan_arr") < F.col("plan_dep")).alias("clock_overnight")))


def conform_rows(plans: DataFrame) -> DataFrame:
    """Check each row against the serving table's widths (in characters)."""
    reason = F.lit(None).cast("string")
    for col, width in reversed(PLAN_SERVING_WIDTHS):
        reason = F.when(F.length(col) > width, F.lit(col)).otherwise(reason)
    return plans.select("src_seq", reason.isNull().alias("valid"), reason.alias("reason"),
                        *[c for c in plans.columns if c != "src_seq"])


def tag_records(plans: DataFrame, stamp, kind: str = KIND_SCHEDULE) -> DataFrame:
    """Add the record kind and the publish stamp as ISO text."""
    return plans.withColumns({"data_type": F.lit(kind), "created_at": F.lit(iso_text(stamp))})


def fill_defaults(plans: DataFrame) -> DataFrame:
    """Placeholders of the board (``?``) and of the delay table (empty text)."""
    return plans.select(
        "src_seq",
        board_default("trn_no").alias("board_trn_no"),
        board_default("dptre_stn_nm").alias("board_dptre_stn_nm"),
        board_default("arvl_stn_nm").alias("board_arvl_stn_nm"),
        delay_default("dptre_stn_nm").alias("delay_dptre_stn_nm"),
        delay_default("arvl_stn_nm").alias("delay_arvl_stn_nm"))


def plan_scan(plans: DataFrame, run_ymd: str, range_rows: int = SCAN_RANGE) -> DataFrame:
    """One date's rows in feed order with a 1-based feed position.

    Rows are numbered within ranges of ``src_seq`` and moved on by the rows of
    earlier ranges, so no task sorts the whole date.  The date filter reaches
    the Parquet scan.
    """
    day = plans.where(F.col("run_ymd") == run_ymd).withColumn(
        "_range", F.coalesce(F.floor(F.col("src_seq") / range_rows), F.lit(-1)))
    earlier = Window.partitionBy("run_ymd").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = (day.groupBy("run_ymd", "_range").agg(F.count("*").alias("_held"))
              .select("_range", F.coalesce(F.sum("_held").over(earlier), F.lit(0)).alias("_before")))
    within = F.row_number().over(Window.partitionBy("_range").orderBy("src_seq"))
    return day.withColumn("_within", within).join(before, "_range").select(
        "src_seq", (F.col("_before") + F.col("_within")).cast("int").alias("feed_pos"), "trn_no",
        "dptre_stn_nm", "arvl_stn_nm", "trn_plan_dptre_dt", "trn_plan_arvl_dt")


# ------------------------------------------------------------ run functions ---

def run_origin_filter(spark: SparkSession, tables_dir: str,
                      stations=(DEFAULT_ORIGIN, "새솔")) -> DataFrame:
    return origin_filter(run_plans(spark, tables_dir), stations).select("src_seq", "dptre_stn_nm")


def run_latest_plan(spark: SparkSession, tables_dir: str, origin: str = DEFAULT_ORIGIN) -> DataFrame:
    return latest_plan(run_plans(spark, tables_dir), origin).select(
        "run_ymd", "trn_no", "src_seq", "arvl_stn_nm", "trn_plan_dptre_dt", "trn_plan_arvl_dt")


def run_clock_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    return with_clock_times(run_plans(spark, tables_dir)).select("src_seq", "plan_dep", "plan_arr")


def run_plan_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan_revisions(run_plans(spark, tables_dir))


def run_duplicate_plans(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_plans(run_plans(spark, tables_dir))


def run_overnight_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return overnight_runs(run_plans(spark, tables_dir))


def run_conform_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conform_rows(run_plans(spark, tables_dir)).select("src_seq", "valid", "reason")


def run_tag_records(spark: SparkSession, tables_dir: str,
                    stamp: str = "2026-03-05 00:05:00") -> DataFrame:
    return tag_records(run_plans(spark, tables_dir), stamp).select("src_seq", "data_type", "created_at")


def run_fill_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fill_defaults(run_plans(spark, tables_dir))


def run_plan_scan(spark: SparkSession, tables_dir: str, run_ymd: str = "20260210") -> DataFrame:
    return plan_scan(run_plans(spark, tables_dir), run_ymd)


# ------------------------------------------- expected results as DuckDB SQL ---

LATEST_PLAN_SQL = """
SELECT run_ymd, trn_no, arg_max_null(src_seq, src_seq) AS src_seq,
       arg_max_null(arvl_stn_nm, src_seq) AS arvl_stn_nm,
       arg_max_null(trn_plan_dptre_dt, src_seq) AS trn_plan_dptre_dt,
       arg_max_null(trn_plan_arvl_dt, src_seq) AS trn_plan_arvl_dt
FROM run_plans WHERE dptre_stn_nm = '한빛'
GROUP BY run_ymd, trn_no
"""

ORIGIN_FILTER_SQL = """
SELECT src_seq, dptre_stn_nm FROM run_plans WHERE dptre_stn_nm IN ('한빛', '새솔')
"""

CLOCK_TIMES_SQL = f"""
SELECT src_seq, {sql_clock_text('trn_plan_dptre_dt', '--:--')} AS plan_dep,
       {sql_clock_text('trn_plan_arvl_dt', '--:--')} AS plan_arr
FROM run_plans
"""

PLAN_REVISIONS_SQL = """
SELECT run_ymd, trn_no, count(*) AS n_rows,
       count(DISTINCT (dptre_stn_cd, dptre_stn_nm, arvl_stn_cd, arvl_stn_nm,
                       trn_plan_dptre_dt, trn_plan_arvl_dt)) AS n_versions,
       min(src_seq) AS first_src_seq, max(src_seq) AS last_src_seq,
       count(DISTINCT coalesce(dptre_stn_nm, chr(1))) > 1 AS origin_changed,
       count(DISTINCT coalesce(trn_plan_arvl_dt, chr(1))) > 1 AS arrival_changed
FROM run_plans GROUP BY run_ymd, trn_no
HAVING count(DISTINCT (dptre_stn_cd, dptre_stn_nm, arvl_stn_cd, arvl_stn_nm,
                       trn_plan_dptre_dt, trn_plan_arvl_dt)) >= 2
"""

DUPLICATE_PLANS_SQL = """
SELECT min(src_seq) AS first_src_seq, run_ymd, trn_no, count(*) AS copies
FROM run_plans
GROUP BY run_ymd, trn_no, dptre_stn_cd, dptre_stn_nm, arvl_stn_cd, arvl_stn_nm,
         trn_plan_dptre_dt, trn_plan_arvl_dt
HAVING count(*) >= 2
"""

OVERNIGHT_RUNS_SQL = f"""
WITH runs AS (
  SELECT run_ymd, trn_no, arg_max_null(trn_plan_dptre_dt, src_seq) AS dep,
         arg_max_null(trn_plan_arvl_dt, src_seq) AS arr
  FROM run_plans GROUP BY run_ymd, trn_no),
t AS (
  SELECT run_ymd, trn_no, {sql_feed_timestamp('dep')} AS dep_ts,
         {sql_feed_timestamp('arr')} AS arr_ts,
         {sql_clock_text('dep', '--:--')} AS plan_dep, {sql_clock_text('arr', '--:--')} AS plan_arr
  FROM runs)
SELECT run_ymd, trn_no, dep_ts, arr_ts, plan_arr < plan_dep AS clock_overnight
FROM t WHERE dep_ts IS NOT NULL AND arr_ts IS NOT NULL
  AND CAST(arr_ts AS DATE) > CAST(dep_ts AS DATE)
"""

CONFORM_ROWS_SQL = """
WITH r AS (
  SELECT src_seq, CASE
    WHEN length(run_ymd) > 8 THEN 'run_ymd'
    WHEN length(trn_no) > 20 THEN 'trn_no'
    WHEN length(dptre_stn_cd) > 10 THEN 'dptre_stn_cd'
    WHEN length(dptre_stn_nm) > 50 THEN 'dptre_stn_nm'
    WHEN length(arvl_stn_cd) > 10 THEN 'arvl_stn_cd'
    WHEN length(arvl_stn_nm) > 50 THEN 'arvl_stn_nm'
    WHEN length(trn_plan_dptre_dt) > 50 THEN 'trn_plan_dptre_dt'
    WHEN length(trn_plan_arvl_dt) > 50 THEN 'trn_plan_arvl_dt' END AS reason
  FROM run_plans)
SELECT src_seq, reason IS NULL AS valid, reason FROM r
"""

TAG_RECORDS_SQL = """
SELECT src_seq, 'schedule' AS data_type, '2026-03-05T00:05:00.000000' AS created_at FROM run_plans
"""

FILL_DEFAULTS_SQL = """
SELECT src_seq, coalesce(trn_no, '?') AS board_trn_no,
       coalesce(dptre_stn_nm, '?') AS board_dptre_stn_nm,
       coalesce(arvl_stn_nm, '?') AS board_arvl_stn_nm,
       coalesce(dptre_stn_nm, '') AS delay_dptre_stn_nm,
       coalesce(arvl_stn_nm, '') AS delay_arvl_stn_nm
FROM run_plans
"""

PLAN_SCAN_SQL = """
SELECT src_seq, CAST(row_number() OVER (ORDER BY src_seq) AS INTEGER) AS feed_pos, trn_no,
       dptre_stn_nm, arvl_stn_nm, trn_plan_dptre_dt, trn_plan_arvl_dt
FROM run_plans WHERE run_ymd = '20260210'
"""
