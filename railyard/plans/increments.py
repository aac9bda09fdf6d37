"""Incremental stop-record loading by landing time.

Stop records land in increments of ``fetched_at``.  Each increment
``(mark, upto]`` is merged into the partitions of its own service dates, where
a run's latest landing replaces its earlier ones, and only then is the mark
advanced; merging an increment again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railyard.functions.records import ntz_lit, to_datetime
from railyard.session import work_dir
from railyard.sources.partitioned import merge_partitions, read_partitions
from railyard.sources.tables import stop_records

MARK_SCHEMA = "upto timestamp_ntz, rows bigint, marked_at timestamp"
INCREMENT_COLUMNS = ["stop_rec_id", "run_ymd", "trn_no", "stop_seq", "mrnt_nm", "stn_nm",
                     "stop_se_nm", "trn_dptre_dt", "trn_arvl_dt", "fetched_at"]
TABLE_SCHEMA = ("stop_rec_id bigint, trn_no string, stop_seq int, mrnt_nm string, stn_nm string, "
                "stop_se_nm string, trn_dptre_dt string, trn_arvl_dt string, "
                "fetched_at timestamp_ntz, run_ymd string")


def read_mark(spark: SparkSession, mark_path: str):
    """The landing time loaded so far, or None before the first increment."""
    try:
        r = spark.read.schema(MARK_SCHEMA).parquet(mark_path).agg(F.max("upto")).first()
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise
    return r[0]


def load_increment(spark: SparkSession, stops: DataFrame, table_path: str, mark_path: str,
                   upto) -> int:
    """Load records with ``mark < fetched_at <= upto`` and then advance the mark."""
    upto = to_datetime(upto)
    mark = read_mark(spark, mark_path)
    inc = stops.where(F.col("fetched_at") <= ntz_lit(upto))
    if mark is not None:
        inc = inc.where(F.col("fetched_at") > ntz_lit(mark))
    inc = inc.select(*INCREMENT_COLUMNS)
    merge_partitions(inc, inc.select("run_ymd"), table_path, newest_records)
    rows = inc.count()
    (spark.createDataFrame([(upto, rows)], "upto timestamp_ntz, rows bigint")
     .withColumn("marked_at", F.current_timestamp())
     .write.mode("append").parquet(mark_path))
    return rows


def current_stops(spark: SparkSession, table_path: str) -> DataFrame:
    """The stop table: per run, the records of its latest landing."""
    return read_partitions(spark, table_path, TABLE_SCHEMA).select(*INCREMENT_COLUMNS)


def latest_landing(stops: DataFrame) -> DataFrame:
    """Batch form of the same answer: per run, the records with its latest ``fetched_at``."""
    w = Window.partitionBy("run_ymd", "trn_no")
    return (stops.withColumn("_latest", F.max("fetched_at").over(w))
            .where(F.col("fetched_at") == F.col("_latest")).drop("_latest"))


def newest_records(stops: DataFrame) -> DataFrame:
    """``latest_landing`` with each record once, also when an increment came twice.

    Copies of a record belong to one run, so both steps work on the records of
    a run and share one shuffle.
    """
    return latest_landing(stops).dropDuplicates(["run_ymd", "trn_no", "stop_rec_id"])


def run_stop_feed_increment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the whole stop feed in two increments (split at the median landing day)."""
    stops = stop_records(spark, tables_dir)
    root = work_dir(spark, "stop_feed_increment")
    lo_hi = stops.agg(F.min("fetched_at"), F.max("fetched_at")).first()
    if lo_hi[0] is not None:
        middle = lo_hi[0] + (lo_hi[1] - lo_hi[0]) / 2
        for upto in (middle, lo_hi[1]):
            load_increment(spark, stops, f"{root}/stops", f"{root}/_mark", upto)
        return current_stops(spark, f"{root}/stops").select(
            "stop_rec_id", "run_ymd", "trn_no", "stop_seq", "fetched_at")
    return stops.limit(0).select("stop_rec_id", "run_ymd", "trn_no", "stop_seq", "fetched_at")


# ------------------------------------------- expected results as DuckDB SQL ---

STOP_FEED_INCREMENT_SQL = """
SELECT stop_rec_id, run_ymd, trn_no, stop_seq, fetched_at FROM (
  SELECT *, max(fetched_at) OVER (PARTITION BY run_ymd, trn_no) AS latest FROM stop_records)
WHERE fetched_at = latest
"""
