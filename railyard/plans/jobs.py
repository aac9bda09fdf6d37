"""Write-side steps of the jobs: publishing to topics, serving writes, quarantines.

Each job writes its data first and records it (ledger, quarantine) after,
and every write is an overwrite of what the same inputs produce (by service
date, by batch) or an append guarded by the ledger, so a rerun with the same
inputs leaves the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railyard.functions.records import stamp_col
from railyard.operators.plans import PLAN_SERVING_WIDTHS, conform_rows
from railyard.operators.stops import stop_order_check
from railyard.plans.delay import DELAY_COLUMNS, REPORT_STAMP
from railyard.plans.publishing import (JOB_DELAY, append_ledger, published_dates,
                                       read_ledger)
from railyard.sources.pages import (STOP_ITEM_FIELDS, plan_ingest, quarantine_pages, stop_ingest,
                                    write_by_date)
from railyard.sources.partitioned import read_partitions, replace_partitions
from railyard.sources.topics import publish_dates, publish_json, to_message

# Board message fields, in the status serving table's order.
BOARD_MESSAGE_FIELDS = ["trn_no", "dptre_stn_nm", "arvl_stn_nm", "plan_dep", "plan_arr",
                        "status", "progress_pct", "data_type", "created_at"]


def publish_board(board: DataFrame, topic_path: str) -> None:
    """Publish each board row as one JSON message (realtime topic)."""
    publish_json(board.select(to_message(board, BOARD_MESSAGE_FIELDS).alias("value")), topic_path)


def publish_delay_rows(spark: SparkSession, delays: DataFrame, topic_path: str,
                       ledger_path: str, stamp=REPORT_STAMP, skip_published: bool = True) -> DataFrame:
    """Publish delay rows as JSON messages, then ledger the dates that produced rows.

    Dates already in the ledger with rows are skipped when ``skip_published``;
    otherwise their messages are replaced.
    Returns the per-date counts published.
    """
    rows = delays
    if skip_published:
        rows = rows.join(published_dates(read_ledger(spark, ledger_path), JOB_DELAY),
                         "run_ymd", "left_anti")
    publish_dates(rows, DELAY_COLUMNS, topic_path, "trn_no")
    counts = rows.groupBy("run_ymd").agg(F.count("*").alias("row_count"))
    append_ledger(counts, JOB_DELAY, ledger_path, stamp)
    return counts


def write_conformed_plans(plans: DataFrame, serving_path: str, reject_path: str,
                          load_time=None) -> None:
    """Valid rows to the plan serving table (``created_at`` defaults to the load
    time), rows that exceed a column width to a reject table with the reason."""
    checked = conform_rows(plans)
    cols = [c for c, _ in PLAN_SERVING_WIDTHS]
    valid = checked.where("valid").select(*cols, stamp_col(load_time).alias("created_at"))
    write_by_date(valid.select(*[c for c in valid.columns if c != "run_ymd"], "run_ymd"),
                  serving_path)
    (checked.where(~F.col("valid")).select("src_seq", *cols, "reason")
     .write.mode("overwrite").parquet(reject_path))


def run_plan_ingest_job(pages: DataFrame, table_path: str, quarantine_path: str) -> None:
    """Typed plan table by service date (only the dates present are overwritten),
    then the pages that are not valid responses with their reason."""
    rows = plan_ingest(pages)
    write_by_date(rows.select(*[c for c in rows.columns if c != "run_ymd"], "run_ymd"), table_path)
    quarantine_pages(pages.where(F.col("endpoint") == "runPlan")) \
        .write.mode("overwrite").parquet(quarantine_path)


def run_stop_ingest_job(pages: DataFrame, table_path: str, quarantine_path: str) -> None:
    """Typed stop table by service date, in which a run fetched again replaces its own stops.

    Other runs of the same dates stay as they are, so ``pages`` may hold any
    set of fetches.
    """
    rows = stop_ingest(pages).persist()
    touched = rows.select("run_ymd").distinct()
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
    stored = read_partitions(pages.sparkSession, table_path, schema).join(touched, "run_ymd", "left_semi")
    again = rows.select(F.col("run_ymd").alias("_date"), F.col("trn_no").alias("_train")).distinct()
    others = stored.join(again, (F.col("run_ymd") == F.col("_date")) & F.col("trn_no").eqNullSafe(F.col("_train")),
                         "left_anti")
    replace_partitions(others.select(*rows.columns).unionByName(rows), touched, table_path)
    rows.unpersist()
    quarantine_pages(pages.where(F.col("endpoint") == "runInfo")) \
        .write.mode("overwrite").parquet(quarantine_path)


def read_stop_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The stop table that ``run_stop_ingest_job`` keeps."""
    kinds = ["run_ymd string", "trn_no string", "stop_seq int", *[f"{f} string" for f in STOP_ITEM_FIELDS]]
    return read_partitions(spark, table_path, ", ".join(kinds))


def quarantine_stop_runs(stops: DataFrame, path: str) -> DataFrame:
    """Write the runs whose stop times are unreadable or go backwards; return the check."""
    checked = stop_order_check(stops)
    checked.where(~F.col("ok")).write.mode("overwrite").parquet(path)
    return checked

