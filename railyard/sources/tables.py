"""Loading the raw rail tables.

Each table is one Parquet dataset ``<tables_dir>/<name>.parquet``. Reads name
their columns explicitly so that Catalyst prunes the scan to what a job uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Column types of the raw tables.  Timestamps are zone-less local service time.
RAIL_SCHEMAS = {
    "run_plans": "src_seq bigint, run_ymd string, trn_no string, dptre_stn_cd string, "
                 "dptre_stn_nm string, arvl_stn_cd string, arvl_stn_nm string, "
                 "trn_plan_dptre_dt string, trn_plan_arvl_dt string",
    "stop_records": "stop_rec_id bigint, run_ymd string, trn_no string, stop_seq int, "
                    "mrnt_nm string, stn_nm string, stop_se_nm string, trn_dptre_dt string, "
                    "trn_arvl_dt string, fetched_at timestamp_ntz",
    "landed_pages": "request_id bigint, page_no int, endpoint string, run_ymd string, "
                    "trn_no string, fetched_at timestamp_ntz, http_status int, body string",
    "topic_messages": "msg_offset bigint, topic string, topic_partition int, "
                      "broker_ts timestamp_ntz, msg_key binary, value binary",
    "board_instants": "instant_id bigint, station_nm string, as_of timestamp_ntz",
    "load_log": "topic string, topic_partition bigint, part_offset bigint, broker_ts timestamp_ntz, value binary",
    "publish_ledger": "job string, run_ymd string, row_count bigint, published_at timestamp_ntz",
}
RAIL_TABLES = {name: [c.split()[0] for c in ddl.split(", ")] for name, ddl in RAIL_SCHEMAS.items()}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one raw table with its documented columns and types.

    The explicit schema asks Parquet for zone-less timestamps directly, so
    the result does not depend on the session's timestamp inference setting.
    """
    ddl = RAIL_SCHEMAS.get(name)
    if ddl is None:
        return spark.read.parquet(table_path(tables_dir, name))
    return spark.read.schema(ddl).parquet(table_path(tables_dir, name))


def run_plans(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "run_plans")


def stop_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "stop_records")


def landed_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "landed_pages")


def topic_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "topic_messages")


def board_instants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "board_instants")


def publish_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "publish_ledger")
