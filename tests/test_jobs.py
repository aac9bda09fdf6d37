import json

from pyspark.sql import functions as F

from railyard.plans import jobs as J
from railyard.plans.board import run_departure_board
from railyard.plans.delay import run_delay_analysis
from railyard.plans.publishing import read_ledger
from railyard.session import work_dir
from railyard.sources.tables import landed_pages, run_plans, stop_records
from railyard.sources.topics import STATUS_FIELDS
from tests.conftest import tables_dir


def test_delay_publish_records_dates_once(spark):
    root = work_dir(spark, "test-delay-publish")
    delays = run_delay_analysis(spark, tables_dir("odd"))
    first = J.publish_delay_rows(spark, delays, f"{root}/topic", f"{root}/ledger")
    again = J.publish_delay_rows(spark, delays, f"{root}/topic", f"{root}/ledger")
    assert again.count() == 0
    assert spark.read.text(f"{root}/topic").count() == delays.count()
    assert read_ledger(spark, f"{root}/ledger").count() == first.count()


def test_board_messages_decode_to_status_fields(spark):
    root = work_dir(spark, "test-board-publish")
    board = run_departure_board(spark, tables_dir("odd"))
    J.publish_board(board, f"{root}/topic")
    msgs = [json.loads(r.value) for r in spark.read.text(f"{root}/topic").collect()]
    assert len(msgs) == board.count()
    assert all(list(m) == [n for n, _ in STATUS_FIELDS] for m in msgs)


def test_conformed_and_rejected_rows_partition_the_plan(spark):
    root = work_dir(spark, "test-conform")
    plans = run_plans(spark, tables_dir("odd"))
    J.write_conformed_plans(plans, f"{root}/serving", f"{root}/rejects", "2026-03-05 00:00:00")
    served = spark.read.parquet(f"{root}/serving")
    rejected = spark.read.parquet(f"{root}/rejects")
    assert served.count() + rejected.count() == plans.count()
    assert served.where(F.length("arvl_stn_nm") > 50).count() == 0
    assert rejected.where(F.col("reason").isNull()).count() == 0


def test_ingest_jobs_rerun_leave_same_tables(spark):
    root = work_dir(spark, "test-ingest")
    pages = landed_pages(spark, tables_dir("odd"))
    for _ in range(2):
        J.run_stop_ingest_job(pages, f"{root}/stops", f"{root}/q")
    t = J.read_stop_table(spark, f"{root}/stops")
    assert t.count() == J.stop_ingest(pages).count()
    assert t.count() == t.select("run_ymd", "trn_no", "stop_seq").distinct().count()
    assert spark.read.parquet(f"{root}/q").where(F.col("reason").isNull()).count() == 0


def test_stop_run_quarantine_holds_only_bad_runs(spark):
    root = work_dir(spark, "test-stop-quarantine")
    checked = J.quarantine_stop_runs(stop_records(spark, tables_dir("odd")), f"{root}/bad")
    bad = spark.read.parquet(f"{root}/bad")
    assert bad.count() == checked.where(~F.col("ok")).count() > 0


def test_end_to_end_serving_loads_every_message_once_with_unique_ids(spark):
    from railyard.plans.serving import run_end_to_end_serving
    from railyard.sources.pages import run_plan_ingest
    from railyard.sources.tables import topic_messages
    d = tables_dir("sf0.01")
    served = run_end_to_end_serving(spark, d)
    assert served.select("table", "id").distinct().count() == served.count()
    by_table = {r["table"]: r["count"] for r in served.groupBy("table").count().collect()}
    assert by_table["train_schedule"] == run_plan_ingest(spark, d).count()
    msgs = topic_messages(spark, d)
    assert by_table["train_realtime"] == msgs.where(F.col("topic") == "train-realtime").count()
    assert by_table["train_delay"] == msgs.where(F.col("topic") == "train-delay").count()


def test_plan_ingest_job_rerun_leaves_same_table(spark):
    from railyard.sources.pages import plan_ingest
    root = work_dir(spark, "test-plan-ingest")
    pages = landed_pages(spark, tables_dir("sf0.1"))
    for _ in range(2):
        J.run_plan_ingest_job(pages, f"{root}/plans", f"{root}/q")
    t = spark.read.schema("request_id bigint, page_no int, item_pos int, src_seq bigint, "
                          "trn_no string, dptre_stn_cd string, dptre_stn_nm string, "
                          "arvl_stn_cd string, arvl_stn_nm string, trn_plan_dptre_dt string, "
                          "trn_plan_arvl_dt string, run_ymd string").parquet(f"{root}/plans")
    assert t.count() == plan_ingest(pages).count() > 0


def test_refetching_one_run_keeps_the_other_runs_of_its_date(spark):
    root = work_dir(spark, "test-refetch")
    pages = landed_pages(spark, tables_dir("sf0.01"))
    J.run_stop_ingest_job(pages, f"{root}/stops", f"{root}/q")
    before = sorted(map(str, J.read_stop_table(spark, f"{root}/stops").collect()))
    one = pages.where("endpoint = 'runInfo' and trn_no is not null").agg(F.max("request_id")).first()[0]
    J.run_stop_ingest_job(pages.where(F.col("trn_no").isin(
        [r[0] for r in pages.where(F.col("request_id") == one).select("trn_no").distinct().collect()])), f"{root}/stops", f"{root}/q2")
    assert sorted(map(str, J.read_stop_table(spark, f"{root}/stops").collect())) == before
