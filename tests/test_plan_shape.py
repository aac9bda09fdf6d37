"""Physical plans: no Python per row, no single-partition shuffles of fact rows,
filters and column pruning reach the Parquet scan."""

import re

import pytest

from railyard.operators import plans as P
from railyard.operators import stops as S
from railyard.plans import board as B
from railyard.plans import completeness as C
from railyard.plans import dashboard as D
from railyard.plans import delay as DL
from railyard.plans import increments as I
from railyard.plans import publishing as PB
from railyard.sources import pages as PG
from railyard.sources import topics as T
from railyard.sources.tables import run_plans, stop_records
from tests.conftest import tables_dir

BATCH_JOBS = [
    DL.run_delay_analysis, DL.run_on_time_rate, DL.run_line_delay_trend, DL.run_delay_recovery,
    DL.run_delayed_runs, DL.run_station_delay_profile, DL.run_delay_quantiles_approx,
    B.run_departure_board, B.run_train_trace, B.run_live_board, B.run_board_accuracy,
    S.run_stop_order_check, S.run_station_headways, S.run_segment_run_times, S.run_dwell_times,
    S.run_distinct_trains_approx, S.run_station_hourly_load, D.run_od_matrix,
    D.run_hourly_departures, D.run_unmatched_runs, P.run_plan_revisions, PG.run_page_audit,
    PG.run_stop_ingest, T.run_bad_message_quarantine, T.run_decode_messages,
    PB.run_publish_audit, PB.run_publish_reconcile,
]
# Global rankings that run on one row per line or train number.
RANKED_AGGREGATES = [DL.run_line_delay_ranking, DL.run_worst_trains]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn", BATCH_JOBS, ids=lambda f: f.__name__)
def test_no_python_rows_and_no_single_partition(spark, fn):
    plan = _plan(fn(spark, tables_dir("sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "PythonUDF"):
        assert node not in plan, node
    assert "SinglePartition" not in plan


@pytest.mark.parametrize("fn", RANKED_AGGREGATES, ids=lambda f: f.__name__)
def test_global_rankings_follow_an_aggregate(spark, fn):
    plan = _plan(fn(spark, tables_dir("sf0.001")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    single = plan.index("SinglePartition") if "SinglePartition" in plan else -1
    if single >= 0:
        assert "Aggregate" in plan[single:]


def test_filters_and_pruning_reach_the_scan(spark):
    plan = _plan(P.run_plan_scan(spark, tables_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(run_ymd), EqualTo(run_ymd,20260210)]" in plan
    plan = _plan(DL.run_delay_analysis(spark, tables_dir("sf0.001")))
    assert "EqualTo(dptre_stn_nm,한빛)" in plan
    # the stop scan skips columns the endpoints do not need (stn_nm, stop_se_nm)
    assert "ReadSchema: struct<stop_rec_id:bigint,run_ymd:string,trn_no:string,stop_seq:int," \
           "mrnt_nm:string,trn_dptre_dt" in plan


def test_backfill_range_reaches_the_scan(spark):
    from pyspark.sql import functions as F
    d = tables_dir("sf0.001")
    in_range = F.col("run_ymd").between("20260205", "20260210")
    df = DL.delay_analysis(run_plans(spark, d).where(in_range), stop_records(spark, d).where(in_range))
    plan = _plan(df)
    assert plan.count("GreaterThanOrEqual(run_ymd,20260205)") >= 2


@pytest.mark.parametrize("fn", [PG.run_page_audit, PG.run_assemble_pages, PG.run_stop_ingest], ids=lambda f: f.__name__)
def test_page_bodies_are_parsed_before_the_shuffle(spark, fn):
    df = fn(spark, tables_dir("sf0.01"))
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    nodes = df._jdf.queryExecution().explainString(mode).split("\n\n")
    moved = [n for n in nodes if ") Exchange" in n]
    assert moved and not any("body#" in n for n in moved)


def test_board_moves_only_polled_stations(spark):
    plan = _plan(B.run_board_top_n(spark, tables_dir("sf0.001")))
    assert "LeftSemi" in plan[plan.index("REPARTITION_BY_COL"):]


def test_no_task_sorts_a_whole_date(spark):
    plan = _plan(P.run_plan_scan(spark, tables_dir("sf0.001")))
    assert "windowspecdefinition(_range#" in plan
    assert not re.search(r"windowspecdefinition\(run_ymd#\d+, src_seq", plan)


def test_live_board_reads_time_texts_before_plans_meet_polls(spark):
    plan = _plan(B.run_live_board(spark, tables_dir("sf0.001")))
    pairing = plan[:plan.index("SortAggregate")]
    assert "Join" in pairing and "RLIKE" not in pairing and "regexp" not in pairing


RUN_ENDPOINT_JOBS = [
    S.run_run_endpoints,
    DL.run_delay_analysis,
    lambda spark, d: DL.delay_analysis(*[t(spark, d).where("run_ymd <= '20260210'") for t in (run_plans, stop_records)]),
    DL.run_delay_recovery,
    T.run_topic_sink,
]


@pytest.mark.parametrize("fn", RUN_ENDPOINT_JOBS, ids=["run_endpoints", "analysis", "backfill", "recovery", "sink"])
def test_records_are_sorted_only_within_their_runs(spark, fn):
    plan = _plan(fn(spark, tables_dir("sf0.001")))
    to_runs = plan[:plan.rindex("FileScan parquet [stop_rec_id")]
    assert "Sort" not in to_runs[to_runs.rindex("Exchange"):]


def test_feed_readiness_groups_stops_only_within_their_runs(spark):
    plan = _plan(C.run_feed_readiness(spark, tables_dir("sf0.001")))
    assert "Aggregate" not in plan[plan.rindex("Exchange hashpartitioning(run_ymd"):]


def test_merging_an_increment_moves_records_once(spark):
    stops = stop_records(spark, tables_dir("sf0.001"))
    assert _plan(I.newest_records(stops)).count("Exchange") == 1
    twice = I.newest_records(stops.unionByName(stops))
    assert sorted(twice.collect()) == sorted(I.latest_landing(stops).collect())


@pytest.mark.parametrize("fn", RUN_ENDPOINT_JOBS[1:], ids=lambda f: f.__name__)
def test_only_records_of_planned_runs_are_sorted(spark, fn):
    plan = _plan(fn(spark, tables_dir("sf0.001")))
    sorted_from = plan[plan.rindex("Window ["):]
    assert re.search(r"ShuffledHashJoin .*LeftSemi, BuildRight", sorted_from)
