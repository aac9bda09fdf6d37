"""Timestamp mode: full planned instants instead of clock texts (made-up rows)."""

import datetime as dt
import random

from pyspark.sql import functions as F

from railyard.functions.clock import feed_timestamp
from railyard.operators.board import board_top_n, tracked_train
from railyard.plans.board import departure_board
from railyard.plans.delay import delay_analysis

PLAN_SCHEMA = ("src_seq bigint, run_ymd string, trn_no string, dptre_stn_cd string, "
               "dptre_stn_nm string, arvl_stn_cd string, arvl_stn_nm string, "
               "trn_plan_dptre_dt string, trn_plan_arvl_dt string")


def _made_up_plans(rng, count=500):
    rows = []
    for seq in range(1, count + 1):
        day = dt.date(2026, 2, 9) + dt.timedelta(days=rng.randint(0, 2))
        dep = dt.datetime.combine(day, dt.time()) + dt.timedelta(minutes=rng.randint(0, 1439 + 120))
        arr = dep + dt.timedelta(minutes=rng.randint(0, 300))
        fmt = "%Y-%m-%d %H:%M:%S.0"
        dep_text = None if rng.random() < 0.05 else dep.strftime(fmt)
        rows.append((seq, day.strftime("%Y%m%d"), f"{seq % 50:07d}", "0001", rng.choice(["가", "나"]),
                     "0002", "다", dep_text, arr.strftime(fmt)))
    return rows


def test_board_by_instant_against_brute_force(spark):
    rng = random.Random(3)
    rows = _made_up_plans(rng)
    plans = spark.createDataFrame(rows, PLAN_SCHEMA)
    polls = [(i, rng.choice(["가", "나"]),
              dt.datetime(2026, 2, 10) + dt.timedelta(minutes=rng.randint(-30, 1470), seconds=rng.randint(0, 59)))
             for i in range(1, 121)]
    instants = spark.createDataFrame(polls, "instant_id bigint, station_nm string, as_of timestamp_ntz")
    dep = {r[0]: r[1] for r in plans.select("src_seq", feed_timestamp("trn_plan_dptre_dt")).collect()}
    expected = set()
    for iid, st, as_of in polls:
        days = {as_of.strftime("%Y%m%d"), (as_of - dt.timedelta(days=1)).strftime("%Y%m%d")}
        cut = as_of - dt.timedelta(minutes=15)
        kept = sorted((dep[r[0]], r[0]) for r in rows
                      if r[1] in days and r[4] == st and dep[r[0]] is not None and dep[r[0]] >= cut)
        expected |= {(iid, pos + 1, seq) for pos, (_, seq) in enumerate(kept[:5])}
    got = {(r.instant_id, r.board_pos, r.src_seq) for r in
           board_top_n(plans, instants, 5, time_mode="timestamp")
           .select("instant_id", "board_pos", "src_seq").collect()}
    assert got == expected


def test_tracked_by_instant_against_brute_force(spark):
    rng = random.Random(4)
    rows = _made_up_plans(rng)
    plans = spark.createDataFrame(rows, PLAN_SCHEMA)
    polls = [(i, rng.choice(["가", "나"]),
              dt.datetime(2026, 2, 10) + dt.timedelta(minutes=rng.randint(0, 1439)))
             for i in range(1, 101)]
    instants = spark.createDataFrame(polls, "instant_id bigint, station_nm string, as_of timestamp_ntz")
    arr = {r[0]: r[1] for r in plans.select("src_seq", feed_timestamp("trn_plan_arvl_dt")).collect()}
    expected = set()
    for iid, st, as_of in polls:
        days = {as_of.strftime("%Y%m%d"), (as_of - dt.timedelta(days=1)).strftime("%Y%m%d")}
        kept = [r[0] for r in rows if r[1] in days and r[4] == st and arr[r[0]] >= as_of]
        if kept:
            expected.add((iid, min(kept)))
    got = {(r.instant_id, r.src_seq) for r in tracked_train(plans, instants, "timestamp").collect()}
    assert got == expected


def test_midnight_cases(spark):
    plans = spark.createDataFrame([
        (1, "20260209", "0000001", "0001", "가", "0002", "다",
         "2026-02-09 23:30:00.0", "2026-02-10 01:30:00.0"),
        (2, "20260210", "0000002", "0001", "가", "0002", "다",
         "2026-02-10 08:00:00.0", "2026-02-10 10:00:00.0"),
    ], PLAN_SCHEMA)
    instants = spark.createDataFrame([(1, "가", dt.datetime(2026, 2, 10, 0, 30))],
                                     "instant_id bigint, station_nm string, as_of timestamp_ntz")
    board = {r.src_seq: r.status for r in
             departure_board(plans, instants, lookback_min=90, time_mode="timestamp").collect()}
    # the run that left before midnight is under way, not leaving in 23 hours
    assert board[1] == "운행 중 (50%진행 , 약 1시간 후 도착예정)"
    assert board[2].startswith("출발 7시간 30분전")
    stops = spark.createDataFrame([
        (1, "20260209", "0000001", 1, "선", "가", "출발", "2026-02-10 00:10:00.0", None,
         dt.datetime(2026, 2, 11)),
        (2, "20260209", "0000001", 2, "선", "다", "도착", None, "2026-02-10 14:30:00.0",
         dt.datetime(2026, 2, 11)),
    ], "stop_rec_id bigint, run_ymd string, trn_no string, stop_seq int, mrnt_nm string, "
       "stn_nm string, stop_se_nm string, trn_dptre_dt string, trn_arvl_dt string, "
       "fetched_at timestamp_ntz")
    row = delay_analysis(plans, stops, "가", time_mode="timestamp").first()
    assert (row.dep_delay, row.arr_delay) == (40, 780)
    clock = delay_analysis(plans, stops, "가").first()
    assert (clock.dep_delay, clock.arr_delay) == (40, -660)
