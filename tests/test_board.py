import pytest

from railyard.plans import board as B
from tests.conftest import tables_dir
from tests.duckdb_check import compare

CASES = [
    (B.run_board_accuracy, B.BOARD_ACCURACY_SQL),
    (B.run_plan_at_instants, B.PLAN_AT_INSTANTS_SQL),
    (B.run_departure_window, B.DEPARTURE_WINDOW_SQL),
    (B.run_not_yet_arrived, B.NOT_YET_ARRIVED_SQL),
    (B.run_board_top_n, B.BOARD_TOP_N_SQL),
    (B.run_tracked_train, B.TRACKED_TRAIN_SQL),
    (B.run_departure_board, B.DEPARTURE_BOARD_SQL),
    (B.run_train_trace, B.TRAIN_TRACE_SQL),
    (B.run_live_board, B.LIVE_BOARD_SQL),
    (B.run_service_dates, B.SERVICE_DATES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_sql(spark, duck_for, scale, fn, sql):
    compare(fn(spark, tables_dir(scale)), duck_for(scale), sql)


def test_board_top_n_against_brute_force_on_made_up_rows(spark):
    """Made-up timetable rows and polls; the board must equal a direct scan."""
    import datetime as dt
    import random

    from railyard.functions.clock import clock_text
    from railyard.operators.board import board_top_n

    rng = random.Random(11)
    stations = ["가", "나"]
    rows = []
    for seq in range(1, 601):
        day = rng.choice(["20260210", "20260211"])
        kind = rng.random()
        if kind < 0.05:
            dep = None
        elif kind < 0.1:
            dep = "free text, unreadable"
        elif kind < 0.15:
            dep = f"2026-02-10 {rng.randint(0, 23)}:{rng.randint(0, 59)}:00"
        else:
            dep = f"2026-02-10 {rng.randint(0, 23):02d}:{rng.randint(0, 59):02d}:00.0"
        rows.append((seq, day, f"{seq % 40:07d}", rng.choice(stations), dep))
    plans = spark.createDataFrame(
        rows, "src_seq bigint, run_ymd string, trn_no string, dptre_stn_nm string, "
              "trn_plan_dptre_dt string")
    polls = []
    for i in range(1, 121):
        base = dt.datetime(2026, 2, 10) + dt.timedelta(days=rng.randint(0, 1))
        minute = rng.choice([rng.randint(0, 1439), rng.randint(0, 20), rng.randint(1420, 1439)])
        polls.append((i, rng.choice(stations), base + dt.timedelta(minutes=minute, seconds=rng.randint(0, 59))))
    instants = spark.createDataFrame(polls, "instant_id bigint, station_nm string, as_of timestamp_ntz")

    deps = {r[0]: r[1] for r in plans.select("src_seq", clock_text("trn_plan_dptre_dt", "99:99")).collect()}
    expected = set()
    for iid, st, as_of in polls:
        cutoff = (as_of - dt.timedelta(minutes=15)).strftime("%H:%M")
        day = as_of.strftime("%Y%m%d")
        kept = sorted(r[0] for r in rows if r[1] == day and r[3] == st and deps[r[0]] >= cutoff)
        expected |= {(iid, pos + 1, seq) for pos, seq in enumerate(kept[:5])}
    got = {(r.instant_id, r.board_pos, r.src_seq)
           for r in board_top_n(plans, instants, 5).select("instant_id", "board_pos", "src_seq").collect()}
    assert got == expected


def test_tracked_train_against_brute_force_on_made_up_rows(spark):
    """Made-up rows: the first row in feed order whose arrival text is not yet past."""
    import datetime as dt
    import random

    from railyard.functions.clock import clock_text
    from railyard.operators.board import tracked_train

    rng = random.Random(5)
    rows = []
    for seq in range(1, 401):
        arr = None if rng.random() < 0.1 else \
            f"2026-02-10 {rng.randint(0, 23):02d}:{rng.randint(0, 59):02d}:00.0"
        rows.append((seq, rng.choice(["20260210", "20260211"]), f"{seq:07d}",
                     rng.choice(["가", "나"]), arr))
    plans = spark.createDataFrame(
        rows, "src_seq bigint, run_ymd string, trn_no string, dptre_stn_nm string, "
              "trn_plan_arvl_dt string")
    polls = [(i, rng.choice(["가", "나"]),
              dt.datetime(2026, 2, 10 + rng.randint(0, 1), rng.randint(0, 23), rng.randint(0, 59)))
             for i in range(1, 101)]
    instants = spark.createDataFrame(polls, "instant_id bigint, station_nm string, as_of timestamp_ntz")
    arrs = {r[0]: r[1] for r in plans.select("src_seq", clock_text("trn_plan_arvl_dt", "00:00")).collect()}
    expected = set()
    for iid, st, as_of in polls:
        hm, day = as_of.strftime("%H:%M"), as_of.strftime("%Y%m%d")
        kept = [r[0] for r in rows if r[1] == day and r[3] == st and arrs[r[0]] >= hm]
        if kept:
            expected.add((iid, min(kept)))
    got = {(r.instant_id, r.src_seq) for r in tracked_train(plans, instants).collect()}
    assert got == expected
