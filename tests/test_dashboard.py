import pytest

from railyard.plans import dashboard as D
from tests.conftest import tables_dir
from tests.duckdb_check import compare

CASES = [
    (D.run_run_coverage, D.RUN_COVERAGE_SQL),
    (D.run_runs_per_day, D.RUNS_PER_DAY_SQL),
    (D.run_destination_share, D.DESTINATION_SHARE_SQL),
    (D.run_hourly_departures, D.HOURLY_DEPARTURES_SQL),
    (D.run_od_matrix, D.OD_MATRIX_SQL),
    (D.run_unmatched_runs, D.UNMATCHED_RUNS_SQL),
    (D.run_plan_actual_join, D.PLAN_ACTUAL_JOIN_SQL),
    (D.run_previous_day_stops, D.PREVIOUS_DAY_STOPS_SQL),
    (D.run_anchor_trips, D.ANCHOR_TRIPS_SQL),
    (D.run_countdowns, D.COUNTDOWNS_SQL),
    (D.run_trip_progress, D.TRIP_PROGRESS_SQL),
    (D.run_duration_text, D.DURATION_TEXT_SQL),
    (D.run_trip_status, D.TRIP_STATUS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_sql(spark, duck_for, scale, fn, sql):
    compare(fn(spark, tables_dir(scale)), duck_for(scale), sql)


def test_trip_status_reaches_every_state(spark):
    got = {r.status_code for r in D.run_trip_status(spark, tables_dir("sf0.01")).collect()}
    assert {"waiting", "running", "arrived", "unknown", "boarding"} <= got
