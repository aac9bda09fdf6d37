import pytest

from railyard.operators import stops as S
from tests.conftest import tables_dir
from tests.duckdb_check import compare

CASES = [
    (S.run_stop_scan, S.STOP_SCAN_SQL),
    (S.run_run_endpoints, S.RUN_ENDPOINTS_SQL),
    (S.run_first_stops, S.FIRST_STOPS_SQL),
    (S.run_stop_order_check, S.STOP_ORDER_CHECK_SQL),
    (S.run_late_stop_report, S.LATE_STOP_REPORT_SQL),
    (S.run_station_hourly_load, S.STATION_HOURLY_LOAD_SQL),
    (S.run_dwell_times, S.DWELL_TIMES_SQL),
    (S.run_segment_run_times, S.SEGMENT_RUN_TIMES_SQL),
    (S.run_station_headways, S.STATION_HEADWAYS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_sql(spark, duck_for, scale, fn, sql):
    compare(fn(spark, tables_dir(scale)), duck_for(scale), sql)


@pytest.mark.parametrize("scale", ["sf0.01", "odd", "sf0.1"])
def test_distinct_runs_estimate_is_close(spark, duck_for, scale):
    got = {r.stn_nm: r.runs_est for r in S.run_distinct_trains_approx(spark, tables_dir(scale)).collect()}
    exact = dict(duck_for(scale).sql(
        "SELECT stn_nm, count(DISTINCT (run_ymd, trn_no)) FROM stop_records "
        "WHERE stn_nm IS NOT NULL GROUP BY stn_nm").fetchall())
    assert set(got) == set(exact)
    for name, n in exact.items():
        if n < 100:
            assert got[name] == n, (name, got[name], n)
        else:
            assert abs(got[name] - n) <= 0.05 * n, (name, got[name], n)
