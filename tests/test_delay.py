import math

import pytest

from railyard.plans import delay as D
from tests.conftest import tables_dir
from tests.duckdb_check import compare

CASES = [
    (D.run_arrival_band_mix, D.ARRIVAL_BAND_MIX_SQL),
    (D.run_delay_analysis, D.DELAY_ANALYSIS_SQL),
    (D.run_on_time_rate, D.ON_TIME_RATE_SQL),
    (D.run_line_delay_trend, D.LINE_DELAY_TREND_SQL),
    (D.run_delay_recovery, D.DELAY_RECOVERY_SQL),
    (D.run_worst_trains, D.WORST_TRAINS_SQL),
    (D.run_delayed_runs, D.DELAYED_RUNS_SQL),
    (D.run_line_delay_ranking, D.LINE_DELAY_RANKING_SQL),
    (D.run_station_delay_profile, D.STATION_DELAY_PROFILE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_sql(spark, duck_for, scale, fn, sql):
    compare(fn(spark, tables_dir(scale)), duck_for(scale), sql)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quantiles_within_rank_error(spark, duck_for, scale):
    got = {r.mrnt_nm: r for r in D.run_delay_quantiles_approx(spark, tables_dir(scale)).collect()}
    con = duck_for(scale)
    rows = con.sql(f"WITH {D.DELAY_ROWS_CTE} SELECT mrnt_nm, list(arr_delay ORDER BY arr_delay) "
                   "FROM delays WHERE arr_delay IS NOT NULL GROUP BY mrnt_nm").fetchall()
    assert set(got) == {r[0] for r in rows}
    for line, values in rows:
        n = len(values)
        assert got[line].n == n
        for q, v in ((0.5, got[line].p50), (0.9, got[line].p90), (0.99, got[line].p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (line, q, v)
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9, (line, q, v)
