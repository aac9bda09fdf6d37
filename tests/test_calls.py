import pytest

from railyard.plans import calls
from tests.conftest import tables_dir
from tests.duckdb_check import compare


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_calling_points_match_sql(spark, duck_for, scale):
    assert compare(calls.run_calling_points(spark, tables_dir(scale)), duck_for(scale), calls.CALLING_POINTS_SQL) > 0


def test_made_up_history(spark):
    def stop(name, arrived, kind=None):
        return name, kind, arrived and f"2026-01-0{arrived}:00.0", None
    # Three made-up days: B is called at twice on one of them, C only once in three, D is passed.
    days = [[stop("A", "1 23:50"), stop("B ", "2 00:10"), stop("B", "2 00:40"), stop("D", "2 00:20", "통과")],
            [stop("A", "1 23:50"), stop("B", "2 00:14"), stop("C", "2 00:30")], [stop("A", None), stop(None, "2 00:00")], [], None]
    archive = spark.createDataFrame(
        [(k, f"2026010{k}", "7", "2026-01-01 23:50:00.0", d) for k, d in enumerate(days)],
        "run_id long, run_ymd string, trn_no string, trn_plan_dptre_dt string, "
        "stops array<struct<stn_nm: string, stop_se_nm: string, trn_arvl_dt: string, trn_dptre_dt: string>>")
    got = {r.stn_nm: r.usual / 60e6 for r in calls.usual_calls(archive).collect()}
    assert got == {"A": 0, "B": 22}
