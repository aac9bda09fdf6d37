import pytest

from railyard.operators import plans as P
from tests.conftest import tables_dir
from tests.duckdb_check import compare

CASES = [
    (P.run_latest_plan, P.LATEST_PLAN_SQL),
    (P.run_origin_filter, P.ORIGIN_FILTER_SQL),
    (P.run_clock_times, P.CLOCK_TIMES_SQL),
    (P.run_plan_revisions, P.PLAN_REVISIONS_SQL),
    (P.run_duplicate_plans, P.DUPLICATE_PLANS_SQL),
    (P.run_overnight_runs, P.OVERNIGHT_RUNS_SQL),
    (P.run_conform_rows, P.CONFORM_ROWS_SQL),
    (P.run_tag_records, P.TAG_RECORDS_SQL),
    (P.run_fill_defaults, P.FILL_DEFAULTS_SQL),
    (P.run_plan_scan, P.PLAN_SCAN_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_sql(spark, duck_for, scale, fn, sql):
    compare(fn(spark, tables_dir(scale)), duck_for(scale), sql)
