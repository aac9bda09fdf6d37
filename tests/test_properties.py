"""Properties: partitioning does not change results; clock texts and delays by example."""

from pyspark.sql import functions as F

from railyard.functions.clock import clock_text
from railyard.plans.delay import delay_analysis
from railyard.sources.tables import run_plans, stop_records
from tests.conftest import tables_dir


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_delay_analysis_ignores_partitioning(spark):
    d = tables_dir("odd")
    plans, stops = run_plans(spark, d), stop_records(spark, d)
    base = _rows(delay_analysis(plans, stops))
    shuffled = delay_analysis(plans.repartition(7, F.rand(3)), stops.repartition(5, F.rand(4)))
    assert _rows(shuffled) == base
    assert all(-720 <= r[10] <= 730 for r in base if r[10] is not None)


def test_clock_text_cases(spark):
    cases = {"2026-02-03 05:07:00.0": "05:07", "2026-02-03 05:07:00.123456": "05:07", "2026-02-03T23:59:00.0": "23:59",
             "2026-02-03 05:07:00": "05:07", "2026-2-3 5:07:00.0": "05:07", "20260203050700": "--:--", "": "--:--",
             None: "--:--", "2026-02-03 25:61:00.0": "25:61"}
    df = spark.createDataFrame([(t,) for t in cases], "t string")
    assert {r[0]: r[1] for r in df.select("t", clock_text("t", "--:--")).collect()} == cases


def test_delay_minutes_cases(spark):
    from railyard.functions.delay import delay_minutes
    cases = {("10:00", "10:07"): 7, ("10:07", "10:00"): -7, ("23:55", "00:10"): 15, ("00:10", "23:55"): -15,
             ("00:00", "12:10"): 730, ("00:00", "12:11"): -709, ("12:00", "00:00"): -720, ("12:01", "00:00"): 719,
             ("10:00", "--:--"): None, (None, "10:00"): None, ("10:00", None): None, ("1000", "10:05"): None}
    df = spark.createDataFrame(list(cases), "p string, a string")
    assert {(r[0], r[1]): r[2] for r in df.select("p", "a", delay_minutes("p", "a")).collect()} == cases


def test_progress_stays_within_bounds(spark):
    from railyard.plans.dashboard import run_trip_status
    rows = run_trip_status(spark, tables_dir("sf0.01"), now="2026-02-10 23:45:00")
    bad = rows.where((F.col("progress_pct") < 0) | (F.col("progress_pct") > 100)).count()
    assert bad == 0 and rows.where(F.col("status_code") == "running").count() > 0


def test_command_line_writes_a_job_result(spark):
    import tempfile

    from railyard.__main__ import main
    from railyard.plans.dashboard import run_runs_per_day
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/runs_per_day"
    assert main(["runs_per_day", "--tables", tables_dir("sf0.01"), "--out", out]) == 0
    written = spark.read.parquet(out)
    assert sorted(map(tuple, written.collect())) == \
        sorted(map(tuple, run_runs_per_day(spark, tables_dir("sf0.01")).collect()))
