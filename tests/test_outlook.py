import datetime as dt
import statistics

import pytest

from railyard.plans import completeness, daily, outlook
from railyard.plans.delay import run_delay_analysis
from railyard.sources.tables import publish_ledger, run_plans, stop_records
from tests.conftest import tables_dir
from tests.duckdb_check import compare

CASES = [
    (completeness.run_feed_readiness, completeness.FEED_READINESS_SQL),
    (completeness.run_refetch_list, completeness.REFETCH_LIST_SQL),
    (outlook.run_timetable_changes, outlook.TIMETABLE_CHANGES_SQL),
    (daily.run_daily_publish, daily.DAILY_PUBLISH_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_sql(spark, duck_for, scale, fn, sql):
    compare(fn(spark, tables_dir(scale)), duck_for(scale), sql)


def test_forecast_is_about_as_good_as_the_median_and_ignores_later_stops(spark):
    folder, first = tables_dir("sf0.01"), "20260224"
    forecast = {(r.run_ymd, r.trn_no): r for r in outlook.run_delay_forecast(spark, folder, first).collect()}
    known = run_delay_analysis(spark, folder).where("arr_delay IS NOT NULL").collect()
    median = statistics.median(r.arr_delay for r in known if r.run_ymd < first)
    later = [r for r in known if r.run_ymd >= first]
    error = sum(abs(forecast[r.run_ymd, r.trn_no].exp_delay - r.arr_delay) for r in later) / len(later)
    assert error <= sum(abs(median - r.arr_delay) for r in later) / len(later) + 0.5
    assert all(r.exp_delay is not None and len(r.exp_arr) == 5 for r in forecast.values())
    earlier = stop_records(spark, folder).where(f"run_ymd < '{first}'")
    again = outlook.delay_forecast(run_plans(spark, folder), earlier, first)
    assert {(r.run_ymd, r.trn_no): r for r in again.collect()} == forecast


def test_stop_landed_again_does_not_delay_a_run(spark):
    rows = [("20260202", "1", 1, dt.datetime(2026, 2, 3, 4)), ("20260202", "1", 2, dt.datetime(2026, 2, 3, 5, 0, 1)),
            ("20260202", "1", 2, dt.datetime(2026, 2, 9, 5)), ("20260203", "1", 1, dt.datetime(2026, 2, 6))]
    stops = spark.createDataFrame(rows, "run_ymd string, trn_no string, stop_seq int, fetched_at timestamp_ntz")
    got = {r.hour: (r.runs, r.complete, r.worst_share) for r in completeness.feed_readiness(stops).collect()}
    assert got == {h: (2, int(h > 5), 0.0) for h in range(24)}


def test_second_publishing_run_finds_nothing_new(spark, tmp_path):
    folder = tables_dir("sf0.01")
    tables = run_plans(spark, folder), stop_records(spark, folder), publish_ledger(spark, folder).limit(0)

    def publish():
        return daily.run_daily_publish_job(spark, *tables, "20260203", "20260204", str(tmp_path)).collect()
    first, again = publish(), publish()
    assert {r.outcome for r in first} == {"published"} and {r.outcome for r in again} == {"already_published"}
    for job, topic in (("schedule", "train-schedule"), ("delay", "train-delay")):
        assert spark.read.text(f"{tmp_path}/{topic}").count() == sum(r.messages for r in first if r.job == job)
