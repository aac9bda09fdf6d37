import json

import pytest
from pyspark.sql import functions as F

from railyard.plans import publishing as P
from railyard.plans.delay import run_delay_analysis
from railyard.session import work_dir
from railyard.sources.tables import publish_ledger, run_plans, stop_records
from tests.conftest import tables_dir
from tests.duckdb_check import compare

CASES = [
    (P.run_unpublished_dates, P.UNPUBLISHED_DATES_SQL),
    (P.run_ledger_update, P.LEDGER_UPDATE_SQL),
    (P.run_publish_audit, P.PUBLISH_AUDIT_SQL),
    (P.run_publish_reconcile, P.PUBLISH_RECONCILE_SQL),
    (P.run_schedule_publish, P.SCHEDULE_PUBLISH_SQL),
    (P.run_delay_backfill, P.DELAY_BACKFILL_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_sql(spark, duck_for, scale, fn, sql):
    compare(fn(spark, tables_dir(scale)), duck_for(scale), sql)


def test_schedule_publish_twice_adds_nothing(spark):
    d = tables_dir("odd")
    root = work_dir(spark, "test-schedule")
    plans, ledger = run_plans(spark, d), publish_ledger(spark, d)
    first = P.run_schedule_publish_job(spark, plans, ledger, f"{root}/topic", f"{root}/ledger")
    n1 = sum(r.row_count for r in first.collect())
    assert n1 == P.schedule_publish(plans, ledger).count() > 0
    second = P.run_schedule_publish_job(spark, plans, ledger, f"{root}/topic", f"{root}/ledger")
    assert second.count() == 0
    msgs = spark.read.text(f"{root}/topic").collect()
    assert len(msgs) == n1
    assert set(json.loads(msgs[0].value)) == set(P.SCHEDULE_MESSAGE_FIELDS)
    led = P.read_ledger(spark, f"{root}/ledger")
    assert led.count() == first.count()


def test_crash_before_the_ledger_leaves_each_message_once(spark, monkeypatch):
    d = tables_dir("odd")
    root = work_dir(spark, "test-outbox")
    plans, ledger = run_plans(spark, d), publish_ledger(spark, d)

    def stop(*_):
        raise RuntimeError("stopped")
    with monkeypatch.context() as patch:
        patch.setattr(P, "append_ledger", stop)
        with pytest.raises(RuntimeError):
            P.run_schedule_publish_job(spark, plans, ledger, f"{root}/topic", f"{root}/ledger")
    for _ in range(2):
        P.run_schedule_publish_job(spark, plans, ledger, f"{root}/topic", f"{root}/ledger")
    want = P.schedule_publish(plans, ledger)
    got = spark.read.text(f"{root}/topic")
    assert got.count() == want.count()
    rows = [json.loads(r.value) for r in got.where("run_ymd = '20260210'").collect()]
    inputs = want.where("run_ymd = '20260210'").orderBy("src_seq").collect()
    assert [r["trn_no"] for r in rows] == [r.trn_no for r in inputs]


def test_backfill_in_pieces_any_order_equals_one_run(spark):
    d = tables_dir("odd")
    plans, stops = run_plans(spark, d), stop_records(spark, d)
    lo, hi = P.date_span(plans)
    dates = sorted(r.run_ymd for r in plans.select("run_ymd").distinct().collect())
    mid = dates[len(dates) // 2]
    root = work_dir(spark, "test-backfill")
    table, ledger = f"{root}/t", f"{root}/l"
    # second half, whole span, first half, second half again
    for a, b in [(mid, hi), (lo, hi), (lo, mid), (mid, hi)]:
        P.run_delay_backfill_job(spark, plans, stops, table, ledger, a, b)
    got = P.read_delay_table(spark, table)
    want = run_delay_analysis(spark, d)
    assert got.count() == want.count()
    assert got.select("run_ymd", "trn_no").distinct().count() == got.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    led = P.read_ledger(spark, ledger)
    assert led.where(F.col("row_count") <= 0).count() == 0


def test_backfill_drops_dates_without_rows_and_keeps_other_stations(spark):
    d = tables_dir("odd")
    plans, stops = run_plans(spark, d), stop_records(spark, d)
    lo, hi = P.date_span(plans)
    root = work_dir(spark, "test-backfill-stations")
    table, ledger = f"{root}/t", f"{root}/l"
    other = plans.where(F.col("dptre_stn_nm") != P.DEFAULT_ORIGIN).groupBy("dptre_stn_nm").count().orderBy(F.desc("count")).first()[0]
    P.run_delay_backfill_job(spark, plans, stops, table, ledger, lo, hi)
    first = P.read_delay_table(spark, table).count()
    P.run_delay_backfill_job(spark, plans, stops, table, ledger, lo, hi, origin=other)
    both = P.read_delay_table(spark, table).count()
    assert both >= first > 0
    gone = P.read_delay_table(spark, table).first().run_ymd
    left = stops.where(F.col("run_ymd") != gone)
    for station in (P.DEFAULT_ORIGIN, other):
        empty = P.run_delay_backfill_job(spark, plans, left, table, ledger, lo, hi, origin=station)
        assert gone in [r.run_ymd for r in empty.collect()]
    assert P.read_delay_table(spark, table).where(F.col("run_ymd") == gone).count() == 0
