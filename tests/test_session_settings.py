"""Results do not depend on the session's ANSI mode, time zone or timestamp inference."""

import pytest

from railyard.plans import board as B
from railyard.plans import dashboard as D
from railyard.plans import delay as DL
from railyard.plans import increments as N
from railyard.sources import pages as PG
from railyard.sources import topics as T
from tests.conftest import tables_dir
from tests.duckdb_check import compare

CASES = [
    (D.run_countdowns, D.COUNTDOWNS_SQL),
    (D.run_trip_status, D.TRIP_STATUS_SQL),
    (PG.run_page_audit, PG.PAGE_AUDIT_SQL),
    (PG.run_assemble_pages, PG.ASSEMBLE_PAGES_SQL),
    (PG.run_stop_ingest, PG.STOP_INGEST_SQL),
    (N.run_stop_feed_increment, N.STOP_FEED_INCREMENT_SQL),
    (T.run_stamp_ingest_time, T.STAMP_INGEST_TIME_SQL),
    (DL.run_delay_analysis, DL.DELAY_ANALYSIS_SQL),
    (B.run_departure_board, B.DEPARTURE_BOARD_SQL),
    (B.run_train_trace, B.TRAIN_TRACE_SQL),
]


@pytest.fixture
def other_settings(spark):
    keys = {"spark.sql.ansi.enabled": "false", "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.parquet.inferTimestampNTZ.enabled": "false"}
    old = {k: spark.conf.get(k) for k in keys}
    for k, v in keys.items():
        spark.conf.set(k, v)
    yield spark
    for k, v in old.items():
        spark.conf.set(k, v)


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_same_results_without_ansi_in_another_zone(other_settings, duck_for, fn, sql):
    compare(fn(other_settings, tables_dir("sf0.01")), duck_for("sf0.01"), sql)
