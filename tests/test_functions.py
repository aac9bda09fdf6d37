"""Boundary cases of the column functions, on small rows built here."""

import datetime as dt

import pytest

from railyard.functions.clock import clock_text, feed_time_state, feed_timestamp
from railyard.functions.delay import delay_code, delay_label, delay_minutes
from railyard.functions.trip import duration_text, trip_state

CLOCK_CASES = [
    ("2026-03-18 05:13:00.0", "05:13"),
    ("2026-03-18 05:13:59.999999", "05:13"),
    ("2026-03-18 05:13", "05:13"),
    ("2026-03-18T05:13:00", "05:13"),
    ("2026-3-8 5:07:00.0", "05:07"),
    ("2026-03-18 24:10:00.0", "24:10"),
    ("abcdefghijklmnopqrs", "lmnop"),
    ("20260318051300", "--:--"),
    ("2026-02-30 05:13:00.0", "05:13"),
    ("2026-02-03 5:7:60.0", "5:7:6"),
    ("2026-3-18 5:13:00.0\n", ":13:0"),
    (None, "--:--"),
    ("", "--:--"),
]


def test_clock_text(spark):
    df = spark.createDataFrame([(t,) for t, _ in CLOCK_CASES], "t string")
    got = [r[0] for r in df.select(clock_text("t", "--:--")).collect()]
    assert got == [e for _, e in CLOCK_CASES]


TS_CASES = [
    ("2026-03-18 05:13:00.0", dt.datetime(2026, 3, 18, 5, 13), "ok"),
    ("2026-3-8T5:07:09", dt.datetime(2026, 3, 8, 5, 7, 9), "ok"),
    ("2026-03-18 05:13:00.123456", dt.datetime(2026, 3, 18, 5, 13, 0, 123456), "ok"),
    ("20260318051300", dt.datetime(2026, 3, 18, 5, 13), "ok"),
    ("2026-02-30 05:13:00", None, "bad"),
    ("2026-03-18 24:10:00.0", None, "bad"),
    ("2026-03-18 05:13:60", None, "bad"),
    ("2026-03-18 05:13:00\n", None, "bad"),
    ("20260318051300\n", None, "bad"),
    ("미정", None, "bad"),
    ("", None, "missing"),
    (None, None, "missing"),
]


def test_feed_timestamp(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in TS_CASES], "t string")
    got = df.select(feed_timestamp("t"), feed_time_state("t")).collect()
    assert [tuple(r) for r in got] == [(ts, st) for _, ts, st in TS_CASES]


DELAY_CASES = [
    ("10:00", "09:58", -2, "정시(-2분)", "on_time"),
    ("10:00", "10:00", 0, "정시(0분)", "on_time"),
    ("10:00", "10:01", 1, "소폭지연(+1분)", "minor"),
    ("10:00", "10:05", 5, "소폭지연(+5분)", "minor"),
    ("10:00", "10:06", 6, "지연(+6분)", "delayed"),
    ("10:00", "10:30", 30, "지연(+30분)", "delayed"),
    ("10:00", "10:31", 31, "대폭지연 (+31분)", "major"),
    ("23:55", "00:05", 10, "지연(+10분)", "delayed"),
    ("00:02", "23:59", -3, "정시(-3분)", "on_time"),
    ("12:00", "00:00", -720, "정시(-720분)", "on_time"),
    ("12:01", "00:00", 719, "대폭지연 (+719분)", "major"),
    ("00:00", "12:10", 730, "대폭지연 (+730분)", "major"),
    ("00:00", "12:11", -709, "정시(-709분)", "on_time"),
    ("23:55", "24:10", 15, "지연(+15분)", "delayed"),
    ("--:--", "10:00", None, "확인불가", "unknown"),
    ("10:00", "lmnop", None, "확인불가", "unknown"),
    ("10:00", "", None, "확인불가", "unknown"),
    (None, "10:00", None, "확인불가", "unknown"),
]


def test_delay_minutes_and_bands(spark):
    df = spark.createDataFrame([c[:2] for c in DELAY_CASES], "p string, a string")
    d = delay_minutes("p", "a")
    got = df.select(d, delay_label(d), delay_code(d)).collect()
    assert [tuple(r) for r in got] == [c[2:] for c in DELAY_CASES]


STATUS_CASES = [
    ("12:00:00", "14:30", "17:00", 0, "출발 2시간 30분전 (대기중)"),
    ("12:00:00", "13:00", "15:00", 0, "출발 1시간전 (대기중)"),
    ("12:00:30", "12:16", "15:00", 0, "출발 15분전 (대기중)"),
    ("12:00:00", "12:15", "15:00", 0, "곧 출발 (15분 후)- 탑승 중"),
    ("12:00:30", "12:02", "15:00", 0, "곧 출발 (1분 후)- 탑승 중"),
    ("12:00:00", "12:01", "15:00", 0, "곧 출발 (탑승 마감)"),
    ("12:00:00", "12:00", "14:00", 0, "운행 중 (0%진행 , 약 2시간 후 도착예정)"),
    ("12:00:00", "11:59", "12:07", 12, "운행 중 (12%진행 , 약 7분 후 도착예정)"),
    ("12:00:00", "11:37", "12:17", 57, "운행 중 (57%진행 , 약 17분 후 도착예정)"),
    ("12:00:00", "10:00", "12:00", 100, "도착 완료 (0분 전)"),
    ("12:00:00", "08:00", "10:00", 100, "도착 완료 (120분 전)"),
    ("12:00:00", "11:00", "11:00", 0, "도착 완료 (60분 전)"),
    ("23:45:00", "23:30", "01:30", 12, "운행 중 (12%진행 , 약 1시간 45분 후 도착예정)"),
    ("00:30:00", "23:30", "01:30", 0, "출발 23시간전 (대기중)"),
    ("12:00:00", "--:--", "15:00", 0, "시각 정보 없음"),
    ("12:00:00", "23:00", "24:10", 0, "시각 정보 없음"),
]


def test_trip_status(spark):
    rows = [(dt.datetime.combine(dt.date(2026, 2, 10), dt.time.fromisoformat(n)), d, a)
            for n, d, a, _, _ in STATUS_CASES]
    df = spark.createDataFrame(rows, "now timestamp_ntz, d string, a string")
    st = trip_state("now", "d", "a")
    got = df.select(st["progress_pct"], st["status"]).collect()
    assert [tuple(r) for r in got] == [c[3:] for c in STATUS_CASES]


@pytest.mark.parametrize("m,text", [(45, "45분"), (60, "1시간"), (120, "2시간"),
                                    (150, "2시간 30분"), (0, "0분"), (None, None)])
def test_duration_text(spark, m, text):
    df = spark.createDataFrame([(m,)], "m int")
    assert df.select(duration_text("m")).first()[0] == text


def test_with_trip_state_matches_single_expression(spark):
    from railyard.functions.trip import with_trip_state
    rows = [(dt.datetime.combine(dt.date(2026, 2, 10), dt.time.fromisoformat(n)), d, a)
            for n, d, a, _, _ in STATUS_CASES]
    df = spark.createDataFrame(rows, "now timestamp_ntz, d string, a string")
    got = with_trip_state(df, "now", "d", "a").select("progress_pct", "status").collect()
    assert [tuple(r) for r in got] == [c[3:] for c in STATUS_CASES]


def test_wall_time_text_ignores_session_zone(spark):
    """A wall time inside a DST gap of the session zone keeps its text."""
    from railyard.functions.clock import hm_of
    from railyard.functions.records import iso_text_col, ymd
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(dt.datetime(2026, 3, 8, 2, 30, 5, 120),
                                     "2026-03-08 02:30:00.0")], "ts timestamp_ntz, t string")
        r = df.select(hm_of("ts"), ymd("ts"), iso_text_col("ts"), clock_text("t", "--:--")).first()
        assert tuple(r) == ("02:30", "20260308", "2026-03-08T02:30:05.000120", "02:30")
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
