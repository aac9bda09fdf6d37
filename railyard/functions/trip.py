"""Trip anchoring, countdowns, progress and board status at an instant.

A planned run's clock texts are placed on the date of the instant ``now``
(not on the service date): the departure at ``now``'s date, and the arrival
too, moved one day on only when it is strictly earlier than the departure.
From those anchors come the signed minutes to departure and arrival, the
elapsed share of the trip and one of six board states with its exact text.

``now`` is a column, so one expression serves a single report instant
(``F.lit``) and a table of board polls alike.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from railyard.functions.clock import clock_minute, sql_clock_minute

# Board status texts, in the order the states are tested.
STATUS_UNKNOWN_TEXT = "시각 정보 없음"
STATUS_WAITING_FMT = "출발 %s전 (대기중)"
STATUS_CLOSING_TEXT = "곧 출발 (탑승 마감)"
STATUS_BOARDING_FMT = "곧 출발 (%d분 후)- 탑승 중"
STATUS_RUNNING_FMT = "운행 중 (%d%%진행 , 약 %s 후 도착예정)"
STATUS_ARRIVED_FMT = "도착 완료 (%d분 전)"
# Duration texts: minutes, whole hours, hours and minutes.
DURATION_MIN_FMT = "%d분"
DURATION_HOUR_FMT = "%d시간"
DURATION_HOUR_MIN_FMT = "%d시간 %d분"

_US_PER_MIN = 60_000_000


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _day_start(now: Column) -> Column:
    return now.cast("date").cast("timestamp_ntz")


def _now_us(now: Column) -> Column:
    """Microseconds since midnight of ``now`` (zone-less arithmetic)."""
    return F.timestamp_diff("MICROSECOND", _day_start(now), now)


def anchor_minutes(plan_dep, plan_arr) -> tuple[Column, Column]:
    """Departure and arrival as minutes after ``now``'s midnight, or nulls.

    Both clock texts must be valid ``h:m``; an arrival strictly earlier than
    the departure is moved to the next day.
    """
    dep = clock_minute(plan_dep)
    arr = clock_minute(plan_arr)
    valid = dep.isNotNull() & arr.isNotNull()
    arr_adj = F.when(arr < dep, arr + 1440).otherwise(arr)
    return F.when(valid, dep), F.when(valid, arr_adj)


def anchor_timestamps(now, plan_dep, plan_arr) -> tuple[Column, Column]:
    now = _c(now)
    dep_m, arr_m = anchor_minutes(plan_dep, plan_arr)
    day0 = _day_start(now)
    return (day0 + F.make_dt_interval(mins=dep_m),
            day0 + F.make_dt_interval(mins=arr_m))


def countdown_minutes(now, plan_dep, plan_arr) -> tuple[Column, Column]:
    """Signed fractional minutes from ``now`` to the anchored departure and arrival."""
    now = _c(now)
    dep_m, arr_m = anchor_minutes(plan_dep, plan_arr)
    now_us = _now_us(now)
    to_dep = (dep_m.cast("bigint") * _US_PER_MIN - now_us) / 1e6 / 60
    to_arr = (arr_m.cast("bigint") * _US_PER_MIN - now_us) / 1e6 / 60
    return to_dep, to_arr


def progress_pct(now, plan_dep, plan_arr) -> Column:
    """Elapsed share of the trip at ``now``, rounded half to even, 0..100."""
    now = _c(now)
    dep_m, arr_m = anchor_minutes(plan_dep, plan_arr)
    total = (arr_m - dep_m).cast("bigint") * _US_PER_MIN / 1e6 / 60
    elapsed = (_now_us(now) - dep_m.cast("bigint") * _US_PER_MIN) / 1e6 / 60
    pct = F.bround((elapsed / total) * 100, 0)
    clamped = F.greatest(F.lit(0.0), F.least(F.lit(100.0), pct))
    return (F.when(dep_m.isNull(), F.lit(0))
            .when(total > 0, clamped.cast("int"))
            .otherwise(F.lit(0)))


def duration_text(minutes) -> Column:
    """Korean hours-and-minutes text of a non-negative whole number of minutes."""
    m = _c(minutes)
    h = F.floor(m / 60).cast("int")
    r = (m % 60).cast("int")
    return (F.when(m.isNull(), F.lit(None).cast("string"))
            .when(m < 60, F.format_string(DURATION_MIN_FMT, m))
            .when(r == 0, F.format_string(DURATION_HOUR_FMT, h))
            .otherwise(F.format_string(DURATION_HOUR_MIN_FMT, h, r)))


def trip_minutes(plan_dep, plan_arr) -> Column:
    dep_m, arr_m = anchor_minutes(plan_dep, plan_arr)
    return (arr_m - dep_m).cast("int")


def _status_columns(known, d, a, p):
    td = d.cast("int")
    ta = a.cast("int")
    code = (F.when(~known, F.lit("unknown"))
            .when(d > 15, F.lit("waiting"))
            .when((d > 0) & (d <= 1), F.lit("closing"))
            .when((d > 1) & (d <= 15), F.lit("boarding"))
            .when((d <= 0) & (a > 0), F.lit("running"))
            .otherwise(F.lit("arrived")))
    text = (F.when(~known, F.lit(STATUS_UNKNOWN_TEXT))
            .when(d > 15, F.format_string(STATUS_WAITING_FMT, duration_text(td)))
            .when((d > 0) & (d <= 1), F.lit(STATUS_CLOSING_TEXT))
            .when((d > 1) & (d <= 15), F.format_string(STATUS_BOARDING_FMT, td))
            .when((d <= 0) & (a > 0),
                  F.format_string(STATUS_RUNNING_FMT, p, duration_text(ta)))
            .otherwise(F.format_string(STATUS_ARRIVED_FMT, F.abs(a).cast("int"))))
    return code, text


def trip_state(now, plan_dep, plan_arr) -> Column:
    """Struct ``(status_code, status, progress_pct)`` of a run at ``now``.

    One self-contained expression; for wide tables prefer ``with_trip_state``,
    which computes the countdowns once as columns.
    """
    now = _c(now)
    dep_m, _ = anchor_minutes(plan_dep, plan_arr)
    d, a = countdown_minutes(now, plan_dep, plan_arr)
    p = progress_pct(now, plan_dep, plan_arr)
    code, text = _status_columns(dep_m.isNotNull(), d, a, p)
    return F.struct(code.alias("status_code"), text.alias("status"), p.alias("progress_pct"))


def with_trip_state(df, now, plan_dep, plan_arr, dep_ts=None, arr_ts=None):
    """Add ``status_code``, ``status`` and ``progress_pct`` of each row at ``now``.

    By default the clock texts are anchored on ``now``'s date.  Given full
    planned instants ``dep_ts`` and ``arr_ts`` (timestamp mode), those are used
    instead, so runs of another service date and trips across midnight are
    placed where they really are.

    The anchors, countdowns and progress are staged as columns first, so the
    six-way status choice reads them instead of repeating their arithmetic
    in every branch (which keeps the generated code small).
    """
    now = _c(now)
    if dep_ts is not None:
        day0 = _day_start(now)
        dep_us = F.timestamp_diff("MICROSECOND", day0, _c(dep_ts))
        arr_us = F.timestamp_diff("MICROSECOND", day0, _c(arr_ts))
        known = dep_us.isNotNull() & arr_us.isNotNull()
        df = df.withColumns({"_dep_m": F.when(known, dep_us / _US_PER_MIN),
                             "_arr_m": F.when(known, arr_us / _US_PER_MIN),
                             "_now_us": _now_us(now)})
        dm, am, nu = F.col("_dep_m"), F.col("_arr_m"), F.col("_now_us")
    else:
        dep_m, arr_m = anchor_minutes(plan_dep, plan_arr)
        df = df.withColumns({"_dep_m": dep_m, "_arr_m": arr_m, "_now_us": _now_us(now)})
        dm, am, nu = F.col("_dep_m").cast("bigint"), F.col("_arr_m").cast("bigint"), F.col("_now_us")
    total = (am - dm) * _US_PER_MIN / 1e6 / 60
    elapsed = (nu - dm * _US_PER_MIN) / 1e6 / 60
    pct = F.greatest(F.lit(0.0), F.least(F.lit(100.0), F.bround((elapsed / total) * 100, 0)))
    df = df.withColumns({
        "_d": (dm * _US_PER_MIN - nu) / 1e6 / 60,
        "_a": (am * _US_PER_MIN - nu) / 1e6 / 60,
        "progress_pct": (F.when(F.col("_dep_m").isNull(), F.lit(0))
                         .when(total > 0, pct.cast("int")).otherwise(F.lit(0))),
    })
    code, text = _status_columns(F.col("_dep_m").isNotNull(), F.col("_d"), F.col("_a"),
                                 F.col("progress_pct"))
    return (df.withColumns({"status_code": code, "status": text})
            .drop("_dep_m", "_arr_m", "_now_us", "_d", "_a"))


# ---------------------------------------------------------------- DuckDB ---

def sql_anchor_minutes(dep: str, arr: str) -> tuple[str, str]:
    d, a = sql_clock_minute(dep), sql_clock_minute(arr)
    valid = f"({d} IS NOT NULL AND {a} IS NOT NULL)"
    return (f"(CASE WHEN {valid} THEN {d} END)",
            f"(CASE WHEN {valid} THEN (CASE WHEN {a} < {d} THEN {a} + 1440 ELSE {a} END) END)")


def sql_now_us(now: str) -> str:
    return f"(epoch_us({now}) - epoch_us(CAST(CAST({now} AS DATE) AS TIMESTAMP)))"


def sql_countdowns(now: str, dep: str, arr: str) -> tuple[str, str]:
    dm, am = sql_anchor_minutes(dep, arr)
    n = sql_now_us(now)
    return (f"((CAST({dm} AS BIGINT) * {_US_PER_MIN} - {n}) / 1e6 / 60)",
            f"((CAST({am} AS BIGINT) * {_US_PER_MIN} - {n}) / 1e6 / 60)")


def sql_progress(now: str, dep: str, arr: str) -> str:
    dm, am = sql_anchor_minutes(dep, arr)
    total = f"(CAST({am} - {dm} AS BIGINT) * {_US_PER_MIN} / 1e6 / 60)"
    elapsed = f"(({sql_now_us(now)} - CAST({dm} AS BIGINT) * {_US_PER_MIN}) / 1e6 / 60)"
    pct = f"round_even(({elapsed} / {total}) * 100, 0)"
    return (f"CAST(CASE WHEN {dm} IS NULL THEN 0 WHEN {total} > 0 "
            f"THEN greatest(0.0, least(100.0, {pct})) ELSE 0 END AS INTEGER)")


def sql_duration_text(m: str) -> str:
    return (f"(CASE WHEN {m} IS NULL THEN NULL WHEN {m} < 60 THEN printf('{DURATION_MIN_FMT}', {m}) "
            f"WHEN {m} % 60 = 0 THEN printf('{DURATION_HOUR_FMT}', {m} // 60) "
            f"ELSE printf('{DURATION_HOUR_MIN_FMT}', {m} // 60, {m} % 60) END)")


def sql_trip_state(now: str, dep: str, arr: str) -> tuple[str, str, str]:
    """DuckDB (status_code, status, progress_pct) expressions."""
    dm, _ = sql_anchor_minutes(dep, arr)
    d, a = sql_countdowns(now, dep, arr)
    p = sql_progress(now, dep, arr)
    td, ta = f"CAST(trunc({d}) AS INTEGER)", f"CAST(trunc({a}) AS INTEGER)"
    code = (f"(CASE WHEN {dm} IS NULL THEN 'unknown' WHEN {d} > 15 THEN 'waiting' "
            f"WHEN {d} > 0 AND {d} <= 1 THEN 'closing' WHEN {d} > 1 AND {d} <= 15 THEN 'boarding' "
            f"WHEN {d} <= 0 AND {a} > 0 THEN 'running' ELSE 'arrived' END)")
    running = STATUS_RUNNING_FMT
    text = (f"(CASE WHEN {dm} IS NULL THEN '{STATUS_UNKNOWN_TEXT}' "
            f"WHEN {d} > 15 THEN printf('{STATUS_WAITING_FMT}', {sql_duration_text(td)}) "
            f"WHEN {d} > 0 AND {d} <= 1 THEN '{STATUS_CLOSING_TEXT}' "
            f"WHEN {d} > 1 AND {d} <= 15 THEN printf('{STATUS_BOARDING_FMT}', {td}) "
            f"WHEN {d} <= 0 AND {a} > 0 THEN printf('{running}', {p}, {sql_duration_text(ta)}) "
            f"ELSE printf('{STATUS_ARRIVED_FMT}', CAST(trunc(abs({a})) AS INTEGER)) END)")
    return code, text, p
