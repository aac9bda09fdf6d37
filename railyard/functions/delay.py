"""Delay minutes and delay bands.

A delay is actual minus planned clock time in minutes.  Clock texts lose the
date, so a difference below -720 gains a day and one above 730 loses one.
The correction is deliberately asymmetric, as the published delay table
uses it; it is not a modulo.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Two decimal integers joined by one colon; ranges are not checked, so 24:10
# counts as 1450 minutes.
DELAY_HM_PATTERN = r"^(\d+):(\d+)\z"

# Band texts of the delay table, in band order: unknown, on time, minor
# (1-5 min), delayed (6-30 min), major (over 30 min; the only one with a space).
BAND_UNKNOWN_TEXT = "확인불가"
BAND_ON_TIME_FMT = "정시(%d분)"
BAND_MINOR_FMT = "소폭지연(+%d분)"
BAND_DELAYED_FMT = "지연(+%d분)"
BAND_MAJOR_FMT = "대폭지연 (+%d분)"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _hm_minutes(c: Column) -> Column:
    h = F.regexp_extract(c, DELAY_HM_PATTERN, 1).try_cast("bigint")
    m = F.regexp_extract(c, DELAY_HM_PATTERN, 2).try_cast("bigint")
    return F.when(c.rlike(DELAY_HM_PATTERN), h * 60 + m)


def delay_minutes(plan_col, actual_col) -> Column:
    """Signed delay in minutes between two clock texts, or null."""
    diff = _hm_minutes(_c(actual_col)) - _hm_minutes(_c(plan_col))
    fixed = (F.when(diff < -720, diff + 1440)
             .when(diff > 730, diff - 1440)
             .otherwise(diff))
    return fixed.cast("int")


def delay_code(col) -> Column:
    m = _c(col)
    return (F.when(m.isNull(), F.lit("unknown"))
            .when(m <= 0, F.lit("on_time"))
            .when(m <= 5, F.lit("minor"))
            .when(m <= 30, F.lit("delayed"))
            .otherwise(F.lit("major")))


def delay_label(col) -> Column:
    m = _c(col)
    return (F.when(m.isNull(), F.lit(BAND_UNKNOWN_TEXT))
            .when(m <= 0, F.format_string(BAND_ON_TIME_FMT, m))
            .when(m <= 5, F.format_string(BAND_MINOR_FMT, m))
            .when(m <= 30, F.format_string(BAND_DELAYED_FMT, m))
            .otherwise(F.format_string(BAND_MAJOR_FMT, m)))


# ---------------------------------------------------------------- DuckDB ---

def _sql_hm(e: str) -> str:
    p = DELAY_HM_PATTERN
    return (f"(CASE WHEN regexp_matches(coalesce({e}, ''), '{p}') THEN "
            f"try_cast(regexp_extract({e}, '{p}', 1) AS BIGINT) * 60 + "
            f"try_cast(regexp_extract({e}, '{p}', 2) AS BIGINT) END)")


def sql_delay_minutes(plan: str, actual: str) -> str:
    d = f"({_sql_hm(actual)} - {_sql_hm(plan)})"
    return (f"CAST(CASE WHEN {d} < -720 THEN {d} + 1440 WHEN {d} > 730 THEN {d} - 1440 "
            f"ELSE {d} END AS INTEGER)")


def sql_delay_code(e: str) -> str:
    return (f"(CASE WHEN {e} IS NULL THEN 'unknown' WHEN {e} <= 0 THEN 'on_time' "
            f"WHEN {e} <= 5 THEN 'minor' WHEN {e} <= 30 THEN 'delayed' ELSE 'major' END)")


def sql_delay_label(e: str) -> str:
    return (f"(CASE WHEN {e} IS NULL THEN '{BAND_UNKNOWN_TEXT}' "
            f"WHEN {e} <= 0 THEN printf('{BAND_ON_TIME_FMT}', {e}) "
            f"WHEN {e} <= 5 THEN printf('{BAND_MINOR_FMT}', {e}) "
            f"WHEN {e} <= 30 THEN printf('{BAND_DELAYED_FMT}', {e}) "
            f"ELSE printf('{BAND_MAJOR_FMT}', {e}) END)")
