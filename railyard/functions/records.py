"""Record tagging, placeholders, stamps and service dates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder for a missing train or station on the departure board.
BOARD_PLACEHOLDER = "?"
# Placeholder for a missing station in the delay table.
DELAY_PLACEHOLDER = ""
# Record kinds written with each published row.
KIND_SCHEDULE = "schedule"
KIND_ESTIMATED = "estimated"
KIND_DELAY = "delay_analysis"
# Zone of the service's local time.
SERVICE_ZONE = "Asia/Seoul"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def to_datetime(stamp) -> dt.datetime:
    """A stamp given as ``datetime`` or ISO text, as a zone-less datetime."""
    if isinstance(stamp, dt.datetime):
        return stamp
    return dt.datetime.fromisoformat(str(stamp))


def iso_text(stamp) -> str:
    """ISO text with a ``T`` and six fraction digits, e.g. ``2026-03-05T00:05:00.000000``."""
    return to_datetime(stamp).replace(tzinfo=None).isoformat(timespec="microseconds")


def iso_text_col(ts_col) -> Column:
    """ISO text of a zone-less timestamp column, in the same form as ``iso_text``.

    Built from the timestamp's own fields, so the session time zone never
    enters (formatting would round-trip through it).
    """
    ts = _c(ts_col)
    micros = F.timestamp_diff("MICROSECOND", ts.cast("date").cast("timestamp_ntz"), ts) % 1_000_000
    return F.format_string("%04d-%02d-%02dT%02d:%02d:%02d.%06d", F.year(ts), F.month(ts),
                           F.dayofmonth(ts), F.hour(ts), F.minute(ts), F.second(ts), micros)


def ntz_lit(value) -> Column:
    """A zone-less timestamp literal of a datetime or ISO text.

    Built from text: a Python datetime literal would be read in a time zone
    and shift when cast to a zone-less timestamp under another session zone.
    """
    text = to_datetime(value).replace(tzinfo=None).isoformat(sep=" ")
    return F.lit(text).cast("timestamp_ntz")


def stamp_col(stamp=None) -> Column:
    """The stamp as a zone-less timestamp literal, or the current time when None."""
    if stamp is None:
        return F.localtimestamp()
    return ntz_lit(stamp)


def board_default(col) -> Column:
    return F.coalesce(_c(col), F.lit(BOARD_PLACEHOLDER))


def delay_default(col) -> Column:
    return F.coalesce(_c(col), F.lit(DELAY_PLACEHOLDER))


def service_local(ts_col, source_zone: str | None = None,
                  service_zone: str = SERVICE_ZONE) -> Column:
    """A zone-less instant as wall time in the service zone."""
    ts = _c(ts_col)
    if source_zone is None:
        return ts
    return F.convert_timezone(F.lit(source_zone), F.lit(service_zone), ts)


def ymd(date_col) -> Column:
    """``yyyyMMdd`` text of a date or zone-less timestamp, from its own fields."""
    d = _c(date_col)
    return F.format_string("%04d%02d%02d", F.year(d), F.month(d), F.dayofmonth(d))


def ymd_to_date(ymd_col) -> Column:
    return F.to_date(_c(ymd_col), "yyyyMMdd")


def shift_ymd(ymd_col, days: int) -> Column:
    """A ``yyyyMMdd`` text moved by whole days; null if unreadable."""
    d = F.try_to_timestamp(_c(ymd_col), F.lit("yyyyMMdd")).cast("date")
    return ymd(F.date_add(d, days))
