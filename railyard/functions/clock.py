"""Clock text and feed timestamps.

The feeds carry instants as zone-less text that is usually
``yyyy-MM-dd HH:mm:ss.f`` but may be unpadded, use ``T``, be compact
(``yyyyMMddHHmmss``), empty or free text.  Two readings are used:

* ``clock_text``: the board and delay tables show ``HH:mm``.  Text shorter
  than 16 characters gives a default; a full valid ``Y-M-D h:m:s.f`` gives
  its zero-padded hour and minute; any other text gives characters 12-16
  unchecked (so ``24:10`` survives as text).
* ``feed_timestamp``: a strict parse to ``TIMESTAMP_NTZ`` for arithmetic,
  accepting ``Y-M-D h:m:s[.f]`` with a space or ``T`` and the compact form.

Every reading is a native Spark expression (no Python UDF), so it stays
inside whole-stage code generation.  Each helper also has a DuckDB SQL
fragment of the same rule (``sql_*``), used by the DuckDB check queries that
test the Spark jobs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# \z ends a pattern only at the very end; $ would also let a last line feed pass.
# Strict planned-time text: 4-digit year, 1-2 digit fields, fraction of 1-6 digits.
CLOCK_SOURCE_PATTERN = r"^(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{1,2}):(\d{1,2})\.(\d{1,6})\z"
# Readable feed timestamps: space or T separator, optional fraction.
FEED_TS_PATTERN = r"^(\d{4})-(\d{1,2})-(\d{1,2})[ T](\d{1,2}):(\d{1,2}):(\d{1,2})(\.\d{1,6})?\z"
# Compact form yyyyMMddHHmmss.
FEED_TS_COMPACT = r"^(\d{4})(\d{2})(\d{2})(\d{2})(\d{2})(\d{2})\z"
# A clock text the board can anchor: h:m with one or two digits each.
CLOCK_HM_PATTERN = r"^(\d{1,2}):(\d{1,2})\z"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _group(col: Column, pattern: str, idx: int) -> Column:
    return F.regexp_extract(col, pattern, idx).try_cast("int")


def _guarded_cast(c: Column, pattern: str) -> Column:
    # The pattern fixes the accepted shape; Spark's native string-to-timestamp
    # cast (unpadded fields, space or T, optional fraction) then reads it and
    # rejects impossible dates and times.  Much cheaper than field extraction.
    return F.when(c.rlike(pattern), c.try_cast("timestamp_ntz"))


def _compact_as_iso(c: Column) -> Column:
    return F.concat(F.substring(c, 1, 4), F.lit("-"), F.substring(c, 5, 2), F.lit("-"),
                    F.substring(c, 7, 2), F.lit(" "), F.substring(c, 9, 2), F.lit(":"),
                    F.substring(c, 11, 2), F.lit(":"), F.substring(c, 13, 2))


def clock_text(col, default: str) -> Column:
    """``HH:mm`` of a planned or recorded time text, with the feed's fallback."""
    c = _c(col)
    strict = _guarded_cast(c, CLOCK_SOURCE_PATTERN)
    return (F.when(c.isNull() | (F.length(c) < 16), F.lit(default))
            .when(strict.isNotNull(), hm_of(strict))
            .otherwise(F.substring(c, 12, 5)))


def feed_timestamp(col) -> Column:
    """Strict parse of a feed time text to TIMESTAMP_NTZ; null when unreadable."""
    c = _c(col)
    compact = F.when(c.rlike(FEED_TS_COMPACT), _compact_as_iso(c).try_cast("timestamp_ntz"))
    return F.coalesce(_guarded_cast(c, FEED_TS_PATTERN), compact)


def feed_time_state(col) -> Column:
    """``missing`` (null or empty), ``ok`` (reads as a timestamp) or ``bad``."""
    c = _c(col)
    return (F.when(c.isNull() | (c == ""), F.lit("missing"))
            .when(feed_timestamp(c).isNotNull(), F.lit("ok"))
            .otherwise(F.lit("bad")))


def clock_minute(col) -> Column:
    """Minute of day of a clock text ``h:m`` (hour 0-23, minute 0-59), else null."""
    c = _c(col)
    h = _group(c, CLOCK_HM_PATTERN, 1)
    m = _group(c, CLOCK_HM_PATTERN, 2)
    return F.when(c.rlike(CLOCK_HM_PATTERN) & (h <= 23) & (m <= 59), h * 60 + m)


def hm_of(ts_col) -> Column:
    """``HH:mm`` of a zone-less timestamp column, from its own fields."""
    ts = _c(ts_col)
    return F.format_string("%02d:%02d", F.hour(ts), F.minute(ts))


# ---------------------------------------------------------------- DuckDB ---

def _sql_parts(e: str, pattern: str) -> list[str]:
    return [f"try_cast(regexp_extract({e}, '{pattern}', {i}) AS INTEGER)" for i in range(1, 7)]


def _sql_valid(y, mo, d, h, mi, s) -> str:
    return (f"(try_cast(printf('%04d-%02d-%02d', {y}, {mo}, {d}) AS DATE) IS NOT NULL "
            f"AND {h} < 24 AND {mi} < 60 AND {s} < 60)")


def sql_clock_text(e: str, default: str) -> str:
    p = CLOCK_SOURCE_PATTERN
    y, mo, d, h, mi, s = _sql_parts(e, p)
    return (f"(CASE WHEN {e} IS NULL OR length({e}) < 16 THEN '{default}' "
            f"WHEN regexp_matches({e}, '{p}') AND {_sql_valid(y, mo, d, h, mi, s)} "
            f"THEN printf('%02d:%02d', {h}, {mi}) "
            f"ELSE substr({e}, 12, 5) END)")


def sql_feed_timestamp(e: str) -> str:
    p, q = FEED_TS_PATTERN, FEED_TS_COMPACT
    y, mo, d, h, mi, s = _sql_parts(e, p)
    frac = f"regexp_extract({e}, '{p}', 7)"
    cy, cmo, cd, ch, cmi, cs = _sql_parts(e, q)
    long_ts = (f"make_timestamp({y}, {mo}, {d}, {h}, {mi}, "
               f"{s} + coalesce(try_cast('0' || {frac} AS DOUBLE), 0))")
    compact_ts = f"make_timestamp({cy}, {cmo}, {cd}, {ch}, {cmi}, {cs})"
    return (f"(CASE WHEN regexp_matches(coalesce({e}, ''), '{p}') "
            f"AND {_sql_valid(y, mo, d, h, mi, s)} THEN {long_ts} "
            f"WHEN regexp_matches(coalesce({e}, ''), '{q}') "
            f"AND {_sql_valid(cy, cmo, cd, ch, cmi, cs)} THEN {compact_ts} END)")


def sql_clock_minute(e: str) -> str:
    p = CLOCK_HM_PATTERN
    h = f"try_cast(regexp_extract({e}, '{p}', 1) AS INTEGER)"
    m = f"try_cast(regexp_extract({e}, '{p}', 2) AS INTEGER)"
    return (f"(CASE WHEN regexp_matches(coalesce({e}, ''), '{p}') AND {h} <= 23 "
            f"AND {m} <= 59 THEN {h} * 60 + {m} END)")


# ISO local timestamp text: date, 'T' or space, time, optional fraction.
ISO_TS_PATTERN = r"^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(\.\d{1,6})?\z"


def iso_timestamp(col) -> Column:
    """ISO local timestamp text (optional fraction) as TIMESTAMP_NTZ, else null."""
    return _guarded_cast(_c(col), ISO_TS_PATTERN)
