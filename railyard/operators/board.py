"""Operators pairing board polls with the timetable.

A poll ``(instant_id, station_nm, as_of)`` sees the timetable rows of its
own service date (``as_of``'s date) leaving its station, so the timetable
switches at midnight.  Comparisons follow the board's clock-text rules:
departures and arrivals are ``HH:mm`` text compared as text.  The board and
tracked-train selections also offer ``time_mode="timestamp"``, which compares
full planned instants over runs of the poll's date and the day before.

The full pair lists (``plan_at_instants``, ``departure_window``,
``not_yet_arrived``) are the operators' output and grow as polls times
runs.  The board selections avoid that fan-out:

* ``board_top_n``: a row can be among the first ``n`` (by feed order)
  rows passing ``dep >= cutoff`` only if it is among the first ``n`` rows
  with the same departure text, so candidates are cut to ``n`` per
  (date, station, departure text) first; polls are reduced to their
  distinct (date, station, cutoff) keys, and each key meets only the first
  ``n`` rows of later hours plus its own hour's candidates.
* ``tracked_train``: the lowest ``src_seq`` with ``arr >= t`` is an as-of
  lookup: a running minimum over the distinct arrival texts and the distinct
  poll times of a (date, station), latest first.  It carries the plan row
  along, so the timetable is read once and no poll meets more than one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railyard.functions.clock import clock_text, feed_timestamp, hm_of
from railyard.functions.records import shift_ymd, ymd

TIME_MODES = ("clock", "timestamp")


def poll_keys(instants: DataFrame) -> DataFrame:
    """Polls with their service date and clock time."""
    return instants.withColumns({"poll_ymd": ymd("as_of"), "now_hm": hm_of("as_of")})


def _pairs(plans: DataFrame, polls: DataFrame) -> DataFrame:
    cond = [plans.run_ymd == polls.poll_ymd, plans.dptre_stn_nm == polls.station_nm]
    return polls.join(plans, cond, "inner")


def plan_at_instants(plans: DataFrame, instants: DataFrame) -> DataFrame:
    """Every (poll, timetable row of the poll's date leaving its station) pair."""
    return _pairs(plans, poll_keys(instants))


def departure_window(plans: DataFrame, instants: DataFrame, lookback_min: int = 15) -> DataFrame:
    """Pairs whose departure text (missing: ``99:99``) is at or after poll minus look-back."""
    polls = poll_keys(instants).withColumn(
        "cutoff", hm_of(F.col("as_of") - F.make_dt_interval(mins=F.lit(lookback_min))))
    p = plans.withColumn("plan_dep", clock_text("trn_plan_dptre_dt", "99:99"))
    return _pairs(p, polls).where(F.col("plan_dep") >= F.col("cutoff"))


def not_yet_arrived(plans: DataFrame, instants: DataFrame) -> DataFrame:
    """Pairs whose arrival text (missing: ``00:00``) is at or after the poll's ``HH:mm``."""
    p = plans.withColumn("plan_arr", clock_text("trn_plan_arvl_dt", "00:00"))
    return _pairs(p, poll_keys(instants)).where(F.col("plan_arr") >= F.col("now_hm"))


def _around_poll_dates(plans: DataFrame, ts_col: str) -> DataFrame:
    """Plan rows with a readable instant, offered to polls of their service
    date and of the next date (a run may leave or arrive after midnight)."""
    return (plans.where(F.col(ts_col).isNotNull())
            .withColumn("_shift", F.explode(F.array(F.lit(0), F.lit(1))))
            .withColumn("poll_ymd", F.when(F.col("_shift") == 0, F.col("run_ymd"))
                        .otherwise(shift_ymd("run_ymd", 1)))
            .drop("_shift"))


def _board_by_instant(plans: DataFrame, instants: DataFrame, n: int,
                      lookback_min: int) -> DataFrame:
    """Timestamp mode: the next ``n`` departures at or after the poll minus the
    look-back, by planned departure instant (ties by feed order).

    Candidates are ranked per (poll date, station); each poll finds the rank
    of its first candidate with an as-of scan and meets exactly the ``n``
    ranks from there, so no poll is paired with the whole timetable.
    """
    cands = _around_poll_dates(plans.withColumn("dep_ts", feed_timestamp("trn_plan_dptre_dt")),
                               "dep_ts")
    key = ["poll_ymd", "dptre_stn_nm"]
    cands = cands.withColumn(
        "rk", F.row_number().over(Window.partitionBy(*key).orderBy("dep_ts", "src_seq")))
    polls = poll_keys(instants).withColumn(
        "cutoff_ts", F.col("as_of") - F.make_dt_interval(mins=F.lit(lookback_min)))
    cutoffs = polls.select("poll_ymd", "station_nm", "cutoff_ts").distinct()
    marks = (cands.select(*key, F.col("dep_ts").alias("t"), F.lit(0).alias("kind"), "rk")
             .union(cutoffs.select("*", F.lit(-1), F.lit(None).cast("int"))))
    ahead = (Window.partitionBy(*key).orderBy("t", "kind")
             .rowsBetween(Window.currentRow, Window.unboundedFollowing))
    first_rank = (marks.withColumn("k", F.first("rk", ignorenulls=True).over(ahead))
                  .where((F.col("kind") == -1) & F.col("k").isNotNull())
                  .select("poll_ymd", F.col("dptre_stn_nm").alias("station_nm"),
                          F.col("t").alias("cutoff_ts"), "k"))
    slots = first_rank.select("*", F.explode(F.sequence(F.col("k"), F.col("k") + n - 1)).alias("slot"))
    c = cands.select(F.col("poll_ymd").alias("_c_ymd"), F.col("dptre_stn_nm").alias("_c_stn"),
                     F.col("rk").alias("_c_rk"), *plans.columns, "dep_ts")
    boards = polls.join(slots, ["poll_ymd", "station_nm", "cutoff_ts"]).join(
        c, [F.col("poll_ymd") == F.col("_c_ymd"), F.col("station_nm") == F.col("_c_stn"),
            F.col("slot") == F.col("_c_rk")], "inner")
    return (boards.withColumn("board_pos", (F.col("slot") - F.col("k") + 1).cast("int"))
            .drop("_c_ymd", "_c_stn", "_c_rk", "slot", "k"))


def board_top_n(plans: DataFrame, instants: DataFrame, n: int = 5,
                lookback_min: int = 15, time_mode: str = "clock") -> DataFrame:
    """The first ``n`` rows by ``src_seq`` of each poll's departure window.

    Returns the poll columns, ``board_pos`` and the plan row.  With
    ``time_mode="timestamp"`` the window and order use full planned instants
    instead (see ``_board_by_instant``).

    Text order decides on the first two characters before the rest, so for a
    cut-off in hour ``HH`` the rows at or after it are the rows whose
    two-character prefix is greater than ``HH`` plus the rows with prefix
    ``HH`` at or after the cut-off.  The first ``n`` of the former are
    computed once per (date, station, hour); each distinct cut-off then
    meets at most ``n`` of those and ``n`` rows per departure text of its own
    hour, instead of the whole station-day.
    """
    if time_mode not in TIME_MODES:
        raise ValueError(f"time_mode must be one of {TIME_MODES}")
    if time_mode == "timestamp":
        return _board_by_instant(plans, instants, n, lookback_min)
    dep = clock_text("trn_plan_dptre_dt", "99:99")
    polls = poll_keys(instants).withColumn(
        "cutoff", hm_of(F.col("as_of") - F.make_dt_interval(mins=F.lit(lookback_min))))
    polled = polls.select(F.col("poll_ymd").alias("run_ymd"),
                          F.col("station_nm").alias("dptre_stn_nm")).distinct()
    # One hash partitioning by (date, station, hour prefix) serves both
    # reductions below: a departure text determines its prefix, so adding the
    # prefix to the per-text window keys leaves its groups unchanged.
    cands = (plans.join(polled, ["run_ymd", "dptre_stn_nm"], "left_semi")
             .withColumn("win_dep", dep)
             .withColumn("prefix", F.substring("win_dep", 1, 2))
             .repartition("run_ymd", "dptre_stn_nm", "prefix"))
    per_text = Window.partitionBy("run_ymd", "dptre_stn_nm", "prefix", "win_dep").orderBy("src_seq")
    cands = (cands.withColumn("_r", F.row_number().over(per_text))
             .where(F.col("_r") <= n).drop("_r"))
    keys = (polls.select("poll_ymd", "station_nm", "cutoff").distinct()
            .withColumn("hour", F.substring("cutoff", 1, 2)))

    # First n rows of each (date, station, prefix), then, per key hour, the
    # first n of all prefixes above it.
    per_prefix = Window.partitionBy("run_ymd", "dptre_stn_nm", "prefix").orderBy("src_seq")
    prefix_top = (cands.withColumn("_r", F.row_number().over(per_prefix))
                  .where(F.col("_r") <= n).drop("_r"))
    hours = keys.select("poll_ymd", "station_nm", "hour").distinct()
    above = hours.join(prefix_top, [hours.poll_ymd == prefix_top.run_ymd,
                                    hours.station_nm == prefix_top.dptre_stn_nm,
                                    prefix_top.prefix > hours.hour], "inner")
    per_hour = Window.partitionBy("poll_ymd", "station_nm", "hour").orderBy("src_seq")
    above = (above.withColumn("_r", F.row_number().over(per_hour))
             .where(F.col("_r") <= n).drop("_r"))
    from_above = keys.join(above, ["poll_ymd", "station_nm", "hour"], "inner")

    same_hour = keys.join(cands, [keys.poll_ymd == cands.run_ymd,
                                  keys.station_nm == cands.dptre_stn_nm,
                                  keys.hour == cands.prefix,
                                  cands.win_dep >= keys.cutoff], "inner")
    both = from_above.unionByName(same_hour)
    per_key = Window.partitionBy("poll_ymd", "station_nm", "cutoff").orderBy("src_seq")
    boards = (both.withColumn("board_pos", F.row_number().over(per_key))
              .where(F.col("board_pos") <= n)
              .drop("win_dep", "prefix", "hour"))
    return polls.join(boards, ["poll_ymd", "station_nm", "cutoff"], "inner")


def tracked_train(plans: DataFrame, instants: DataFrame, time_mode: str = "clock") -> DataFrame:
    """Per poll, the lowest-``src_seq`` row whose arrival text (missing: ``00:00``) is not past.

    Returns ``instant_id`` plus the chosen plan row's columns; polls without
    such a row are absent.  With ``time_mode="timestamp"`` the planned arrival
    instant is compared with the poll instant, over runs of the poll's date
    and the day before, so a run arriving after midnight is not taken as past.
    """
    if time_mode not in TIME_MODES:
        raise ValueError(f"time_mode must be one of {TIME_MODES}")
    key = ["poll_ymd", "station_nm", "thr"]
    rows = plans.select("run_ymd", F.col("dptre_stn_nm").alias("station_nm"), "trn_plan_arvl_dt", F.struct(
        "src_seq", *[c for c in plans.columns if c != "src_seq"]).alias("best"))
    if time_mode == "timestamp":
        rows = _around_poll_dates(rows.withColumn("thr", feed_timestamp("trn_plan_arvl_dt")), "thr")
        now = "as_of"
    else:
        rows = rows.withColumns({"thr": clock_text("trn_plan_arvl_dt", "00:00"), "poll_ymd": F.col("run_ymd")})
        now = "now_hm"
    polls = poll_keys(instants).withColumn("thr", F.col(now))
    firsts = rows.groupBy(*key).agg(F.min("best").alias("best"), F.lit(0).alias("kind"))
    both = firsts.unionByName(polls.select(*key).distinct().withColumn("kind", F.lit(1)),
                              allowMissingColumns=True)
    latest_first = (Window.partitionBy("poll_ymd", "station_nm")
                    .orderBy(F.col("thr").desc(), "kind")
                    .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = (both.withColumn("best", F.min("best").over(latest_first))
             .where((F.col("kind") == 1) & F.col("best").isNotNull()).drop("kind"))
    return polls.join(found, key).select("instant_id", "best.*")
