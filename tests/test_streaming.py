"""Streams equal their batch answers, also across restarts and replayed batches."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from railyard.plans import board as B
from railyard.plans import increments as N
from railyard.sources import topics as T
from railyard.sources.tables import stop_records, topic_messages
from railyard.streaming import stateful as S
from tests.conftest import tables_dir

ODD = "odd"


def _same_rows(a, b):
    assert a.columns == b.columns
    ra = sorted((tuple(r) for r in a.collect()), key=repr)
    rb = sorted((tuple(r) for r in b.collect()), key=repr)
    assert ra == rb


def _split_topic_files(folder, parts=3):
    """Write the odd topic table as several files, returned in landing order."""
    t = pq.read_table(os.path.join(tables_dir(ODD), "topic_messages.parquet")).sort_by("msg_offset")
    n = t.num_rows
    paths = []
    for i in range(parts):
        piece = t.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        paths.append((os.path.join(folder, f"part-{i}.parquet"), piece))
    return paths


def test_stream_board_equals_batch_board(spark):
    got = S.run_stream_board(spark, tables_dir(ODD))
    want = B.run_departure_board(spark, tables_dir(ODD))
    _same_rows(got, want)


def test_stream_dedup_keeps_lowest_offset_per_payload(spark):
    got = S.run_stream_delay_dedup(spark, tables_dir(ODD))
    msgs = topic_messages(spark, tables_dir(ODD)).where(F.col("topic") == T.TOPIC_DELAY)
    first = msgs.groupBy("value").agg(F.min("msg_offset").alias("msg_offset"))
    want = _first_rows(msgs.join(first, ["value", "msg_offset"], "left_semi")
                        .select("msg_offset", "broker_ts", "value"))
    _same_rows(got, want)


def test_stream_line_summary_equals_batch(spark):
    got = S.run_stream_line_delay(spark, tables_dir(ODD))
    msgs = topic_messages(spark, tables_dir(ODD)).where(F.col("topic") == T.TOPIC_DELAY)
    want = S.line_summary(S._delay_fields(msgs.dropDuplicates(["value"]), ["mrnt_nm", "arr_delay"]))
    _same_rows(got, want)


def test_delay_upsert_is_order_free_and_idempotent(spark):
    msgs = topic_messages(spark, tables_dir(ODD)).where(F.col("topic") == T.TOPIC_DELAY)
    parts = msgs.randomSplit([1.0, 1.0, 1.0], seed=7)
    whole = S.latest_per_run(S.delay_upserts(msgs)).select(*S.UPSERT_COLUMNS)
    for order in ((0, 1, 2), (2, 0, 1, 2)):
        table = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/t"
        for k in order:
            S.merge_delays(parts[k], table)
        _same_rows(S.read_delays(spark, table), whole)
    assert whole.select("run_ymd", "trn_no").distinct().count() == whole.count()
    _same_rows(S.run_delay_upsert(spark, tables_dir(ODD)), whole)


def test_stop_increments_at_any_cut_points_give_latest_landing(spark):
    stops = stop_records(spark, tables_dir(ODD))
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    days = sorted(r[0] for r in stops.select(F.to_date("fetched_at")).distinct().collect())
    cuts = [days[len(days) // 3], days[2 * len(days) // 3], None]
    hi = stops.agg(F.max("fetched_at")).first()[0]
    for cut in cuts:
        upto = hi if cut is None else f"{cut} 12:00:00"
        N.load_increment(spark, stops, f"{root}/t", f"{root}/m", upto)
    # rerun of the last increment changes nothing
    N.load_increment(spark, stops, f"{root}/t", f"{root}/m", hi)
    got = N.current_stops(spark, f"{root}/t")
    want = N.latest_landing(stops).select(*N.INCREMENT_COLUMNS)
    _same_rows(got, want)


def test_quarantine_table_holds_raw_bad_messages(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    msgs = topic_messages(spark, tables_dir(ODD))
    T.write_quarantine(msgs, f"{root}/quarantine")
    q = spark.read.parquet(f"{root}/quarantine")
    assert q.count() == T.bad_messages(msgs).count() > 0
    assert q.where(F.col("value").isNull() | F.col("reason").isNull()).count() == 0
    good = T.good_messages(msgs).count()
    assert good + q.count() == msgs.where(F.col("topic").isin(T.TOPICS)).count()


def _first_rows(messages):
    return S._delay_fields(messages, ["run_ymd", "trn_no", "arr_delay"]).select(
        "msg_offset", "broker_ts", "run_ymd", "trn_no", "arr_delay")

