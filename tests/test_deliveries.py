"""Messages by partition and offset. The log rows of the small tests are made up."""

import datetime as dt

import pytest
from railyard.sources import deliveries as D
from railyard.sources.topics import TOPIC_DELAY
from railyard.streaming.stateful import delay_upserts
from tests.conftest import tables_dir
from tests.duckdb_check import compare


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("together", [D.OFFSETS_TOGETHER, 7])
def test_matches_duckdb_sql(spark, duck_for, monkeypatch, scale, together):
    monkeypatch.setattr(D, "OFFSETS_TOGETHER", together)
    compare(D.run_lost_messages(spark, tables_dir(scale)), duck_for(scale), D.LOST_MESSAGES_SQL)


def test_gaps_by_partition(spark):
    at = dt.datetime(2026, 2, 3)
    rows = [("t", p, o, at) for p, o in [(0, 5), (0, 9), (0, 9), (0, 6), (1, 7), (1, 6), (1, 5), (0, -1), (2, 3)]]
    got = D.lost_messages(spark.createDataFrame(rows, "topic string, topic_partition int, part_offset long, broker_ts timestamp_ntz"))
    assert [tuple(r)[:5] for r in got.collect()] == [("t", 0, 7, 8, 2)]
