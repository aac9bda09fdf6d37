"""Boards that follow the timetable while it changes. The runs and polls of the stream tests are made up."""

import datetime as dt
import json

import pytest
from railyard.streaming import live_board as L
from tests.conftest import tables_dir
from tests.duckdb_check import compare


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_duckdb_sql(spark, duck_for, scale):
    compare(L.run_live_timetable_board(spark, tables_dir(scale)), duck_for(scale), L.LIVE_TIMETABLE_BOARD_SQL)


def _at(day, hour):
    return dt.datetime(2026, 2, day, hour)


def _message(offset, sent, day, train, station, leaves):
    body = {"run_ymd": f"202602{day:02}", "trn_no": train, "dptre_stn_nm": station, "arvl_stn_nm": "B",
            "trn_plan_dptre_dt": f"2026-02-{day:02} {leaves}:00.0", "trn_plan_arvl_dt": f"2026-02-{day:02} 22:00:00.0"}
    return offset, "train-schedule", 0, sent, None, json.dumps(body).encode()


def _land(spark, rows, schema, path):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(path)


MESSAGES = [[_message(1, _at(3, 1), 3, "t1", "A", "09:00"), _message(2, _at(3, 1), 3, "t2", "A", "10:00")],
            [_message(3, _at(3, 8), 3, "t1", "C", "09:30"), _message(4, _at(3, 20), 4, "t1", "A", "09:00")]]
POLLS = [[(1, "A", _at(3, 7)), (2, "A", _at(3, 8))], [(3, "C", _at(3, 9)), (4, "A", _at(4, 8))]]
BOARDS = {1: ["t1", "t2"], 2: ["t2"], 3: ["t1"], 4: ["t1"]}
