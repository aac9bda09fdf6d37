import json

import pytest

from railyard.sources import topics as T
from tests.conftest import tables_dir
from tests.duckdb_check import compare

CASES = [
    (T.run_status_mix, T.STATUS_MIX_SQL),
    (T.run_decode_messages, T.DECODE_MESSAGES_SQL),
    (T.run_bad_message_quarantine, T.BAD_MESSAGE_QUARANTINE_SQL),
    (T.run_message_lag, T.MESSAGE_LAG_SQL),
    (T.run_delay_minutes, T.DELAY_MINUTES_SQL),
    (T.run_delay_bands, T.DELAY_BANDS_SQL),
    (T.run_stamp_ingest_time, T.STAMP_INGEST_TIME_SQL),
    (T.run_project_contract, T.PROJECT_CONTRACT_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_sql(spark, duck_for, scale, fn, sql):
    compare(fn(spark, tables_dir(scale)), duck_for(scale), sql)


@pytest.mark.parametrize("topic", T.TOPICS)
def test_decode_matches_duckdb_sql(spark, duck_for, topic):
    from railyard.sources.tables import topic_messages
    df = T.decode(topic_messages(spark, tables_dir("odd")), topic)
    compare(df, duck_for("odd"), T.sql_decode(topic))


def test_project_contract_columns(spark):
    df = T.run_project_contract(spark, tables_dir("odd"))
    assert df.columns == [n for n, _ in T.STATUS_FIELDS]
    assert dict(df.dtypes)["created_at"] == "timestamp"


def test_topic_sink_round_trip(spark):
    """Decoding a published message gives the delay row back, nulls and Korean text kept."""
    from railyard.plans.delay import DELAY_COLUMNS, run_delay_analysis
    rows = {(r.run_ymd, r.trn_no): r.asDict() for r in run_delay_analysis(spark, tables_dir("odd")).collect()}
    sunk = T.run_topic_sink(spark, tables_dir("odd")).collect()
    assert len(sunk) == len(rows)
    for r in sunk:
        msg = json.loads(r.value)
        assert list(msg) == DELAY_COLUMNS
        assert msg == rows[(r.run_ymd, r.trn_no)]
        assert "\\u" not in r.value


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_topic_sink_matches_duckdb_sql(spark, duck_for, scale):
    compare(T.run_topic_sink(spark, tables_dir(scale)), duck_for(scale), T.TOPIC_SINK_SQL)
