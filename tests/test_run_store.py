import uuid

import pytest
from pyspark.sql import functions as F

from railyard.operators.stops import run_endpoints
from railyard.plans.dashboard import plan_actual_join
from railyard.plans.delay import DELAY_ANALYSIS_SQL
from railyard.session import work_dir
from railyard.sources.run_store import add_stops, run_stored_delay_analysis
from railyard.sources.tables import run_plans, stop_records
from tests.conftest import tables_dir
from tests.duckdb_check import compare


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_delays_from_the_store_match_sql(spark, duck_for, scale):
    assert compare(run_stored_delay_analysis(spark, tables_dir(scale)), duck_for(scale), DELAY_ANALYSIS_SQL) > 0


def _moved(df):
    """Columns that the plan shuffles."""
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    nodes = df._jdf.queryExecution().explainString(mode).split("\n\n")
    return [n for n in nodes if ") Exchange" in n]


def test_a_second_run_leaves_stop_records_in_place(spark, monkeypatch):
    plans, stops = run_plans(spark, tables_dir("sf0.001")), stop_records(spark, tables_dir("sf0.001"))
    place = f"stops_{uuid.uuid4().hex}", work_dir(spark, "test-stops"), 8
    half = stops.where(F.xxhash64("stop_rec_id") > 0)
    assert add_stops(half, *place).count() == half.count()
    for _ in range(2):  # the second time everything is there already
        stored = add_stops(stops, *place)
        assert sorted(map(str, stored.select(*stops.columns).collect())) == sorted(map(str, stops.collect()))
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = plan_actual_join(plans, stored)
        assert _moved(plan_actual_join(plans, stops)) and not any("stop_rec_id" in n for n in _moved(joined))
        assert sorted(map(str, joined.collect())) == sorted(map(str, plan_actual_join(plans, stops).collect()))
        assert _moved(run_endpoints(stops)) and not _moved(run_endpoints(stored))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    assert add_stops(stops.limit(0), *place).count() == stops.count()
