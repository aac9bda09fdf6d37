import pytest
from pyspark.sql import functions as F

from railyard.plans import headlines as H
from railyard.session import work_dir
from railyard.sources import partitioned
from railyard.sources.tables import run_plans, stop_records
from tests.conftest import tables_dir
from tests.duckdb_check import compare


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_refreshed_table_matches_sql(spark, duck_for, scale):
    assert compare(H.run_dashboard_refresh(spark, tables_dir(scale)), duck_for(scale), H.DASHBOARD_REFRESH_SQL) > 0


def test_only_changed_dates_are_rewritten(spark, monkeypatch):
    plans, stops = run_plans(spark, tables_dir("sf0.001")), stop_records(spark, tables_dir("sf0.001"))
    path, late = work_dir(spark, "test-headlines"), F.col("run_ymd") == "20260210"

    def rows():
        return {r.run_ymd: r for r in H.read_headlines(spark, path).collect()}
    every = H.refresh_headlines(plans, stops.where(~late), path)
    assert "20260210" in every and rows()["20260210"].delayed is None
    before = rows()
    with monkeypatch.context() as patch:
        patch.setattr(partitioned, "_switch", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            H.refresh_headlines(plans, stops, path)
    assert rows() == before
    assert H.refresh_headlines(plans, stops, path) == ["20260210"]
    assert H.refresh_headlines(plans, stops, path) == []
    assert rows() == {r.run_ymd: r for r in H.headlines(plans, stops).collect()}
