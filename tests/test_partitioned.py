"""Tables updated by partition: few files, and nothing lost when an update is stopped."""

import glob

import pytest
from pyspark.sql import functions as F

from railyard.plans.publishing import run_delay_backfill_job
from railyard.session import work_dir
from railyard.sources import partitioned as P
from railyard.sources.pages import write_by_date
from railyard.sources.tables import run_plans, stop_records
from tests.conftest import tables_dir

SCHEMA = "value int, day string"


def _rows(spark, *rows):
    return spark.createDataFrame(list(rows), SCHEMA)


def _read(spark, path):
    return sorted((r.day, r.value) for r in P.read_partitions(spark, path, SCHEMA).collect())


def _replace(spark, path, *rows, days=()):
    new = _rows(spark, *rows)
    touched = new.select("day").union(spark.createDataFrame([(d,) for d in days], "day string"))
    P.replace_partitions(new, touched, path)


def test_updates_replace_only_their_partitions(spark):
    path = work_dir(spark, "test-partitions")
    assert _read(spark, path) == []
    _replace(spark, path, (1, "a"), (2, "b"))
    for value in range(3, 8):
        _replace(spark, path, (value, "a"))
        assert _read(spark, path) == [("a", value), ("b", 2)]
    _replace(spark, path, days=["a"])
    assert _read(spark, path) == [("b", 2)]
    _replace(spark, path, (9, "a"))
    assert _read(spark, path) == [("a", 9), ("b", 2)]


@pytest.mark.parametrize("step", ["_write_rows", "_switch"])
def test_stopped_update_leaves_the_old_rows(spark, monkeypatch, step):
    path = work_dir(spark, "test-partitions")
    _replace(spark, path, (1, "a"), (2, "b"))
    _replace(spark, path, (3, "a"))

    def stop(*_):
        raise RuntimeError("stopped")
    with monkeypatch.context() as patch:
        patch.setattr(P, step, stop)
        with pytest.raises(RuntimeError):
            _replace(spark, path, (4, "a"), (5, "c"))
    assert _read(spark, path) == [("a", 3), ("b", 2)]
    _replace(spark, path, (4, "a"), (5, "c"))
    assert _read(spark, path) == [("a", 4), ("b", 2), ("c", 5)]


def test_merge_twice_changes_nothing(spark):
    path = work_dir(spark, "test-partitions")
    _replace(spark, path, (1, "a"), (2, "b"))
    for _ in range(2):
        new = _rows(spark, (7, "a"), (8, "a"))
        P.merge_partitions(new, new.select("day"), path, lambda t: t.distinct())
        assert _read(spark, path) == [("a", 1), ("a", 7), ("a", 8), ("b", 2)]


def test_each_date_gets_one_or_two_files(spark):
    tables = tables_dir("sf0.01")
    plans, root = run_plans(spark, tables), work_dir(spark, "test-files")
    run_delay_backfill_job(spark, plans, stop_records(spark, tables), f"{root}/delays", f"{root}/ledger", "20260202", "20260303")
    write_by_date(plans.repartition(8), f"{root}/plans")
    local = root.removeprefix("file:")
    for folder in glob.glob(f"{local}/delays/rows/slot=*/origin=*/run_ymd=*") + glob.glob(f"{local}/plans/run_ymd=*"):
        assert len(glob.glob(f"{folder}/*.parquet")) <= 2
    assert len(glob.glob(f"{local}/plans/run_ymd=*")) == plans.select("run_ymd").distinct().count()
    assert spark.read.parquet(f"{root}/plans").count() == plans.where(F.lit(True)).count()
