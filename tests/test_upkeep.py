"""Serving tables whose small files are merged while they are loaded."""

import glob

import pytest

from railyard.session import work_dir
from railyard.sources import partitioned
from railyard.streaming import upkeep

SCHEMA = "value bigint"


def _values(spark, path):
    return sorted(r.value for r in upkeep.read_merging_table(spark, path, SCHEMA).collect())


def _batch(spark, batch_id):
    """Ten rows for each batch, none for every fifth."""
    return spark.range(batch_id * 10, batch_id * 10 + (10 if batch_id % 5 else 0)).toDF("value")


def _expected(batches):
    return [v for b in range(batches) if b % 5 for v in range(b * 10, b * 10 + 10)]


def test_every_row_once_and_few_files(spark, monkeypatch):
    monkeypatch.setattr(upkeep, "RING", 6)
    path = work_dir(spark, "test-upkeep")
    writer = upkeep.MergingTableWriter(path, SCHEMA, merge_every=3, chunk_rows=50)
    for batch_id in range(15):
        writer(_batch(spark, batch_id), batch_id)
        if batch_id % 7 == 0:
            assert _values(spark, path) == _expected(batch_id + 1)
            writer = upkeep.MergingTableWriter(path, SCHEMA, merge_every=2, chunk_rows=50)
    for again in (3, 14):  # merged or not, a batch that comes again adds nothing
        upkeep.MergingTableWriter(path, SCHEMA, merge_every=2)(_batch(spark, again), again)
    for _ in range(2):
        assert upkeep.merge_batches(spark, path, SCHEMA) == 14
        assert _values(spark, path) == _expected(15)
    local = path.removeprefix("file:")
    assert len(glob.glob(f"{local}/recent/place=*")) <= upkeep.RING
    assert len(glob.glob(f"{local}/merged/rows/slot=*/chunk=*/*.parquet")) <= 8


@pytest.mark.parametrize("step", ["_write_rows", "_switch"])
def test_stopped_merge_changes_nothing(spark, monkeypatch, step):
    path = work_dir(spark, "test-upkeep")
    writer = upkeep.MergingTableWriter(path, SCHEMA)
    for batch_id in range(1, 4):
        writer(_batch(spark, batch_id), batch_id)

    def stop(*_):
        raise RuntimeError("stopped")
    with monkeypatch.context() as patch:
        patch.setattr(partitioned, step, stop)
        with pytest.raises(RuntimeError):
            upkeep.merge_batches(spark, path, SCHEMA)
    assert _values(spark, path) == _expected(4)
    upkeep.merge_batches(spark, path, SCHEMA)
    assert _values(spark, path) == _expected(4)
