import os
import zlib
from collections import defaultdict

from railyard.llm import shards
from tests.conftest import tables_dir


def _check(rows, count, near):
    held = defaultdict(list)
    for shard, slot, size in rows:
        held[shard].append((slot, size))
    assert set(held) <= set(range(count))
    for placed in held.values():
        assert sorted(s for s, _ in placed) == list(range(len(placed)))
    total, largest = sum(r[2] for r in rows), max(r[2] for r in rows)
    for k in range(count):
        assert abs(sum(size for _, size in held[k]) - total / count) <= 2 * largest + near * total / count


def test_documents(spark):
    docs = {r.doc_id: r.text or "" for r in spark.read.parquet(os.path.join(tables_dir("sf0.01"), "documents.parquet")).collect()}
    rows = shards.run_shards(spark, tables_dir("sf0.01")).collect()
    assert sorted(r.doc_id for r in rows) == sorted(docs)
    assert all(r.size == len(docs[r.doc_id].encode()) + 8 and r.text_crc32 == zlib.crc32(docs[r.doc_id].encode()) for r in rows)
    _check([(r.shard, r.slot, r.size) for r in rows], 24, shards.TOLERANCE)


def test_same_shards_however_partitioned_and_odd_rows(spark):
    rows = [(k, "word " * (k % 40), 9, "x") for k in range(3000)] + [(None, None, 1, "y")] * 3 + [(5, "", 2, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard int, key string")
    first, again = (shards.shard(d, 7, cell_bytes=4096).collect() for d in (docs, docs.repartition(13)))
    assert sorted(map(str, first)) == sorted(map(str, again))
    _check([(r.shard, r.slot, len(r.text or "") + 8) for r in first], 7, shards.TOLERANCE)
    assert shards.shard(docs.limit(0)).count() == 0
    assert shards.shard(docs.limit(2)).count() == 2


def test_repeated_rows_are_spread(spark, monkeypatch):
    monkeypatch.setattr(shards, "_COPIES_AT_ONCE", 100)
    rows = [(7, "the same row " * 3, "x")] * 1500 + [(k, "word " * (k % 10), "x") for k in range(1500)] + [(None, None, "y")] * 400
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    first, again = (shards.shard(d, 6).collect() for d in (docs, docs.repartition(5)))
    assert sorted(map(str, first)) == sorted(map(str, again))
    assert sorted(str((r.doc_id, r.text, r.source)) for r in first) == sorted(map(str, rows))
    _check([(r.shard, r.slot, len(r.text or "") + 8) for r in first], 6, shards.TOLERANCE)


def test_splitters_are_those_of_a_full_sort(spark):
    sizes = [((k * 0x9E3779B97F4A7C15) % (1 << 64) - (1 << 63), 8 + k % 50) for k in range(2000)]
    found = shards.splitters(spark.createDataFrame(sizes, "key long, size long"), 5, tolerance=0)
    total = sum(s for _, s in sizes)
    for k, start in enumerate(found, 1):
        below = sum(s for key, s in sizes if key < start)
        nearest = min(abs(sum(s for key, s in sizes if key < cut) - total * k / 5) for cut, _ in sizes)
        assert abs(below - total * k / 5) == nearest


def test_odd_table(spark):
    assert shards.run_shards(spark, tables_dir("odd")).count() == spark.read.parquet(
        os.path.join(tables_dir("odd"), "documents.parquet")).count()
