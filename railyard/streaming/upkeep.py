"""Serving tables that stay in few files while streams keep loading them.

Every batch of a load leaves at least one small file. ``MergingTableWriter``
writes batches into a ring of folders and, every few batches, merges the
finished ones into larger chunks. A chunk grows until it is full, so a row is
rewritten only while the last chunk fills up; later batches reuse the folders
of merged ones, so nothing has to be deleted.

Which batches are merged follows from the chunks themselves, which are replaced
as a whole. A merge stopped at any point therefore counts fully or not at all,
and a batch that comes again after it was merged is left out. A reader that is
still at work when its batches' folders are reused must read again.
"""

from __future__ import annotations

from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railyard.session import work_dir
from railyard.sources.partitioned import empty_old_slots, replace_partitions, rows_in_slots, slots_in_use
from railyard.sources.tables import topic_messages
from railyard.streaming.ingest import SERVING_TABLES, run_ingests, serving_schema
from railyard.streaming.serving import start_serving_load
from railyard.streaming.sources import topic_stream

#: Folders for batches that aren't merged yet.
RING = 32
#: Rows from which on a chunk is full and the next one begins.
CHUNK_ROWS = 20_000_000


def _merged(spark: SparkSession, path: str, schema: str) -> tuple[DataFrame, int, int]:
    """The merged rows, the number of the last chunk and the last merged batch, all of the same moment."""
    _, by, slots = slots_in_use(spark, f"{path}/merged")
    rows = rows_in_slots(spark, f"{path}/merged", f"{schema}, batch_id bigint, chunk int", by, slots)
    chunk = max(map(int, slots), default=0)
    batch = rows.where(F.col("chunk") == chunk).agg(F.max("batch_id")).first()[0]
    return rows, chunk, -1 if batch is None else batch


def _recent(spark: SparkSession, path: str, schema: str, after: int) -> DataFrame:
    """The rows of batches that aren't merged yet."""
    try:
        rows = spark.read.schema(f"{schema}, batch_id bigint, place int").parquet(f"{path}/recent")
    except AnalysisException as error:  # no batch had rows yet
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        rows = spark.createDataFrame([], f"{schema}, batch_id bigint, place int")
    return rows.where(F.col("batch_id") > after).drop("place")


def read_merging_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Every row of the table once, with its batch_id, also while batches are loaded and merged."""
    rows, _, last = _merged(spark, path, schema)
    return rows.drop("chunk").unionByName(_recent(spark, path, schema, last))


def merge_batches(spark: SparkSession, path: str, schema: str, before: int | None = None,
                  chunk_rows: int = CHUNK_ROWS) -> int:
    """Merge the finished batches, those with a number below ``before``, and return the last merged batch.

    Without ``before`` all batches count as finished, which holds once the load has stopped.
    """
    merged, chunk, last = _merged(spark, path, schema)
    fresh = _recent(spark, path, schema, last)
    if before is not None:
        fresh = fresh.where(F.col("batch_id") < before)
    newest = fresh.agg(F.max("batch_id")).first()[0]
    if newest is None:
        return last
    held = merged.where(F.col("chunk") == chunk)
    number = partial(spark.createDataFrame, schema="chunk int")
    if held.count() < chunk_rows:
        rows = held.drop("chunk").unionByName(fresh)
    else:
        empty_old_slots(merged, number([(chunk,)]), f"{path}/merged")
        rows, chunk = fresh, chunk + 1
    replace_partitions(rows.withColumn("chunk", F.lit(chunk)), number([(chunk,)]), f"{path}/merged")
    return newest


class MergingTableWriter:
    """``foreachBatch`` sink that merges the finished batches every ``merge_every`` batches."""

    def __init__(self, path: str, schema: str, merge_every: int = RING // 2, chunk_rows: int = CHUNK_ROWS):
        if not 0 < merge_every <= RING // 2:
            raise ValueError(f"merge_every must be from 1 to {RING // 2}")
        self.path, self.schema, self.merge_every, self.chunk_rows = path.rstrip("/"), schema, merge_every, chunk_rows
        self.merged = None  # the last merged batch, looked up with the first batch

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        # Merging with the first batch too keeps the ring free after any restart.
        if self.merged is None or batch_id % self.merge_every == 0:
            self.merged = merge_batches(batch.sparkSession, self.path, self.schema, batch_id, self.chunk_rows)
        if batch_id <= self.merged or batch.isEmpty():
            return
        (batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").parquet(f"{self.path}/recent/place={batch_id % RING}"))


# ------------------------------------------------------------ run functions ---

def run_serving_upkeep(spark: SparkSession, tables_dir: str, portions: int = 6, merge_every: int = 2) -> DataFrame:
    """Load all topics in ``portions`` batches with merges between them, and return the rows of the serving tables."""
    root = work_dir(spark, "serving_upkeep")
    # One landed file is one batch, so the messages are first laid out in several.
    topic_messages(spark, tables_dir).repartitionByRange(portions, "msg_offset").write.parquet(f"{root}/landed")
    schemas = {table: serving_schema(topic) for topic, table in SERVING_TABLES.items()}

    def target(table: str) -> MergingTableWriter:
        return MergingTableWriter(f"{root}/{table}", schemas[table], merge_every)
    stream = topic_stream(spark, f"{root}/landed", glob="*.parquet", max_files_per_trigger=1)
    run_ingests(spark, stream, root, "availableNow", start=partial(start_serving_load, target=target))
    found = []
    for table, schema in schemas.items():
        merge_batches(spark, f"{root}/{table}", schema)
        found.append(read_merging_table(spark, f"{root}/{table}", schema).select(
            "msg_offset", F.lit(table).alias("serving_table"), "trn_no", "data_type"))
    return found[0].union(found[1]).union(found[2])
