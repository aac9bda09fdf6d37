"""Tables that are updated by replacing whole partitions, safely at any point.

Each partition has two slots. An update writes the partitions it touches into
the slots not in use and only then records, in one small file, which slots
count. Stopped before that, it leaves the table as it was; run again, it gives
the same table. Readers see the partitions of one finished update; a reader
that is still at work when the second update after it begins must read again.

Every written partition also holds one filler row, so that a partition whose
rows are all gone has its slot overwritten too.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SLOTS_SCHEMA = "columns string, place string, slot int, update long"


def gather(rows: DataFrame, *by: str) -> DataFrame:
    """``rows`` brought together by partition before a write, so that each gets few files.

    Spark splits large partitions and joins small ones by their measured size.
    """
    return rows.hint("rebalance", *[F.col(c) for c in by])


def _place(by: list[str]) -> Column:
    return F.concat_ws("/", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in by])


def slots_in_use(spark: SparkSession, path: str) -> tuple[int, list[str], dict[str, int]]:
    """The last finished update's number, the partition columns, and the slot of every partition."""
    try:
        rows = spark.read.schema(SLOTS_SCHEMA).parquet(f"{path}/slots").collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        rows = []
    last = max((r.update for r in rows), default=0)
    now = [r for r in rows if r.update == last]
    return last, now[0].columns.split(",") if now else [], {r.place: r.slot for r in now}


def read_partitions(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table's rows; none when it has not been written yet. ``schema`` names the partition columns too."""
    _, by, slots = slots_in_use(spark, path)
    return rows_in_slots(spark, path, schema, by, slots)


def rows_in_slots(spark: SparkSession, path: str, schema: str, by: list[str], slots: dict[str, int]) -> DataFrame:
    """The rows of the given slots, whatever updates come after they were looked up."""
    if not slots:
        return spark.createDataFrame([], schema)
    table = spark.read.schema(f"{schema}, filler boolean, slot int").parquet(f"{path}/rows")
    # Only partition columns decide, so the other slots are never listed or read.
    in_use = F.concat_ws("/", "slot", _place(by)).isin([f"{slot}/{place}" for place, slot in slots.items()])
    return table.where(in_use & ~F.col("filler")).drop("filler", "slot")


def _write_rows(rows: DataFrame, touched: DataFrame, path: str, second: list[str]) -> None:
    """Write ``rows`` into the second slot of the partitions listed in ``second``, the first slot of others."""
    by = touched.columns
    filled = rows.withColumn("filler", F.lit(False)).unionByName(
        touched.distinct().withColumn("filler", F.lit(True)), allowMissingColumns=True)
    slot = F.when(_place(by).isin(second), 1).otherwise(0) if second else F.lit(0)
    (gather(filled.withColumn("slot", slot), "slot", *by).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("slot", *by).parquet(f"{path}/rows"))


def _switch(spark: SparkSession, path: str, by: list[str], slots: dict[str, int], update: int) -> None:
    """Make ``slots`` count. The file of the update before stays until the next one."""
    rows = [(",".join(by), place, slot, update) for place, slot in slots.items()]
    (spark.createDataFrame(rows, SLOTS_SCHEMA).coalesce(1).write.mode("overwrite")
     .parquet(f"{path}/slots/turn={update % 2}"))


def replace_partitions(rows: DataFrame, touched: DataFrame, path: str) -> None:
    """Make ``rows`` all there is in the partitions that ``touched`` lists by its columns."""
    spark, by = rows.sparkSession, touched.columns
    last, _, slots = slots_in_use(spark, path)
    places = [r[0] for r in touched.select(_place(by)).distinct().collect()]
    if not places:
        return
    free = {place: 1 - slots.get(place, 1) for place in places}
    _write_rows(rows, touched, path, [place for place, slot in free.items() if slot])
    _switch(spark, path, by, slots | free, last + 1)


def empty_old_slots(rows: DataFrame, touched: DataFrame, path: str) -> None:
    """Empty the slots not in use of the partitions that ``touched`` lists; ``rows`` only gives the columns.

    For partitions that get no more updates, whose old rows would otherwise stay for good.
    """
    _, _, slots = slots_in_use(rows.sparkSession, path)
    places = [r[0] for r in touched.select(_place(touched.columns)).distinct().collect()]
    _write_rows(rows.limit(0), touched, path, [place for place in places if slots.get(place) == 0])


def merge_partitions(rows: DataFrame, touched: DataFrame, path: str,
                     reduce: Callable[[DataFrame], DataFrame]) -> None:
    """Merge ``rows`` into the partitions listed by the one column of ``touched``.

    ``reduce`` gets the stored and the new rows together and returns those that
    stay. Only the touched values, one for each service date of an update, pass
    through the driver; as literals they prune the read.
    """
    by = touched.columns[0]
    values = [r[0] for r in touched.distinct().collect()]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
    stored = read_partitions(rows.sparkSession, path, schema).where(F.col(by).isin(values))
    replace_partitions(reduce(stored.unionByName(rows)), touched, path)
