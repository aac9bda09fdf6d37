"""Stop records kept in buckets by run.

Most jobs join or group stop records by run, which shuffles all of them each
time. The store pays for that shuffle once, when records land: a run's records
then lie in one bucket, and later joins and groupings by run read them in place.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railyard.functions.records import ntz_lit
from railyard.operators.plans import DEFAULT_ORIGIN
from railyard.operators.stops import RUN_KEY
from railyard.plans.delay import delay_analysis
from railyard.session import work_dir
from railyard.sources.tables import run_plans, stop_records


def add_stops(stops: DataFrame, table: str, path: str, buckets: int) -> DataFrame:
    """Add the records that ``table`` lacks to it and return the whole table.

    A record is known by its run, id and landing time, so a delivery that was
    stopped midway can simply be added again. Records without a service date
    or train number belong to no run and are left out. ``path`` and
    ``buckets`` count when the table is new; later deliveries must name the
    same ones. Every delivery writes at most one file per bucket.
    """
    spark = stops.sparkSession
    new = stops.dropna(subset=RUN_KEY)
    if spark.catalog.tableExists(table):
        first, last = new.agg(F.min("run_ymd"), F.max("run_ymd")).first()
        record = F.struct("stop_rec_id", "fetched_at")
        held = (spark.table(table).where(F.col("run_ymd").between(first, last))
                .groupBy(*RUN_KEY).agg(F.collect_set(record).alias("_held")))
        known = F.coalesce(F.array_contains("_held", record), F.lit(False))
        new = new.join(held, RUN_KEY, "left").where(~known).select(*stops.columns)
    (new.repartition(buckets, *RUN_KEY).write.mode("append").option("path", path)
     .bucketBy(buckets, *RUN_KEY).sortBy(*RUN_KEY).saveAsTable(table))
    return spark.table(table)


# ------------------------------------------------------------ run functions ---

def run_stored_delay_analysis(spark: SparkSession, tables_dir: str, station: str = DEFAULT_ORIGIN,
                              buckets: int = 0) -> DataFrame:
    """Store the stop records in two deliveries, by landing time, and analyse delays from the store.

    Without ``buckets`` there are as many as the session has shuffle partitions.
    """
    stops = stop_records(spark, tables_dir)
    table, path = f"stops_by_run_{uuid.uuid4().hex}", work_dir(spark, "stops_by_run")
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    first, last = stops.agg(F.min("fetched_at"), F.max("fetched_at")).first()
    if first is not None:
        add_stops(stops.where(F.col("fetched_at") <= ntz_lit(first + (last - first) / 2)), table, path, buckets)
    return delay_analysis(run_plans(spark, tables_dir), add_stops(stops, table, path, buckets), station)
