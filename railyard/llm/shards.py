"""Shards of nearly equal bytes by histogram sort.

Documents are ordered by a hash of their content, which shuffles them. The
keys that part the shards are found by counting exact bytes below candidate
keys, first over the whole key range, then ever finer around each boundary
that is not yet close enough. Only then do the texts move, once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railyard.llm.tables import read_table, save_table

SHARDS = 24
TOLERANCE = 0.0005
#: Bytes of text that are sorted together; a task holds two such cells on average.
CELL_BYTES = 16 << 20
_STEP_BITS = 8
_COPIES_AT_ONCE = 1 << 16


def _size(text: str) -> Column:
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 8


def splitters(sizes: DataFrame, shards: int, tolerance: float = TOLERANCE) -> list[int]:
    """The first key of each shard but the first, from rows of (key, size).

    A boundary is settled when the bytes below it are within ``tolerance`` of a
    shard's share, or when only a single key is left to move. Each pass brings
    at most 256 counts per open boundary to the driver.
    """
    total = sizes.agg(F.sum("size")).first()[0] or 0
    slack = tolerance * total / shards
    settled: dict[int, int] = {}
    # Boundary number -> (prefix that holds it, bytes below that prefix)
    still_open = {k: (None, 0) for k in range(1, shards)}
    shift = 64
    while still_open and total:
        shift -= _STEP_BITS
        inside = sizes
        if shift < 64 - _STEP_BITS:
            prefixes = sorted({p for p, _ in still_open.values()})
            inside = sizes.filter(F.shiftright("key", shift + _STEP_BITS).isin(prefixes))
        counts = sorted(inside.groupBy(F.shiftright("key", shift).alias("prefix")).agg(F.sum("size")).collect())
        for k, (within, below) in list(still_open.items()):
            target = total * k / shards
            for prefix, held in counts:
                if within is not None and prefix >> _STEP_BITS != within:
                    continue
                if below + held >= target:
                    break
                below += held
            if min(target - below, below + held - target) <= slack or shift == 0:
                after = target - below > below + held - target
                settled[k] = (prefix + after) << shift
                del still_open[k]
            else:
                still_open[k] = (prefix, below)
    return [settled[k] for k in sorted(settled)]


def heavy_copies(sizes: DataFrame, most: float) -> list[int]:
    """Keys of repeated rows that weigh more than ``most`` bytes together; at most all bytes / ``most`` of them."""
    groups = sizes.groupBy("key").agg(F.sum("size").alias("held"), F.count("*").alias("copies"))
    return [r.key for r in groups.filter((F.col("copies") > 1) & (F.col("held") > most)).select("key").collect()]


def copies_apart(rows: DataFrame, heavy: list[int]) -> DataFrame:
    """``rows`` with a key of its own for every copy of the ``heavy`` ones.

    Equal rows are interchangeable: they are counted before they move, and
    written out again from their number, in parts that many tasks share.
    """
    if not heavy:
        return rows
    among = F.col("key").isin(heavy)
    counted = rows.filter(among).groupBy(*rows.columns).agg(F.count("*").alias("_copies"))
    parts = counted.withColumn("_from", F.explode(F.sequence(F.lit(1).cast("long"), "_copies", F.lit(_COPIES_AT_ONCE).cast("long"))))
    last = F.least("_copies", F.col("_from") + _COPIES_AT_ONCE - 1)
    copies = parts.repartition("key", "_from").withColumn("_copy", F.explode(F.sequence("_from", last)))
    return rows.filter(~among).union(copies.withColumn("key", F.xxhash64("key", "_copy")).select(*rows.columns))


def shard(docs: DataFrame, shards: int = SHARDS, tolerance: float = TOLERANCE,
          cell_bytes: int = CELL_BYTES) -> DataFrame:
    """``docs`` with shard (from 0) and slot, its gapless position in the shard.

    A document counts as its UTF-8 bytes and eight more, so null and empty
    texts weigh something. The order within and across shards is that of a hash
    of the whole row: the same rows give the same shards, however they are
    partitioned. Copies of a row are spread over the shards where they weigh
    more together than the tolerance allows. Columns named shard or slot are
    replaced. No rows give no rows.
    """
    docs = docs.drop("shard", "slot")
    key = F.xxhash64(*[docs[c] for c in docs.columns]).alias("key")
    sizes = save_table(docs.select(key, _size("text").alias("size")), "sizes")
    total = sizes.agg(F.sum("size")).first()[0] or 0
    heavy = heavy_copies(sizes, tolerance * total / shards)
    if heavy:
        sizes = save_table(copies_apart(sizes, heavy), "sizes")
    rows = copies_apart(docs.select(F.struct("*").alias("row"), key), heavy)
    starts = [s for s in splitters(sizes, shards, tolerance) if s < 1 << 63]
    number = sum(((F.col("key") >= F.lit(s)).cast("int") for s in starts), F.lit(0))
    bits = max(_STEP_BITS, (total // cell_bytes).bit_length())
    cell = F.shiftright("key", 64 - bits)

    counts = sizes.groupBy(number.alias("shard"), cell.alias("cell")).agg(F.count("*").alias("held"))
    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = save_table(counts.select("shard", "cell", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("first")), "cells")
    place = F.row_number().over(Window.partitionBy("shard", "cell").orderBy("key"))
    placed = (rows.withColumns({"shard": number, "cell": cell})
              .repartition(shards + total // (2 * cell_bytes), "shard", "cell").withColumn("place", place))
    return (placed.join(cells, ["shard", "cell"])
            .select("row.*", "shard", (F.col("first") + F.col("place") - 1).alias("slot")))


def run_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes."""
    placed = shard(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return placed.select("doc_id", _size("text").alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
                         F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
