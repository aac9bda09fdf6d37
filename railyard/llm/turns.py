"""What the jobs on conversations share: turns in order, and digests of ordered rows."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def numbered_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, place, turn, role, text): each conversation's rows counted from 0 in order of turn.

    A null turn comes first; rows of the same turn follow role and text, so
    repeated rows stand side by side. Null roles and texts become empty.
    """
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    return rows.withColumn("place", F.row_number().over(order) - 1).select("conv_id", "place", "turn", "role", "text")


def joined_digests(pieces: DataFrame, key: str, order: str, piece: str | Column, gap: str) -> DataFrame:
    """(key, sha256): lower-case SHA-256 of each key's pieces, in order and with ``gap`` between them.

    A digest has to be read from one end to the other, so a key's rows go
    through one task, but one by one: memory does not grow with their number.
    """
    rows = pieces.select(F.col(key).alias("key"), F.col(order).alias("at"), (
        F.col(piece) if isinstance(piece, str) else piece).alias("piece"))
    kind = rows.schema["key"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, digest = None, None
        for batch in batches:
            done = []
            for now, piece in zip(batch["key"].to_pylist(), batch["piece"].to_pylist()):
                if digest is None or now != key:
                    if digest:
                        done.append((key, digest.hexdigest()))
                    key, digest = now, hashlib.sha256()
                else:
                    digest.update(gap.encode())
                digest.update(piece.encode())
            yield _digest_rows(done, batch.schema.field("key").type)
            last = batch.schema.field("key").type
        if digest:
            yield _digest_rows([(key, digest.hexdigest())], last)
    spread = rows.repartition("key").sortWithinPartitions("key", "at").select("key", "piece")
    return spread.mapInArrow(run, f"key {kind}, sha256 string").withColumnRenamed("key", key)


def _digest_rows(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], kind), pa.array([r[1] for r in rows], pa.string())],
                                      ["key", "sha256"])
