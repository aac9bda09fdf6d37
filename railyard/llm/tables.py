"""Small helpers that the corpus jobs share: working tables and bounded text slices."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from railyard.session import work_dir
from railyard.sources.tables import table_path


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def save_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    Cuts the lineage: a lost executor costs a re-read, not a recomputation,
    and values that depend on row order (generated ids) stay as written.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread_sample(df: DataFrame, rows: int, *columns: str, each: str | None = None) -> DataFrame:
    """About ``rows`` rows of ``df``, the same ones each time, chosen by a hash of ``columns``.

    With ``each``, about as many of every value of that column, which should
    have few values; where there are fewer, all of them.
    """
    place, chosen = F.xxhash64(*columns), F.lit(False)
    for *value, count in df.groupBy(*[each] if each else []).count().filter("count > 0").collect():
        last = (min(rows, count) << 64) // count - (1 << 63) - 1  # hashes spread over all signed 64-bit numbers
        mine = F.col(each).eqNullSafe(F.lit(value[0])) if each else F.lit(True)
        chosen = chosen | (mine & (place <= last))
    return df.filter(chosen)


def joined_bytes(texts: pa.Array, gap: bytes = b"\n") -> tuple[np.ndarray, np.ndarray]:
    """All texts as one run of bytes, ``gap`` after each, and where each one starts."""
    raw = texts.cast(pa.large_binary())
    sizes = pc.binary_length(raw).to_numpy(zero_copy_only=False)
    starts = np.concatenate([[0], np.cumsum(sizes + len(gap))]).astype(np.int64)
    row = pa.LargeListArray.from_arrays(pa.array([0, len(raw)], pa.int64()), raw)
    body = pc.binary_join(row, pa.scalar(gap, pa.large_binary()))[0].as_py() + gap
    return np.frombuffer(body, np.uint8), starts


def drop_rows(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the rows that ``dropped`` names by doc_id and text_key."""
    gone = dropped.select(F.col("doc_id").alias("_gone_id"), F.col("text_key").alias("_gone_text")).distinct()
    same = docs["doc_id"].eqNullSafe(gone["_gone_id"]) & (F.xxhash64(docs["text"]) == gone["_gone_text"])
    return docs.join(gone, same, "left_anti")


def with_field(df: DataFrame, name: str, kind: str) -> StructType:
    """The columns of ``df`` and one more, as a schema of its own."""
    return StructType([*df.schema.fields, *StructType.fromDDL(f"{name} {kind}").fields])


def text_slices(batches: Iterator[pa.RecordBatch], column: str,
                max_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into runs of whole rows of at most ``max_bytes`` of text.

    A single longer text is a slice of its own, so memory follows the longest
    text, not the batch size.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        start = held = 0
        for i, size in enumerate(sizes.tolist()):
            if i > start and held + size > max_bytes:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += size
        if len(batch) > start:
            yield batch.slice(start)
