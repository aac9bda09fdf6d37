"""Near-duplicate documents by SimHash fingerprints, joined on shared bit blocks.

Two 64-bit fingerprints that differ in at most three bits agree on at least
three of any six blocks of bits. So every fingerprint is filed under each
choice of three blocks, only fingerprints filed together are compared, and the
exact bit distance decides. A file that holds too many fingerprints is split
again in the same way over the bits its key leaves open; after three rounds at
most eight bits are open, so no file can hold more than 256 fingerprints and
no pair is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railyard.llm.components import component_roots
from railyard.llm.tables import read_table, save_table, text_slices

MAX_TOGETHER = 256
_BITS = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(np.float64)


def _majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """One fingerprint per run of hashes: each bit as more than half of the run has it."""
    runs = len(counts)
    cell = np.repeat(np.arange(runs) * 2048, counts)[:, None] + np.arange(8) * 256
    cell += hashes.view(np.uint8).reshape(-1, 8)
    seen = np.bincount(cell.ravel(), minlength=runs * 2048).reshape(runs * 8, 256)
    ones = (seen @ _BITS).reshape(runs, 64)
    bits = 2 * ones > counts[:, None]
    return np.packbits(bits, axis=1, bitorder="little").view(np.int64).ravel()


def _fingerprints(shingle_words: int):
    digest = xxhash.xxh64_intdigest

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            out = np.zeros(len(part), np.int64)
            texts = pc.ascii_lower(pc.fill_null(part["text"], "")).cast(pa.binary())
            for first in range(0, len(part), 512):
                hashes, counts, rows = [], [], []
                for row, text in enumerate(texts.slice(first, 512), first):
                    words = text.as_py().split()
                    if not words:
                        continue
                    joined = b" ".join(words)
                    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
                    starts = [0, *ends[:-1].tolist()]
                    stops = (ends - 1)[min(shingle_words, len(words)) - 1:].tolist()
                    hashes += [digest(joined[a:z], 42) for a, z in zip(starts, stops)]
                    counts.append(len(stops))
                    rows.append(row)
                if rows:
                    out[rows] = _majority_bits(np.array(hashes, np.uint64), np.array(counts))
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], part["text_key"], pa.array(out)], ["doc_id", "text_key", "bits"])
    return run


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, text_key, bits): the SimHash of every whole text.

    A-Z are lower-cased, words are what ASCII white space separates, and every
    run of ``shingle_words`` words counts as often as it occurs. Shorter texts
    are one shingle; null, empty and blank texts have all bits zero.
    ``text_key`` tells rows apart that share a doc_id.
    """
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(_fingerprints(shingle_words), f"doc_id {kind}, text_key long, bits long")


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _finer_masks(fixed: int, blocks: int, max_distance: int) -> list[int]:
    """Every way to fix all but ``max_distance`` of ``blocks`` blocks of the bits still open."""
    still_open = [b for b in range(64) if not fixed >> b & 1]
    edges = [len(still_open) * k // blocks for k in range(blocks + 1)]
    block = [sum(1 << b for b in still_open[a:z]) for a, z in zip(edges, edges[1:])]
    return [fixed | sum(kept) for kept in combinations(block, blocks - max_distance)]


def close_pairs(prints: DataFrame, max_distance: int = 3) -> DataFrame:
    """Pairs (a, b), a < b, of different fingerprints at most ``max_distance`` bits apart.

    ``prints`` has one row per different value of ``bits``.
    """
    spark, blocks = prints.sparkSession, 2 * max_distance
    near = f"bit_count(a ^ b) <= {max_distance}"
    finer = {0: _finer_masks(0, blocks, max_distance)}
    filed = prints.select("bits", F.explode(F.array(*[F.lit(_signed(m)) for m in finer[0]])).alias("mask"))
    found = []
    while True:
        filed = filed.withColumn("key", F.expr("bits & mask"))
        files = save_table(filed.groupBy("mask", "key").agg(
            F.count("*").alias("held"), F.min("bits").alias("a"), F.max("bits").alias("b"))
            .filter("held > 1"), "files")
        found.append(files.filter("held = 2").filter(near).select("a", "b"))
        fuller = files.filter("held > 2").select("mask", "key", "held")
        members = save_table(filed.join(fuller, ["mask", "key"]), "filed")
        few = members.filter(F.col("held") <= MAX_TOGETHER)
        found.append(few.select("mask", "key", F.col("bits").alias("a")).join(
            few.select("mask", "key", F.col("bits").alias("b")), ["mask", "key"])
            .filter("a < b").filter(near).select("a", "b"))
        many = members.filter(F.col("held") > MAX_TOGETHER)
        if many.isEmpty():
            break
        # The masks in use are a fixed set: 20, then 400, then 8,000 for three bits.
        used = [m for masks in finer.values() for m in masks]
        finer = {m: _finer_masks(m, blocks, max_distance) for m in dict.fromkeys(used)}
        table = spark.createDataFrame([(_signed(m), _signed(f)) for m, fs in finer.items() for f in fs],
                                      "mask long, finer long")
        filed = many.join(table, "mask").select("bits", F.col("finer").alias("mask")).distinct()
    pairs = found[0]
    for more in found[1:]:
        pairs = pairs.union(more)
    return pairs.distinct()


def _text_of_first(text: str, doc_id: str) -> Column:
    """The text key that goes with the smallest id; where all ids are null, the smallest key."""
    return F.coalesce(F.min_by(text, doc_id), F.min(text))


def near_copy_groups(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """Every document with the group of documents it is linked to by close fingerprints.

    Returns one row per input row: doc_id, text_key, bits, fingerprint (16 hex
    digits), component_id, the smallest doc_id reachable over links, its own
    included, and kept. Equal fingerprints are linked. Null ids are carried but
    never name a group that has another id; an empty table gives an empty
    result. One text of each group is kept, also where several rows have the
    smallest id; rows that repeat both id and text are alike in every column.
    """
    rows = save_table(fingerprints(docs, shingle_words), "fingerprints")
    prints = save_table(rows.groupBy("bits").agg(
        F.min("doc_id").alias("first_id"), _text_of_first("text_key", "doc_id").alias("first_text")), "prints")
    roots = component_roots(close_pairs(prints, max_distance))
    linked = prints.join(roots.withColumnRenamed("node", "bits"), "bits", "left").withColumn(
        "root", F.coalesce("root", "bits"))
    named = linked.groupBy("root").agg(
        F.min("first_id").alias("component_id"), _text_of_first("first_text", "first_id").alias("kept_text"))
    groups = save_table(linked.join(named, "root").select("bits", "component_id", "kept_text"), "groups")
    return rows.join(groups, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id",
        "text_key", (F.col("doc_id").eqNullSafe(F.col("component_id")) & (F.col("text_key") == F.col("kept_text"))).alias("kept"))


def run_near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-copy groups of all documents: three-word shingles, three bits apart at most."""
    return near_copy_groups(read_table(spark, tables_dir, "documents"))
