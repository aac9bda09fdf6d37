"""Exact duplicate documents by deterministic block naming.

Texts are cut into blocks of fixed length. The different blocks are sorted and
numbered; then adjacent pairs of numbers are sorted and numbered, and so on,
until each text is a single number. Two texts of equally many blocks end with
the same number exactly when they are equal, so no hash decides.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railyard.llm.tables import read_table, save_table

BLOCK_CHARS = 8192


def one_space(text: str = "text") -> Column:
    """The text with every run of ASCII white space as one space; null as empty."""
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _blocks(block_chars: int) -> Column:
    text = F.col("norm")
    return F.when(F.length(text) <= block_chars, F.array(text)).otherwise(
        F.regexp_extract_all(text, F.lit(f"(?s).{{1,{block_chars}}}"), F.lit(0)))


def _key(block: Column, salt: int) -> Column:
    return F.struct(F.xxhash64(F.lit(2 * salt), block).alias("a"),
                    F.xxhash64(F.lit(2 * salt + 1), block).alias("b"))


def _numbered(values: DataFrame, name: str) -> DataFrame:
    """The different rows of ``values``, sorted, each with a whole number of its own."""
    return save_table(values.distinct().sortWithinPartitions(*values.columns).withColumn(
        "name", F.monotonically_increasing_id()).drop("block"), name)


def _name_blocks(docs: DataFrame, block_chars: int) -> tuple[DataFrame, DataFrame]:
    """(row, doc_id, ..., keys) for every text, and (key, name) for every different block.

    Blocks find their numbers by a 128-bit key, which spares moving the texts
    once more. Should two different blocks have the same key, all keys are
    made anew with another salt.
    """
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), one_space().alias("norm"))
    for salt in count():
        blocks = texts.select(F.explode(_blocks(block_chars)).alias("block"))
        names = _numbered(blocks.select(_key(F.col("block"), salt).alias("key"), "block"), "blocks")
        if names.groupBy("key").count().filter("count > 1").isEmpty():
            break
    rows = texts.select("doc_id", "text_key", F.sha2("norm", 256).alias("text_sha256"),
                        F.transform(_blocks(block_chars), lambda b: _key(b, salt)).alias("keys"))
    return save_table(rows.withColumn("row", F.monotonically_increasing_id()), "texts"), names


def _name_texts(rows: DataFrame, names: DataFrame) -> DataFrame:
    """(row, depth, name): equal texts, and only they, agree on depth and name."""
    cells = rows.select("row", F.size("keys").alias("left"), F.posexplode("keys").alias("pos", "key"))
    cells = cells.join(names, "key").select("row", "left", "pos", "name")
    most = rows.agg(F.max(F.size("keys"))).first()[0] or 0
    if most > 1:
        cells = save_table(cells, "cells")
    named = cells.filter("left = 1").select("row", F.lit(0).alias("depth"), "name")
    depth = 0
    while most > 1:
        depth += 1
        most = (most + 1) // 2
        pairs = save_table(cells.filter("left > 1").groupBy(
            "row", F.expr("int((left + 1) / 2)").alias("left"), F.expr("int(pos / 2)").alias("pos")).agg(
            F.min(F.expr("if(pos % 2 = 0, name, null)")).alias("first"),
            F.coalesce(F.min(F.expr("if(pos % 2 = 1, name, null)")), F.lit(-1)).alias("second")), "pairs")
        numbers = _numbered(pairs.select("first", "second"), "names")
        cells = save_table(pairs.join(numbers, ["first", "second"]).select("row", "left", "pos", "name"), "cells")
        named = named.union(cells.filter("left = 1").select("row", F.lit(depth), "name"))
    return named


def exact_copy_groups(docs: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Every document with the copy of its text that stays.

    ``docs`` has doc_id and text; texts are equal when they agree after each
    run of ASCII white space became one space, and a null text is empty.
    Returns one row per input row: doc_id, keep_id (the smallest doc_id of the
    equal texts), group_size, kept, text_sha256 (of the normalised text) and
    text_key, which tells rows apart that share a doc_id. Rows that repeat both
    id and text are alike in every column, so all of them are marked kept or
    none. Null ids never win over other ids. An empty table gives no rows.
    """
    rows, names = _name_blocks(docs, block_chars)
    named = save_table(rows.drop("keys").join(_name_texts(rows, names), "row"), "named")
    copies = save_table(named.groupBy("depth", "name").agg(
        F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")).filter("group_size > 1"), "copies")
    keep_id = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return named.join(copies, ["depth", "name"], "left").select(
        "doc_id", keep_id.alias("keep_id"), F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"), "text_sha256", "text_key")


def run_exact_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact copies among all documents."""
    return exact_copy_groups(read_table(spark, tables_dir, "documents"))
