"""A prefix trie over conversations: who shares how much of a beginning with whom.

Conversations are first grouped by blocks of several turns, each block named by
a digest of everything up to its end. Where all that goes on from a block goes
on alike, the turns of the next block are nodes with the same members, and
nothing more has to be counted. Only where conversations part within a block
are its turns looked at one by one, and then once for each different block, not
for each conversation.

What is summed over subtrees follows the conversations too: a node belongs to
its smallest member, whose nodes lie one below the other, so that each one
hands its sums up along its own path and no level waits for the one below.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railyard.llm.tables import save_table
from railyard.llm.turns import joined_digests

BLOCK_TURNS = 4
IDS_TOGETHER = 4096
ROOT = b"\0" * 16


def turn_blocks(turns: DataFrame, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """Each conversation's blocks: conv_id, depth and before (turns and digest up to the block),
    after (digest up to its end), keys and chars (digest up to each turn, and its length), ends (whether
    it is the conversation's last).

    Conversations are read row by row, so a long one takes no more memory than
    a short one.
    """
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text")
    kind = rows.schema["conv_id"].dataType.simpleString()
    names = ["conv_id", "depth", "before", "after", "keys", "chars", "ends"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv = before = last = None
        depth, keys, chars, done = 0, [], [], []

        def close(ends: bool) -> None:
            if keys:
                done.append((conv, depth, before, keys[-1], keys, chars, ends))

        def flush(kind: pa.DataType) -> pa.RecordBatch:
            columns = list(zip(*done)) or [()] * len(names)
            kinds = [kind, pa.int64(), pa.binary(), pa.binary(), pa.list_(pa.binary()), pa.list_(pa.int64()), pa.bool_()]
            done.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)
        for batch in batches:
            for now, role, text in zip(*[batch[c].to_pylist() for c in ("conv_id", "role", "text")]):
                if before is None or now != conv:
                    close(True)
                    conv, depth, before, keys, chars = now, 0, ROOT, [], []
                elif len(keys) == block_turns:
                    close(False)
                    depth, before, keys, chars = depth + len(keys), keys[-1], [], []
                turn = hashlib.blake2b(keys[-1] if keys else before, digest_size=16)
                turn.update(b"%d:" % len(role) + role.encode() + text.encode())
                keys.append(turn.digest())
                chars.append(len(text))
            last = batch["conv_id"].type
            yield flush(last)
        if before is not None:
            close(True)
            yield flush(last)
    return rows.select("conv_id", "role", "text").mapInArrow(
        run, f"conv_id {kind}, depth long, before binary, after binary, keys array<binary>, chars array<long>, ends boolean")


def _one_by_one(blocks: DataFrame) -> DataFrame:
    """(key, parent, depth, chars, n_convs, conv_id) of every turn of the given blocks."""
    turn = blocks.select("before", "keys", "depth", "n_convs", "conv_id", F.posexplode(F.arrays_zip("keys", "chars")))
    return turn.select("col.keys", F.expr("if(pos = 0, before, keys[pos - 1])").alias("parent"),
                       (F.col("depth") + F.col("pos") + 1).alias("depth"), "col.chars", "n_convs", "conv_id") \
        .withColumnRenamed("keys", "key")


def trie_nodes(blocks: DataFrame) -> DataFrame:
    """(key, parent, depth, chars, n_convs, conv_id) of every node but the root; conv_id is the smallest member."""
    met = save_table(blocks.groupBy("after").agg(
        F.any_value("before").alias("before"), F.any_value("depth").alias("depth"), F.any_value("keys").alias("keys"),
        F.any_value("chars").alias("chars"), F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id")), "met")
    only = met.groupBy("before").agg(F.min("after").alias("after"), F.max("after").alias("other")).filter("after = other")
    met = met.join(only.select("after", F.lit(True).alias("alone")), "after", "left")
    parted = _one_by_one(met.filter("alone is null")).groupBy("key").agg(
        F.min("parent").alias("parent"), F.min("depth").alias("depth"), F.min("chars").alias("chars"),
        F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id"))
    return save_table(_one_by_one(met.filter("alone")).unionByName(parted), "nodes")


def _subtree_sums(blocks: DataFrame, nodes: DataFrame, leaves: DataFrame) -> DataFrame:
    """(key, n_leaves, saved_tokens) of every node, the root included."""
    below = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    own = nodes.join(leaves, "key", "left").select(
        "key", "conv_id", "depth", F.sum((F.col("n_convs") - 1) * F.col("chars")).over(below).alias("saved"),
        F.max(F.coalesce("leaf", F.lit(0))).over(below).alias("leaf"))
    own = save_table(own, "own")
    # Above its own nodes, a conversation hands on what all of them come to.
    handed = own.groupBy("conv_id").agg(F.min("depth").alias("first"), F.max("saved").alias("saved"), F.max("leaf").alias("leaf"))
    path = blocks.join(handed.filter("saved > 0 or leaf > 0"), "conv_id").filter("depth < first - 1")
    above = path.select(F.explode(F.expr("slice(keys, 1, int(least(size(keys), first - 1 - depth)))")).alias("key"), "saved", "leaf")
    root = handed.select(F.lit(ROOT).alias("key"), "saved", "leaf")
    parts = own.select("key", "saved", "leaf").union(above).union(root)
    return parts.groupBy("key").agg(F.sum("leaf").cast("long").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))


def _ends(blocks: DataFrame, turnless: DataFrame) -> DataFrame:
    """(key, ends_sha256): digest of the sorted ids of the conversations that end at a node."""
    last = blocks.filter("ends").select("conv_id", F.col("after").alias("key")).union(
        turnless.select("conv_id", F.lit(ROOT)))
    some = last.groupBy("key", F.floor(F.col("conv_id") / IDS_TOGETHER).alias("part")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    return joined_digests(some, "key", "part", "ids", ",").withColumnRenamed("sha256", "ends_sha256")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None,
                      block_turns: int = BLOCK_TURNS) -> DataFrame:
    """The prefix trie of conversations given as rows of conv_id, turn, role and text.

    A node is a different sequence of first turns (role and text), its members
    the conversations that begin with it; the root is the empty sequence. One
    row per node: conv_id (smallest member), depth, parent_conv_id (null for
    the root), n_convs, n_children, n_leaves (childless nodes in the subtree,
    itself included), saved_tokens (code points of last turns in the subtree
    that need not be kept once more for each further member) and ends_sha256
    (of the members that end there, comma-joined in order).

    ``conversations`` may list ids by conv_id that have no turns; they are
    members of the root. A null turn comes first, null roles and texts are
    empty, rows of the same turn follow role and text and repeated ones count.
    Rows with a null conv_id are one conversation. Without any conversation
    there is no node. Other columns are not looked at.
    """
    blocks = save_table(turn_blocks(turns, block_turns), "blocks")
    heads = blocks.filter("depth = 0").select("conv_id")
    given = heads.limit(0) if conversations is None else conversations.select("conv_id").distinct()
    turnless = save_table(given.join(heads, "conv_id", "left_anti"), "turnless")
    nodes = trie_nodes(blocks)
    root = heads.union(turnless).agg(
        F.lit(ROOT).alias("key"), F.lit(None).cast("binary").alias("parent"), F.lit(0).cast("long").alias("depth"),
        F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id")).filter("n_convs > 0")
    every = save_table(nodes.drop("chars").unionByName(root), "every")
    children = every.groupBy(F.col("parent").alias("key")).agg(F.count("*").alias("n_children"))
    leaves = every.join(children, "key", "left_anti").select("key", F.lit(1).alias("leaf"))
    return (every.join(children, "key", "left").join(_subtree_sums(blocks, nodes, leaves), "key", "left")
            .join(_ends(blocks, turnless), "key", "left")
            .join(every.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id")), "parent", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
                    F.coalesce("n_leaves", F.lit(1)).alias("n_leaves"), F.coalesce("saved_tokens", F.lit(0)).alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
