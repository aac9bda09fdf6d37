"""Repair of damaged conversations with the fewest and cheapest edits.

A conversation should be an optional system turn and then user and assistant in
turn, ending with the assistant. Its rows are kept, given another role or
deleted, and empty turns are inserted. All ways to do so form a lattice: a node
is the number of rows dealt with and the role that came last. The cheapest way
through it is searched from both ends at once. Once no way can be cheaper than
the best crossing, all crossings of the same cost are known, and the edits that
read least in the alphabet are taken.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railyard.llm.tables import save_table
from railyard.llm.turns import numbered_turns

KEEP, REROLE, DELETE, INSERT = "KRDI"
CHANGE_COST, DELETE_COST, CUT_COST = 3, 4, 3
ROLES = {"u": "user", "a": "assistant"}
#: Which role may follow which; the empty text stands for the start.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
ENDS = ("", "a")
MUST_GO = "x"

Node = tuple[int, str]


def _edits(rows: str, node: Node) -> Iterator[tuple[str, int, Node]]:
    """(edit, cost, next node) of all that can be done at a node."""
    at, last = node
    for role in FOLLOWS[last]:
        if role in ROLES:
            yield INSERT, CHANGE_COST, (at, role)
    if at == len(rows):
        return
    yield DELETE, DELETE_COST, (at + 1, last)
    if rows[at] != MUST_GO:
        extra = CUT_COST if rows[at].isupper() else 0
        for role in FOLLOWS[last]:
            if role == rows[at].lower():
                yield KEEP, extra, (at + 1, role)
            elif role in ROLES:
                yield REROLE, CHANGE_COST + extra, (at + 1, role)


def _edits_to(rows: str, node: Node) -> Iterator[tuple[int, Node]]:
    """(cost, node before) of all that leads to a node."""
    at, last = node
    for before in {(at, q) for q in FOLLOWS} | ({(at - 1, q) for q in FOLLOWS} if at else set()):
        costs = [cost for _, cost, to in _edits(rows, before) if to == node]
        if costs:
            yield min(costs), before


@lru_cache(maxsize=20_000)
def cheapest_edits(rows: str) -> tuple[int, str]:
    """The least cost of a repair and its edits, of equal ones the least text.

    ``rows`` has a letter for each row: the role's initial, upper case when the
    text is cut off, ``?`` for any other role, ``x`` when the row must go.
    """
    start = (0, "")
    costs = {start: 0}, {(len(rows), q): 0 for q in ENDS}
    heaps = [(0, start)], [(0, node) for node in sorted(costs[1])]
    settled, best = (set(), set()), float("inf")
    while heaps[0] and heaps[1] and heaps[0][0][0] + heaps[1][0][0] <= best:
        side = int((heaps[1][0][0], len(settled[1])) < (heaps[0][0][0], len(settled[0])))
        cost, node = heappop(heaps[side])
        if node in settled[side]:
            continue
        settled[side].add(node)
        if node in costs[1 - side]:
            best = min(best, cost + costs[1 - side][node])
        ways = _edits_to(rows, node) if side else ((c, to) for _, c, to in _edits(rows, node))
        for step, to in ways:
            if cost + step < costs[side].get(to, float("inf")):
                costs[side][to] = cost + step
                heappush(heaps[side], (cost + step, to))
    # What is left to pay from each node on a cheapest way: known behind the
    # crossings, and followed back from them to the start.
    left = {node: costs[1][node] for node in settled[1]} | {
        node: costs[1][node] for node in settled[0] if costs[0][node] + costs[1].get(node, best + 1) == best}
    trail = list(left)
    while trail:
        node = trail.pop()
        for step, before in _edits_to(rows, node):
            if before in settled[0] and before not in left and costs[0][before] + step + left[node] == best:
                left[before] = best - costs[0][before]
                trail.append(before)
    edits, front = [], {start}
    while not any(at == len(rows) and last in ENDS and left[at, last] == 0 for at, last in front):
        ahead = defaultdict(set)
        for node in front:
            for edit, cost, to in _edits(rows, node):
                if to in left and left[to] + cost == left[node]:
                    ahead[edit].add(to)
        edits.append(min(ahead))
        front = ahead[edits[-1]]
    return best, "".join(edits)


def repaired_rows(edits: str, initials: str) -> list[tuple[int | None, str | None]]:
    """(place of the row or None, new role or None) of each turn that the edits leave."""
    out, at, last = [], 0, ""
    for edit in edits:
        if edit == DELETE:
            at += 1
            continue
        last = "s" if edit == KEEP and initials[at] == "s" else "a" if last == "u" else "u"
        out.append((None if edit == INSERT else at, None if edit == KEEP else ROLES[last]))
        at += edit != INSERT
    return out


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kept = pa.list_(pa.struct([("place", pa.int32()), ("role", pa.string())]))
    for batch in batches:
        found = []
        for facts in batch["facts"].to_pylist():
            seen, letters, faults = set(), [], {"blank": 0, "duplicate": 0, "truncated": 0}
            for row in facts:
                key = (row["key_a"], row["key_b"])
                fault = ("blank" if row["blank"] else "duplicate" if key in seen
                         else "truncated" if row["cut"] else None)
                seen.add(key)
                if fault:
                    faults[fault] += 1
                letter = row["initial"] if row["initial"] in "sua" and row["initial"] else "?"
                # A cut-off row of an unknown role pays for its cut as well, so it has a letter of its own.
                letters.append(MUST_GO if fault in ("blank", "duplicate") else letter if not fault
                               else "Z" if letter == "?" else letter.upper())
            initials = [row["initial"] for row in facts]
            illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
            cost, audit = cheapest_edits("".join(letters))
            rows = [{"place": p, "role": r} for p, r in repaired_rows(audit, "".join(letters).lower())]
            found.append((*faults.values(), illegal, cost, audit, rows))
        columns = list(zip(*found)) or [()] * 7
        yield pa.RecordBatch.from_arrays(
            [batch["conv_id"], batch["gaps"], *[pa.array(c, pa.int64()) for c in columns[:5]],
             pa.array(columns[5], pa.string()), pa.array(columns[6], kept)],
            ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "turns"])


def repair_plans(places: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the cheapest repair and the turns that this leaves.

    ``places`` is what ``numbered_turns`` returns. gaps: turn numbers missing
    between the first and the last. blank, duplicate (role and text as in an
    earlier row) and truncated (the last visible character ends no sentence)
    count each row's first fault; illegal counts neighbours whose roles may not
    follow each other. audit has one letter for each edit: K keeps a row, R
    gives it another role, D deletes it, I inserts an empty turn.

    Some 40 bytes a turn come together for a conversation, never its texts.
    Conversations without rows give none; an empty table gives none either.
    """
    visible = F.rtrim("text", F.lit(" \t\n\x0b\f\r"))
    facts = F.struct(
        "place", F.left("role", F.lit(1)).alias("initial"), (visible == "").alias("blank"),
        (~F.right(visible, F.lit(1)).isin(".", "!", "?")).alias("cut"),
        F.xxhash64("role", "text").alias("key_a"), F.xxhash64(F.lit(1), "text", "role").alias("key_b"))
    whole = places.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.size(F.collect_set("turn")), F.lit(0)).cast("long").alias("gaps"),
        F.sort_array(F.collect_list(facts)).alias("facts"))
    kind = places.schema["conv_id"].dataType.simpleString()
    return whole.mapInArrow(_repair, f"conv_id {kind}, gaps long, blank long, duplicate long, truncated long, "
                            "illegal long, cost long, audit string, turns array<struct<place int, role string>>")


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repair conversations given as rows of conv_id, turn, role and text.

    Returns the plans of ``repair_plans`` and the repaired conversations:
    (conv_id, place, role, text), counted from 0 in order. Repeated rows are
    duplicates and go; null roles count as unknown, null texts as blank. Other
    columns are not looked at.
    """
    places = save_table(numbered_turns(turns), "turns")
    plans = save_table(repair_plans(places), "repairs")
    left = plans.select("conv_id", F.posexplode("turns").alias("new_place", "turn")).select(
        "conv_id", "new_place", "turn.place", F.col("turn.role").alias("new_role")).alias("n")
    rows = left.join(places.alias("p"), F.expr("n.conv_id <=> p.conv_id and n.place = p.place"), "left").select(
        "n.conv_id", F.col("new_place").alias("place"), F.coalesce("new_role", "role").alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))
    return plans.drop("turns"), rows
