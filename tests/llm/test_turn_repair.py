"""Cheapest repairs against a table of all ways. The conversations are damaged on purpose and made up."""

import itertools

from railyard.llm import turn_repair as R

STEPS = {"": "su", "s": "u", "u": "a", "a": "u"}


def _all_ways(rows):
    """The least (cost, edits) from every node, last rows first, until nothing gets better."""
    best = {}
    for at in range(len(rows), -1, -1):
        for last in STEPS:
            best[at, last] = (0, "") if at == len(rows) and last in ("", "a") else (10 ** 9, "")
        changed = True
        while changed:
            changed = False
            for last in STEPS:
                ways = [(3, "I", (at, q)) for q in STEPS[last] if q != "s"]
                if at < len(rows):
                    ways.append((4, "D", (at + 1, last)))
                    if rows[at] != "x":
                        cut = 3 * rows[at].isupper()
                        ways += [(cut, "K", (at + 1, q)) for q in STEPS[last] if q == rows[at].lower()]
                        ways += [(3 + cut, "R", (at + 1, q)) for q in STEPS[last] if q != "s"]
                least = min([best[at, last], *[(cost + best[to][0], edit + best[to][1]) for cost, edit, to in ways]])
                changed |= least != best[at, last]
                best[at, last] = least
    return best[0, ""]


def test_every_short_conversation():
    for length in range(5):
        for rows in map("".join, itertools.product("suaxSUAZ?", repeat=length)):
            assert R.cheapest_edits(rows) == _all_ways(rows), rows


def test_long_conversation():
    rows = "uauxsuUa?" * 300
    assert R.cheapest_edits(rows) == _all_ways(rows)


def test_odd_conversations(spark):
    rows = [(1, 0, "system", "Be brief."), (1, 1, "user", "Hello?"), (1, 3, "assistant", "Hi."), (1, 3, "assistant", "Hi."),
            (2, 0, "user", None), (2, None, None, "Yes."), (3, 5, "assistant", "It ends in the mid"), (None, 0, "user", "Why?"),
            (4, None, "user", " \n")]
    turns = spark.createDataFrame([(*r, 1) for r in rows], "conv_id long, turn long, role string, text string, place int")
    plans, repaired = R.repair_conversations(turns)
    got = {r.conv_id: tuple(r)[1:] for r in plans.collect()}
    # gaps, blank, duplicate, truncated, illegal, cost, audit
    assert got == {1: (1, 0, 1, 0, 1, 4, "KKKD"), 2: (0, 1, 0, 0, 1, 8, "DD"),
                   3: (0, 0, 0, 1, 0, 4, "D"), None: (0, 0, 0, 0, 0, 3, "KI"), 4: (0, 1, 0, 0, 0, 4, "D")}
    texts = {}
    for r in repaired.orderBy("conv_id", "place").collect():
        texts.setdefault(r.conv_id, []).append((r.role, r.text))
    assert texts[1] == [("system", "Be brief."), ("user", "Hello?"), ("assistant", "Hi.")]
    assert texts[None] == [("user", "Why?"), ("assistant", "")]
    assert 3 not in texts
    assert R.repair_conversations(turns.limit(0))[0].count() == 0
