"""Groups by common shingles against a comparison of all pairs. All texts of the small tests are made up."""

import os
import random

import pytest
from pyspark.sql import functions as F

from railyard.llm import common_shingles as C
from tests.conftest import tables_dir


def _sets(rows, width):
    out = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        out.append(frozenset(tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))) if words else frozenset())
    return out


def _components(rows, width, percent=80):
    """Brute force: every pair, then the smallest id of whatever hangs together."""
    sets, root = _sets(rows, width), list(range(len(rows)))

    def find(k):
        while root[k] != k:
            k = root[k]
        return k
    for a, one in enumerate(sets):
        for b in range(a):
            common = len(one & sets[b])
            if common and 100 * common >= percent * (len(one) + len(sets[b]) - common):
                root[find(a)] = find(b)
    members = {}
    for k in range(len(rows)):
        members.setdefault(find(k), []).append(rows[k][0])
    return [min(members[find(k)]) for k in range(len(rows))], sets


def _check(spark, rows, width):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.component_id, r.n_shingles, r.kept) for r in C.shingle_groups(docs, width).collect()}
    want, sets = _components(rows, width)
    assert got == {r[0]: (c, len(s), c == r[0]) for r, c, s in zip(rows, want, sets)}
    return len(set(want))


@pytest.mark.parametrize("width", [2, 5])
def test_documents_against_all_pairs(spark, width):
    docs = spark.read.parquet(os.path.join(tables_dir("sf0.001"), "documents.parquet"))
    assert _check(spark, [(r.doc_id, r.text) for r in docs.collect()], width) > 1


def test_crowded_lists_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(C, "FEW", 6)
    monkeypatch.setattr(C, "PIVOTS", 2)
    rng, rows = random.Random(3), []
    words = [f"w{k}" for k in range(400)]
    for family in range(3):
        base = rng.choices(words, k=90)
        for _ in range(60):
            text = list(base)
            for at in rng.sample(range(90), rng.randint(0, 9)):
                text[at] = rng.choice(words)
            rows.append((len(rows), " ".join(text)))
    rows += [(len(rows) + k, " ".join(rng.choices(words, k=60))) for k in range(40)]
    assert _check(spark, rows, 2) > 43


def test_loose_members_of_a_family_are_not_compared_with_all_others(spark, monkeypatch):
    monkeypatch.setattr(C, "FEW", 40)
    rng, pairs, save = random.Random(11), [], C.save_table
    base = [f"b{k}" for k in range(150)]
    texts = []
    for k in range(500):
        text = list(base)
        for at in rng.sample(range(150), 4 if k < 350 else 17):  # the last ones are linked with nothing
            text[at] = f"x{rng.randrange(10 ** 6)}"
        texts.append((k, " ".join(text)))

    def counted(df, name):
        saved = save(df, name)
        if name == "pairs":
            pairs.append(saved.count())
        return saved
    monkeypatch.setattr(C, "save_table", counted)
    assert _check(spark, texts, 2) > 100
    assert sum(pairs) < 20 * len(texts)


def test_odd_rows(spark):
    rows = [(5, None, 1), (2, "", 1), (7, " \n", 1), (9, "One", 1), (4, "one", 1), (3, "one two", 1), (6, "É a b", 1),
            (None, "one", 1), (9, "One", 1), (8, "x " * 50_000, 1), (1, "x x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, root int")
    got = C.shingle_groups(docs, 2).collect()
    assert len(got) == len(rows)
    assert {(r.doc_id, r.component_id) for r in got} == {
        (5, 5), (2, 2), (7, 7), (9, 4), (4, 4), (3, 3), (6, 6), (None, 4), (8, 1), (1, 1)}
    assert C.shingle_groups(docs.limit(0)).count() == 0


def test_matches_needed():
    assert C.matches_needed(0.8) == 30
    assert C.matches_needed(1.0) == C.COORDINATES


def test_unrelated_documents_hardly_meet(spark):
    rng = random.Random(5)
    words = [f"w{k}" for k in range(30)]  # few words, so that all texts share some pairs
    docs = spark.createDataFrame([(k, " ".join(rng.choices(words, k=120))) for k in range(300)], "doc_id long, text string")
    sets = C.sketches(docs, 2, 0.8).withColumn("node", F.col("doc_id"))
    assert C.postings(sets).count() < 300
    assert C.postings(sets.union(sets.withColumn("node", F.col("node") + 300))).count() >= 600 * C.bands(0.8)[0]


def test_bands():
    count, width = C.bands(0.8)
    assert (1 - 0.8 ** width) ** count <= 1e-9 and count * width <= C.MOST_COORDINATES
    assert C.bands(1.0)[0] == 1
