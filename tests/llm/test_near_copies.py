import os
import random
import re

import pytest
import xxhash

from railyard.llm import near_copies
from railyard.llm.components import component_roots
from tests.conftest import tables_dir


def _bits(text, n=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    parts = [" ".join(words[i:i + n]) for i in range(max(1, len(words) - n + 1))]
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _groups(bits):
    """Brute force: compare all pairs, then follow links."""
    left, root = dict(bits), {}
    while left:
        seed = min(left)
        queue, members = [seed], {seed}
        del left[seed]
        while queue:
            at = bits[queue.pop()]
            near = [k for k, v in left.items() if (v ^ at).bit_count() <= 3]
            for k in near:
                del left[k]
            members.update(near)
            queue += near
        root.update(dict.fromkeys(members, min(members)))
    return root


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_documents_against_all_pairs(spark, scale):
    docs = spark.read.parquet(os.path.join(tables_dir(scale), "documents.parquet")).collect()
    bits = {r.doc_id: _bits(r.text) for r in docs}
    want = _groups(bits)
    rows = near_copies.run_near_copy_groups(spark, tables_dir(scale)).collect()
    assert {r.doc_id: r.fingerprint for r in rows} == {k: f"{v:016x}" for k, v in bits.items()}
    assert {r.doc_id: r.component_id for r in rows} == want


def test_odd_rows(spark):
    docs = spark.createDataFrame(
        [(5, None, 1), (2, "", 1), (7, " \n", 1), (3, "One", 1), (4, "one", 1), (9, "É a b c", 1), (None, "one", 1),
         (3, "One", 1), (8, "x " * 50_000, 1)], "doc_id long, text string, bits int")
    rows = near_copies.near_copy_groups(docs).collect()
    assert len(rows) == 9
    got = {(r.doc_id, r.fingerprint): r.component_id for r in rows}
    assert got[5, "0" * 16] == got[7, "0" * 16] == 2
    assert got[4, f"{_bits('one'):016x}"] == 3
    assert near_copies.near_copy_groups(docs.limit(0)).count() == 0


def test_crowded_fingerprints_lose_no_pair(spark, monkeypatch):
    rng = random.Random(5)
    base = [rng.getrandbits(64) for _ in range(3)]
    bits = {b ^ sum(1 << k for k in rng.sample(range(64), rng.randint(0, 4))) for b in base for _ in range(120)}
    want = {(a, b) for a in bits for b in bits if (a ^ b).bit_count() <= 3}
    prints = spark.createDataFrame([(b - (1 << 64) if b >> 63 else b,) for b in bits], "bits long")
    monkeypatch.setattr(near_copies, "MAX_TOGETHER", 16)
    got = {(r.a % (1 << 64), r.b % (1 << 64)) for r in near_copies.close_pairs(prints).collect()}
    assert got == {(a, b) for a, b in want if (a - ((a >> 63) << 64)) < (b - ((b >> 63) << 64))}


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(1, k) for k in range(2, 60)] + [(200, 201), (201, 200), (9, 9)]
    got = {r.node: r.root for r in component_roots(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 100 for i in range(100, 141)}, **{k: 1 for k in range(1, 60)}, 200: 200, 201: 200}
