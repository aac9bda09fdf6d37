import os
import random
import re
import time

import numpy as np
import pytest

from railyard.llm.decontaminate import BenchmarkBlock, benchmark_hits, hashed_words
from tests.conftest import tables_dir


def _words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _expected(docs, items):
    windows = {}
    for item_id, text in items:
        words = _words(text)
        n = min(13, len(words))
        for i in range(len(words) - n + 1 if n else 0):
            windows.setdefault(n, {}).setdefault(tuple(words[i:i + n]), set()).add(item_id)
    out = {}
    for doc_id, text in docs:
        words, hit, found = _words(text), set(), set()
        for n, known in windows.items():
            for i in range(len(words) - n + 1):
                if tuple(words[i:i + n]) in known:
                    hit.update(range(i, i + n))
                    found |= known[tuple(words[i:i + n])]
        out[doc_id] = (len(words), len(hit), sorted(map(str, found - {None})), bool(hit) and 20 * len(hit) >= len(words))
    return out


def _result(df):
    return {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in df.collect()}


def test_invented_passages(spark):
    rng = random.Random(2)
    few = ["the", "of", "é", "x1", "an"]
    items = [(k, " ".join(rng.choice(few) for _ in range(n))) for k, n in enumerate([13, 40, 14, 12, 1, 3, 0, 60])]
    items += [(20, None), (None, "zz yy xx ww"), (21, items[0][1]), (21, "Repeated-word! repeated WORD")]
    docs = []
    for k in range(150):
        words = [rng.choice(few + ["q", "w"]) for _ in range(rng.randint(0, 80))]
        source = _words(rng.choice(items)[1])
        a = rng.randint(0, max(0, len(source) - 5))
        docs.append((k, ", ".join(words[:20] + source[a:a + rng.randint(5, 40)] + words[20:]).upper()))
    docs += [(900, None), (901, ""), (902, "... zz yy. xx WW"), (903, "plain " * 30_000 + items[1][1])]
    table = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, spans int")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    want = _expected(docs, items)
    assert _result(benchmark_hits(table, benchmark)) == want
    assert _result(benchmark_hits(table, benchmark, block_bytes=150)) == want  # several passes
    assert benchmark_hits(table.limit(0), benchmark).count() == 0
    assert not any(r[1] for r in _result(benchmark_hits(table, benchmark.limit(0))).values())


def test_repeated_words_take_linear_time():
    block = BenchmarkBlock([("long", "word " * 400), ("pair", "one two " * 30)])
    body = np.frombuffer(b"word " * 1_000_000 + b"one two " * 20 + b"\n", np.uint8)
    starts, ends, words = hashed_words(body)
    begun = time.process_time()
    hit, met = block.shared(body, starts, ends, words, np.zeros(len(words), np.int64))
    assert time.process_time() - begun < 20  # comparing all pairs of places would take a quarter of an hour
    assert hit.all() and met == {0: {0, 1}}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_documents(spark, scale):
    docs, items = (spark.read.parquet(os.path.join(tables_dir(scale), f"{t}.parquet")) for t in ("documents", "benchmark"))
    docs = docs.select("doc_id", "text").dropDuplicates(["doc_id"]).cache()
    assert _result(benchmark_hits(docs, items)) == _expected(
        [tuple(r) for r in docs.collect()], [tuple(r) for r in items.select("item_id", "text").collect()])
