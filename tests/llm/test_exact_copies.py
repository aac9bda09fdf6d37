import hashlib
import os
import re
from collections import Counter, defaultdict

import pytest

from railyard.llm import exact_copies
from tests.conftest import tables_dir


def _expected(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    out = []
    for norm, ids in groups.items():
        keep = min((i for i in ids if i is not None), default=None)
        out += [(i, keep, len(ids), i == keep, hashlib.sha256(norm.encode()).hexdigest()) for i in ids]
    return Counter(out)


def _result(df):
    return Counter(tuple(r)[:5] for r in df.collect())


def test_small_blocks_and_odd_rows(spark):
    texts = ["abcdef", "abcdef", "abcdefg", "abcxef", "abc", "", None, " ", "  ", "a b", "a\n\tb", "abcabc",
             "abcabcabc", "abcabcabcabcabc" * 9, "abcabcabcabcabc" * 9, "é漢字" * 7, "\U0001F600é漢" * 7, "def"]
    rows = [(i, t) for i, t in enumerate(texts)] + [(None, "abc"), (None, "lone"), (3, "abcxef")]
    docs = spark.createDataFrame([(i, t, 1, "k") for i, t in rows], "doc_id long, text string, name int, key string")
    for size in (1, 3, 8192):
        assert _result(exact_copies.exact_copy_groups(docs, size)) == _expected(rows)
    assert exact_copies.exact_copy_groups(docs.limit(0)).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_documents(spark, scale):
    docs = spark.read.parquet(os.path.join(tables_dir(scale), "documents.parquet")).select("doc_id", "text")
    got = _result(exact_copies.run_exact_copy_groups(spark, tables_dir(scale)))
    assert got == _expected([tuple(r) for r in docs.collect()])
