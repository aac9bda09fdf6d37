import os
import re

import pytest

from railyard.llm import token_counts
from tests.conftest import tables_dir

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def _expected(parts, encoding):
    """Walk the tokens' bytes one by one."""
    owner = [k for k, p in enumerate(parts) for _ in (p or "").encode()]
    counts, at = [0] * len(parts), 0
    for token in encoding.encode_ordinary("".join(p or "" for p in parts)):
        counts[owner[at]] += 1
        at += len(encoding.decode_single_token_bytes(token))
    return counts


def test_parts_of_odd_texts(spark):
    encoding = token_counts.load_encoding(RANKS)[0].words
    parts = [["Title", "body"], ["un", "likely", " é漢", "\U0001F600!"], ["", None, "a"], [], [None], ["x" * 60_000, " y"],
             ["line\n", "\n\n next <|endoftext|>"], ["un", "likely", " é漢", "\U0001F600!"]]
    docs = spark.createDataFrame([(k, p, 1) for k, p in enumerate([*parts, None])], "doc_id long, parts array<string>, row int")
    rows = {r.doc_id: r for r in token_counts.count_part_tokens(docs, "parts", RANKS).collect()}
    assert [rows[k].part_tokens for k in range(len(parts))] == [_expected(p, encoding) for p in parts]
    assert rows[len(parts)].part_tokens is None and rows[0].row == 1
    assert token_counts.count_part_tokens(docs.limit(0), "parts", RANKS).count() == 0


def test_documents(spark):
    encoding = token_counts.load_encoding(RANKS)[0].words
    docs = {r.doc_id: r.text or "" for r in spark.read.parquet(os.path.join(tables_dir("sf0.001"), "documents.parquet")).collect()}
    for r in token_counts.run_token_counts(spark, tables_dir("sf0.001")).collect():
        title, line, body = docs[r.doc_id].partition("\n")
        assert [r.title_tokens, r.body_tokens] == _expected([title + line, body], encoding)
        lines = docs[r.doc_id].split("\n")
        assert r.line_tokens == _expected([*[x + "\n" for x in lines[:-1]], lines[-1]], encoding)
        assert r.n_tokens == len(encoding.encode_ordinary(docs[r.doc_id]))


def test_long_blank_runs_change_no_token(monkeypatch):
    encoding, _ = token_counts.load_encoding(RANKS)
    runs = [" " * 5, "\n" * 4, " \n\t" * 3, "　  ", "\r\n" * 3]
    texts = [a + run + b for run in runs for a in ("", "one", "a.") for b in ("", "two", "!", "7 x" + run)]
    want = [encoding.words.encode(t) for t in texts]
    monkeypatch.setattr(token_counts, "LONG_BLANKS", re.compile(token_counts.LONG_BLANKS.pattern.replace("2048", "2")))
    assert [encoding.encode(t).tolist() for t in texts] == want


@pytest.mark.parametrize("text", ["a" + " " * 2_000_000 + "b", "\n" * 1_100_000, "x" * 2_000_000, "word," * 200_000])
def test_texts_of_one_kind_are_counted(text):
    encoding, sizes = token_counts.load_encoding(RANKS)
    ids = encoding.encode(text)
    assert sizes[ids].sum() == len(text)
    half = len(text) // 2
    assert token_counts.tokens_per_part(text, [half, len(text) - half], encoding, sizes).sum() == len(ids)
