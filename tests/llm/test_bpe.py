import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest

from railyard.llm import bpe
from tests.conftest import tables_dir

# Invented fragments that stress white space, accents, contractions, byte
# tokens and special tokens; no real text.
PIECES = ["abcdefgh", "abcéüñ'ß", "'s't!?.,<|>", "漢字かなカナ한글", "éạ̈o", "0123abc",
          "\U0001F600\U0001F468‍", "<|endoftext|>", "İΣς", " \n\t  ", "가각"]


@pytest.fixture(scope="module")
def tokenizer():
    return bpe.load_tokenizer(bpe.default_tokenizer())


def _texts(n, longest):
    rng = random.Random(7)
    for _ in range(n):
        pool = rng.sample(PIECES, rng.randint(1, 4))
        yield "".join(rng.choice(pool) if rng.random() < 0.03 else rng.choice(rng.choice(pool))
                      for _ in range(rng.randint(0, longest)))


def test_tree_and_word_encoding_equal_the_library(tokenizer):
    by_word, by_tree = bpe._Words(tokenizer, 1000), bpe._Words(tokenizer, 2)
    for text in _texts(600, 500):
        want = tokenizer.encode(text, add_special_tokens=False).ids
        assert bpe.encode_long(tokenizer, text, 16) == want
        for words in (by_word, by_tree):
            packed = bpe.pack_ids(pa.array([text, None]), words).to_pylist()
            assert np.frombuffer(packed[0], "<u4").tolist() == want and packed[1] == b""


def test_long_unsplit_text(tokenizer):
    rng = random.Random(3)
    text = "".join(rng.choice("abcdefghijklmnop") for _ in range(50_000))
    assert bpe.encode_long(tokenizer, text) == tokenizer.encode(text, add_special_tokens=False).ids


def test_long_documents_are_trees(spark, tokenizer, monkeypatch):
    leaf = 16_384
    texts = [r.text for r in spark.read.parquet(os.path.join(tables_dir("sf0.01"), "documents.parquet")).collect()
             if r.text and len(r.text) > leaf]
    joined = "\n\n".join(texts)
    monkeypatch.setattr(bpe, "TREE_LEAVES", 4)
    packed = bpe.pack_ids(pa.array([*texts, joined]), bpe._Words(tokenizer, leaf)).to_pylist()
    assert texts and len(list(bpe._stretches(joined, 4 * leaf))) > 1
    for text, ids in zip([*texts, joined], packed):
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_documents_round_trip(spark, tokenizer):
    texts = [None, "", " \n ", "a" * 30_000, "The cat. The  cat!", "The cat. The  cat!", *_texts(20, 300)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)],
                                 "doc_id long, text string, token_ids string")
    rows = bpe.decode(bpe.encode(docs, bpe.default_tokenizer()), bpe.default_tokenizer()).collect()
    assert len(rows) == len(texts)
    for row in rows:
        want = tokenizer.encode(row.text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.token_ids, "<u4").tolist() == want
        assert row.decoded == tokenizer.decode(want, skip_special_tokens=False)
    assert bpe.encode(docs.limit(0), bpe.default_tokenizer()).count() == 0


def test_digests_of_documents(spark, tokenizer):
    for scale in ("sf0.001", "odd"):
        texts = {r.doc_id: r.text for r in
                 spark.read.parquet(os.path.join(tables_dir(scale), "documents.parquet")).collect()}
        rows = bpe.run_encoded_documents(spark, tables_dir(scale)).collect()
        for row in rows[:300]:
            ids = tokenizer.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
            if scale == "odd" and row.n_tokens != len(ids):
                continue  # ids repeat there with different texts
            assert row.n_tokens == len(ids)
            assert row.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
            decoded = tokenizer.decode(ids, skip_special_tokens=False)
            assert row.decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()
