"""The stages of the corpus pipeline on small rows made up for these tests."""

import hashlib
import os
import random

import numpy as np

import corpus_pipeline
from railyard.llm import bpe
from tests.conftest import tables_dir

SCHEMA = "doc_id long, text string, lang string, source string, name int"
WORDS = ("the river runs past old houses while people walk their dogs and talk about weather work "
         "food music travel history science gardens markets trains bridges letters and long winter evenings").split()


def _text(seed, words=120):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(words))


def _ids(df):
    return sorted((r.doc_id for r in df.collect()), key=str)


def test_one_row_stays_of_equal_texts(spark):
    a, b, c = _text(1), _text(2), _text(3)
    rows = [(1, a), (2, a), (2, a), (3, b), (3, b.replace(" ", "  ")), (4, b), (None, c), (None, c), (None, c + " "),
            (5, None), (6, ""), (7, _text(4))]
    docs = spark.createDataFrame([(i, t, "en", "s", 1) for i, t in rows], SCHEMA)
    kept = corpus_pipeline.keep_first_copies(spark, docs, "")
    assert kept.columns == docs.columns
    assert _ids(kept) == [1, 3, 5, 7, None, None]  # c alone and c with a space at its end are two texts
    assert corpus_pipeline.keep_first_copies(spark, docs.limit(0), "").count() == 0


def test_one_row_stays_of_near_copies(spark):
    long = _text(5, 3000)
    rows = [(1, long), (1, long + " end"), (2, long + " other"), (None, long + " third"), (3, _text(6, 3000))]
    docs = spark.createDataFrame([(i, t, None, None, 1) for i, t in rows], SCHEMA)
    kept = corpus_pipeline.keep_one_near_copy(spark, docs, "")
    assert kept.columns == docs.columns
    assert _ids(kept) == [1, 3]
    assert corpus_pipeline.keep_one_near_copy(spark, docs.limit(0), "").count() == 0


def test_passages_of_the_benchmark_go(spark, tmp_path):
    passage = _text(7, 40)
    spark.createDataFrame([("q1", passage), (None, None), ("q2", "")], "item_id string, text string") \
        .write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [(1, passage), (2, _text(8) + " " + passage), (3, _text(9)), (None, None), (4, "")]
    docs = spark.createDataFrame([(i, t, None, None, 1) for i, t in rows], SCHEMA)
    assert _ids(corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path))) == [3, 4, None]


def test_token_ids_and_digest_of_the_decoded_text(spark):
    texts = [_text(10), _text(10), "", None, _text(11, 6000)]
    docs = spark.createDataFrame([(i, t, "en", "s", 1) for i, t in enumerate(texts)], SCHEMA)
    tokenizer = bpe.load_tokenizer(bpe.default_tokenizer())
    rows = corpus_pipeline.encode_texts(spark, docs, "").collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = tokenizer.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.token_ids, "<u4").tolist() == ids and row.n_tokens == len(ids)
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        assert row.decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()
    assert corpus_pipeline.encode_texts(spark, docs.limit(0), "").count() == 0


def test_encoding_and_decoding_take_turns(spark):
    docs = spark.createDataFrame([(1, _text(12), "en", "s", 1)], SCHEMA)
    plan = corpus_pipeline.encode_texts(spark, docs, "")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("MapInArrow") == 1  # two in one stage would hold twice as many Python processes


def test_documents_in_no_known_language_go(spark):
    rows = [(k, _text(20 + k), "en", "s", 1) for k in range(40)] + [(90, "0101 7788 ## 99", None, "t", 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns and _ids(kept) == sorted(range(40), key=str)
    assert corpus_pipeline.keep_known_languages(spark, docs.limit(0), "").count() == 0


def test_all_stages_on_odd_tables(spark):
    tables = tables_dir("odd")
    given = spark.read.parquet(os.path.join(tables, "documents.parquet"))
    out = corpus_pipeline.run(spark, tables)
    assert 0 < out.count() < given.count()
    assert out.filter("n_tokens = 0 or token_ids is null").isEmpty()
