import os

from railyard.llm import language
from railyard.llm.tables import spread_sample
from tests.conftest import tables_dir


def _profiles(spark):
    return language.fit_profiles(spark.read.parquet(os.path.join(tables_dir("sf0.01"), "documents.parquet")))


def test_labelled_documents_not_fitted_on(spark):
    docs = spark.read.parquet(os.path.join(tables_dir("sf0.1"), "documents.parquet")).filter("doc_id >= 1000")
    found = language.identify_languages(language.document_texts(docs), _profiles(spark))
    both = found.join(docs.select("doc_id", "lang"), "doc_id").groupBy((found["language"] == docs["lang"]).alias("same")).count()
    counts = {r.same: r["count"] for r in both.collect()}
    assert counts[True] > 0.99 * sum(counts.values())


def test_rare_languages_are_learned(spark):
    rows = [(k, "the river runs past old houses", "en") for k in range(5000)]  # invented texts
    rows += [(k, "la rivière passe devant les maisons", "fr") for k in range(20)]
    profiles = language.fit_profiles(spark.createDataFrame(rows, "doc_id long, text string, lang string"), fit_rows=20)
    seen = [len(set(row[1:].tolist())) > 1 for row in profiles]
    assert seen == [True, False, True, False, False]  # en, de, fr, es, und


def test_samples_of_very_large_tables_are_not_empty(spark):
    assert 5 < spread_sample(spark.range(30_000_000), 20, "id").count() < 45
    assert spread_sample(spark.range(30), 30, "id").count() == 30 and spread_sample(spark.range(0), 9, "id").count() == 0


def test_evidence_decides_where_text_cannot(spark):
    profiles = _profiles(spark)
    sample = {r.lang: r.text[:400] for r in spark.read.parquet(
        os.path.join(tables_dir("sf0.01"), "documents.parquet")).filter("length(text) > 500").collect()}
    rows = [(f"fr{k}", sample["fr"], None, "news.example.org") for k in range(30)]
    rows += [("host", "on", None, "news.example.org"), ("markup", "in", "de-AT", "x.example.com"),
             ("suffix", "on", None, "y.example.es"), ("clear", sample["en"], "de", "z.example.de"),
             ("none", None, None, None), ("empty", "", "fr", "news.example.org"), ("signs", "12 + 34 = 46", "en", ""),
             ("other", "これは日本語の文章です。かな漢字まじり", None, "k"), ("clear", sample["en"], "de", "z.example.de")]
    texts = spark.createDataFrame([(*r, 1) for r in rows], "name string, text string, declared string, host string, level int")
    got = {r.name: r.language for r in language.identify_languages(texts, profiles).collect()}
    assert {k: got[k] for k in ("host", "markup", "suffix", "clear")} == {
        "host": "fr", "markup": "de", "suffix": "es", "clear": "en"}
    assert {got[k] for k in ("none", "empty", "signs", "other")} == {"und"}
    assert language.identify_languages(texts.limit(0), profiles).count() == 0


def test_pages_and_documents(spark):
    rows = language.run_languages(spark, tables_dir("odd")).collect()
    counts = [spark.read.parquet(os.path.join(tables_dir("odd"), f"{t}.parquet")).count() for t in ("documents", "pages")]
    assert len(rows) == sum(counts)


def test_key_columns_may_have_any_name(spark):
    names = ["fit", "own", "domain", "logs", "told", "prior", "lettered", "posterior"]
    texts = spark.createDataFrame([("The house is on the hill and the river", None, "a.net", *range(8)), (None, None, None, *range(8))],
                                  "text string, declared string, host string, " + ", ".join(f"{n} int" for n in names))
    rows = language.identify_languages(texts, _profiles(spark)).collect()
    assert [[r[n] for n in names[:-1]] for r in rows] == [list(range(7))] * 2
    assert {r.language for r in rows} == {"en", "und"} and all(len(r.posterior) > 1 for r in rows)
