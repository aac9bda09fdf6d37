import os
import random
import re

import pytest

from railyard.llm import licences
from tests.conftest import tables_dir

PHRASES = {("mit", "license"): "mit", ("apache", "license"): "apache", ("general", "public", "license"): "gpl"}


def _expected(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    at = [(i, label) for p, label in PHRASES.items() for i in range(len(words)) if tuple(words[i:i + len(p)]) == p]
    places = [i for i, _ in at]
    return len(words), len(at), min(places, default=None), max(places, default=None), ",".join(sorted({x for _, x in at}))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_mentions_in_documents(spark, scale):
    docs = spark.read.parquet(os.path.join(tables_dir(scale), "documents.parquet"))
    want = sorted(str((r.doc_id, *_expected(r.text))) for r in docs.collect())
    rows = licences.run_licences(spark, tables_dir(scale)).collect()
    assert sorted(str(tuple(r)[:6]) for r in rows) == want
    assert all(set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1 for r in rows)


def test_notices_and_odd_texts(spark):
    bsd = "Redistribution and use in source and binary forms, with or without modification, are permitted provided"
    texts = {1: bsd, 2: "MIT License, mit\nlicense! The MIT-License", 3: "mit mit public license general license", 4: None,
             5: "", 6: "binary forms and source in use", 7: "Licensed under CC BY-NC 4.0.", 8: "mit license " * 20_000,
             9: "general public license", 10: "general public", 11: "forms\n" + bsd}
    docs = spark.createDataFrame([(k, t, 0, 0) for k, t in texts.items()], "doc_id long, text string, words int, rare int")
    rows = {r.doc_id: r for r in licences.find_licences(docs).collect()}
    assert rows[1].notices == rows[11].notices == ["bsd"] and rows[7].notices == ["cc-by-nc"]
    assert [m.word for m in rows[2].mentions] == [0, 2, 5] and len(rows[8].mentions) == 20_000
    assert not rows[3].mentions and not rows[6].notices and rows[4].n_words == rows[5].n_words == 0 == rows[4].score
    assert rows[9].score >= 0.5 and rows[10].score == 0
    assert licences.find_licences(docs.limit(0)).count() == 0


def test_creative_commons_notices_of_any_version(spark):
    texts = {"Licensed under CC BY-SA 3.0": "cc-by-sa", "Licensed under CC BY-SA 4.0": "cc-by-sa", "CC BY-SA": "cc-by-sa",
             "CC-BY-NC-2.5, see below": "cc-by-nc", "text under CC BY-NC": "cc-by-nc", "CC BY 2.0": "cc-by", "CC BY 4.0.": "cc-by",
             "Licensed under CC BY": "cc-by", "Licensed under CC BY 3.0 by us": "cc-by", "CC BY-NC-SA 4.0": None,
             "Licensed under CC BY-ND 4.0": None, "Send a cc by mail, or cc by 4 today": None}
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id long, text string")
    rows = {r.doc_id: r for r in licences.find_licences(docs).collect()}
    assert [rows[k].notices for k in range(len(texts))] == [[x] if x else [] for x in texts.values()]
    assert rows[1].score == 1 and 0.5 < rows[0].score < 1


def _scanned(words):
    """Labels and best score of all notices, by comparing every template at every place."""
    labels, best = set(), 0.0
    for t in licences.NOTICES:
        key = list(t.words[t.key_from:t.key_to])
        for i in range(len(words) - len(key) + 1):
            after = " ".join(words[i + len(key):i + len(key) + 2])
            if words[i:i + len(key)] == key and re.search(t.then, after):
                first = i - t.key_from
                there = sum(0 <= first + k < len(words) and words[first + k] == w for k, w in enumerate(t.words))
                labels.add(t.label)
                best = max(best, there / len(t.words))
    return labels, best


def test_notices_match_a_scan_of_every_place(spark):
    # Texts made up for the test: whole and cut templates between other words.
    rng, texts = random.Random(5), []
    every = [list(t.words) for t in licences.NOTICES + licences.MENTIONS]
    for _ in range(400):
        words = []
        for _ in range(rng.randint(0, 4)):
            part = rng.choice(every)
            a = rng.choice([0, 0, rng.randrange(len(part))])
            words += part[a:rng.choice([len(part), len(part), rng.randrange(len(part)) + 1])]
            words += rng.choices(["the", "license", "cc", "by", "x", "4", "public"], k=rng.choice([0, 0, 1, 3]))
        texts.append(words)
    docs = spark.createDataFrame([(k, " ".join(w)) for k, w in enumerate(texts)], "doc_id long, text string")
    rows = {r.doc_id: r for r in licences.find_licences(docs).collect()}
    found = set()
    for k, words in enumerate(texts):
        labels, best = _scanned(words)
        found |= labels
        assert set(rows[k].notices) == labels
        assert rows[k].score == pytest.approx(max(best, 0.5 if rows[k].mentions else 0))
    assert found == {t.label for t in licences.NOTICES}
