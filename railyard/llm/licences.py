"""Licence notices in texts, found by a positional index of rare words.

The index holds postings: which word stands where in which template. Every
text looks up its own licence words from the rarest on, until each template
whose key words it holds has been met by two. Where the postings of both agree
on a place, the key phrase is compared word by word, and the rest of the
template gives the score.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railyard.llm.tables import read_table


class Template(NamedTuple):
    """Words of a notice; those from ``key_from`` to ``key_to`` must all be there.

    The two words that follow them must match ``then``, a pattern, if there is one.
    """
    label: str
    words: tuple[str, ...]
    key_from: int
    key_to: int
    then: str


def _template(label: str, before: str, key: str, after: str = "", then: str = "") -> Template:
    start, middle = before.split(), key.split()
    return Template(label, (*start, *middle, *after.split()), len(start), len(start) + len(middle), then)


#: A mention of a licence by name.
MENTIONS = [
    _template("mit", "", "mit license"),
    _template("apache", "", "apache license"),
    _template("gpl", "", "general public license"),
]
#: Notices as projects commonly print them, in lower case and without punctuation.
NOTICES = [
    _template("mit", "", "permission is hereby granted free of charge",
              "to any person obtaining a copy of this software and associated documentation files"),
    _template("mit", "released under the", "mit license"),
    _template("apache", "licensed under the", "apache license version 2 0"),
    _template("gpl", "this program is free software you can", "redistribute it and or modify it under the terms of the gnu",
              "general public license"),
    _template("gpl", "licensed under the", "gnu general public license", "version 3"),
    _template("bsd", "", "redistribution and use in source and binary forms",
              "with or without modification are permitted provided that the following conditions are met"),
    _template("mpl", "this source code form is subject to the terms of the", "mozilla public license"),
    # "cc by" alone may be about mail: a version must follow, or "under" precede. More letters name other licences.
    _template("cc-by", "licensed under", "cc by", "4 0", r"^[1-4] [0-9]$"),
    _template("cc-by", "licensed", "under cc by", "4 0", r"^(?!(sa|nc|nd)\b)"),
    _template("cc-by-sa", "licensed under", "cc by sa", "4 0"),
    _template("cc-by-nc", "licensed under", "cc by nc", "4 0", r"^(?!(sa|nd)\b)"),
    _template("cc-by", "licensed under a", "creative commons attribution", "4 0 international license"),
    _template("cc0", "licensed under", "cc0 1 0", "universal"),
    _template("isc", "", "permission to use copy modify and or distribute this software for any purpose with or without fee",
              "is hereby granted"),
    _template("lgpl", "under the terms of the", "gnu lesser general public license"),
    _template("agpl", "under the terms of the", "gnu affero general public license"),
]


def _words(text: str) -> Column:
    parts = F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    return F.array_remove(parts, "")  # what precedes the first separator and follows the last may be empty


def _texts(words) -> Column:
    return F.array(*[F.lit(w) for w in words])


def word_frequencies(docs: DataFrame, words: list[str]) -> dict[str, int]:
    """In how many documents each of ``words`` occurs."""
    found = docs.select(F.explode(F.array_intersect(_words("text"), _texts(words))).alias("word"))
    return {r[0]: r[1] for r in found.groupBy("word").count().collect()}


class Index:
    """Templates and the postings of their rare words, as constant columns.

    Templates are numbered. A meeting of a text and a template is one number
    too: the word where the key phrase would start, times the number of
    templates, plus the template's own.
    """

    def __init__(self, known: list[Template], seen: dict[str, int]):
        self.size = len(known)
        rows, postings = [], ({}, {})
        for no, t in enumerate(known):
            key = t.words[t.key_from:t.key_to]
            places = {w: k for k, w in enumerate(key)}
            rare = sorted(places, key=lambda w: (seen.get(w, 0), places[w]))
            for held, word in zip(postings, (rare * 2)[:2]):
                held.setdefault(word, []).append(F.struct(F.lit(no).alias("no"), F.lit(places[word]).alias("place")))
            rows.append(F.struct(
                F.lit(t.label).alias("label"), _texts(t.words).alias("words"), _texts(key).alias("key"),
                _texts(rare).alias("rare"), F.lit(t.key_from).alias("key_from"), F.lit(t.then).alias("then")))
        self.templates = F.array(*rows)
        self.postings = [F.map_from_entries(F.array(*[F.struct(F.lit(w), F.array(*p)) for w, p in held.items()]))
                         for held in postings]

    def rarest_of(self, held: Column) -> Column:
        """Of a text's licence words, the two rarest of each template that may be in it."""
        possible = F.filter(self.templates, lambda t: F.forall(t["rare"], lambda w: F.array_contains(held, w)))
        return F.array_distinct(F.flatten(F.transform(possible, lambda t: F.slice(t["rare"], 1, 2))))

    def meetings(self, placed: str) -> Column:
        """Where the postings of both rare words agree, for the text's rare words and their places."""
        def posted(postings: Column) -> Column:
            here = F.filter(placed, lambda r: F.map_contains_key(postings, r["word"]))
            return F.flatten(F.transform(here, lambda r: F.transform(
                F.try_element_at(postings, r["word"]),
                lambda p: (r["at"] - p["place"]).cast("long") * self.size + p["no"])))
        return F.array_intersect(*map(posted, self.postings))

    def template(self, meeting: Column) -> Column:
        return F.get(self.templates, F.pmod(meeting, F.lit(self.size)).cast("int"))

    def start(self, meeting: Column) -> Column:
        return F.floor(meeting / self.size).cast("int")

    def fits(self, meeting: Column) -> Column:
        """Whether the key phrase is complete and what follows it is as it must be."""
        t, start = self.template(meeting), self.start(meeting)
        first, length = F.greatest(start, F.lit(0)) + 1, F.size(t["key"])
        after = F.concat_ws(" ", F.slice("words", first + length, 2))
        return (start >= 0) & (F.slice("words", first, length) == t["key"]) & F.regexp_like(after, t["then"])

    def share(self, meeting: Column) -> Column:
        """The share of the template's words that are in place."""
        t, start = self.template(meeting), self.start(meeting)
        there = F.filter(t["words"], lambda w, k: F.get("words", start - t["key_from"] + k).eqNullSafe(w))
        return F.size(there) / F.size(t["words"])


def find_licences(docs: DataFrame, mentions: list[Template] = MENTIONS, notices: list[Template] = NOTICES) -> DataFrame:
    """Licence mentions and notices of every document.

    Words are lower-cased runs of ASCII letters, digits and non-ASCII
    characters. Returns one row per input row: doc_id, n_words, mentions (an
    array of label and first word for every place a licence is named),
    notices (labels of the notices found) and score (the share of the best
    notice's words that are in place; a mere mention scores 0.5). Null and
    empty texts have no words and score 0.
    """
    known = [*mentions, *notices]
    vocabulary = sorted({w for t in known for w in t.words[t.key_from:t.key_to]})
    index = Index(known, word_frequencies(docs, vocabulary))
    rows = docs.select("doc_id", _words("text").alias("words"))
    rows = rows.withColumn("rare", index.rarest_of(F.array_intersect("words", _texts(vocabulary))))
    placed = F.filter(F.transform("words", lambda w, k: F.when(F.array_contains("rare", w), F.struct(
        w.alias("word"), k.alias("at")))), lambda r: r.isNotNull())
    none = F.expr("cast(array() as array<struct<word: string, at: int>>)")
    rows = rows.withColumn("placed", F.when(F.size("rare") > 0, placed).otherwise(none))
    rows = rows.withColumn("found", F.filter(index.meetings("placed"), index.fits))

    def is_mention(meeting: Column) -> Column:
        return F.pmod(meeting, F.lit(index.size)) < len(mentions)
    named, held = F.filter("found", is_mention), F.filter("found", lambda m: ~is_mention(m))
    out = rows.select(
        "doc_id", F.size("words").cast("long").alias("n_words"),
        F.transform(named, lambda m: F.struct(index.template(m)["label"].alias("label"), index.start(m).alias("word"))).alias("mentions"),
        F.array_distinct(F.transform(held, lambda m: index.template(m)["label"])).alias("notices"),
        F.coalesce(F.array_max(F.transform(held, index.share)), F.lit(0.0)).alias("best"))
    return out.select("doc_id", "n_words", "mentions", "notices", F.greatest(
        "best", F.when(F.size("mentions") > 0, 0.5).otherwise(0.0)).alias("score"))


def run_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences of every document: counts and places of mentions, labels, score."""
    found = find_licences(read_table(spark, tables_dir, "documents"))
    labels = F.transform("mentions", lambda m: m["label"])
    places = F.transform("mentions", lambda m: m["word"])

    def listed(names: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(names)), ",")
    return found.select(
        "doc_id", "n_words", F.size("mentions").cast("long").alias("n_base"),
        F.array_min(places).cast("long").alias("first_word"), F.array_max(places).cast("long").alias("last_word"),
        listed(labels).alias("base_labels"), listed(F.concat(labels, "notices")).alias("labels"), "score")
