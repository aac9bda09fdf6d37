"""Language identification by fusing independent evidence with Bayes' rule.

Four kinds of evidence meet in one posterior: how likely the text is under
each language's byte trigrams, the language that the markup declares, the
country suffix of the address, and what else its host publishes. Host priors
are counts over the whole input, smoothed from all texts to the domain and
from the domain to the host.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railyard.llm.tables import drop_rows, joined_bytes, read_table, save_table, spread_sample, text_slices

LANGUAGES = ("en", "de", "fr", "es")
#: No language of the list: what remains when a text fits none of them.
UNKNOWN = "und"
#: Country suffixes and the language mostly written there.
SUFFIX_LANGUAGE = {"uk": "en", "us": "en", "au": "en", "ie": "en", "nz": "en", "de": "de", "at": "de",
                   "fr": "fr", "es": "es", "mx": "es", "ar": "es", "co": "es", "cl": "es"}
FIT_ROWS = 2000
MARKUP_TRUST, SUFFIX_TRUST, UNKNOWN_PRIOR = 0.9, 0.8, 0.001
#: Neighbouring trigrams repeat each other's evidence; a text counts as this many at most.
EVIDENCE_TRIGRAMS = 40
#: Texts that a smoothed prior counts as seen at the level above.
PRIOR_WEIGHT = 5.0
_CELLS = 1 << 16


def _trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Cell of the trigram around each byte, and where each text starts.

    Cell 0 is for bytes that are no letter: numbers and signs tell no language.
    """
    body, starts = joined_bytes(pc.ascii_lower(pc.fill_null(texts, "")))
    x = body.astype(np.uint32)
    cells = np.zeros(len(x), np.uint32)
    cells[1:-1] = (x[:-2] * 40503 + x[1:-1] * 10007 + x[2:] * 251) % (_CELLS - 1) + 1
    cells[~(((x >= 97) & (x <= 122)) | (x >= 128))] = 0
    return cells, starts


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for part in text_slices(batches, "text"):
        cells, starts = _trigrams(part["text"])
        for k, lang in enumerate(part["lang"].to_pylist()):
            seen = np.bincount(cells[starts[k]:starts[k + 1] - 1], minlength=_CELLS)
            totals[lang] = totals[lang] + seen if lang in totals else seen
    for lang, seen in totals.items():
        cell = np.flatnonzero(seen)
        yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(cell), pa.string()), "cell": cell, "seen": seen[cell]})


def fit_profiles(docs: DataFrame, languages: tuple[str, ...] = LANGUAGES, fit_rows: int = FIT_ROWS) -> np.ndarray:
    """Log probability of every trigram cell in each language, from about ``fit_rows`` labelled rows of each.

    The last row is the unknown language, under which all cells are alike.
    """
    labelled = docs.select("doc_id", "text", "lang").filter(F.col("lang").isin(*languages) & F.col("text").isNotNull())
    rows = spread_sample(labelled, fit_rows, "doc_id", "text", each="lang").select("text", "lang")
    seen = (rows.mapInArrow(_count, "lang string, cell long, seen long")
            .groupBy("lang", "cell").agg(F.sum("seen").alias("seen")).toPandas())
    table = np.full((len(languages) + 1, _CELLS), 0.5)
    for k, lang in enumerate(languages):
        mine = seen[seen["lang"] == lang]
        table[k, mine["cell"].to_numpy(np.int64)] += mine["seen"].to_numpy(np.float64)
    table[-1] = 1
    table[:, 0] = 0
    table = table / table.sum(1, keepdims=True)
    table[:, 0] = 1  # log 0: no evidence
    return np.log(table).astype(np.float32)


def _text_evidence(profiles, limit: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = profiles.value
        for part in text_slices(batches, "text"):
            cells, starts = _trigrams(part["text"])
            n = np.maximum(np.add.reduceat(cells > 0, starts[:-1], dtype=np.int64), 1)
            fit = np.stack([np.add.reduceat(row[cells], starts[:-1], dtype=np.float64) for row in table], 1)
            fit *= (np.minimum(n, limit) / n)[:, None]
            text = pa.FixedSizeListArray.from_arrays(pa.array(fit.ravel()), len(table)).cast(pa.list_(pa.float64()))
            kept = [c for c in part.schema.names if c != "text"]
            yield pa.RecordBatch.from_arrays([*(part[c] for c in kept), text], [*kept, "fit"])
    return run


def _told(value: Column, trust: float, languages: tuple[str, ...]) -> Column:
    """Log likelihood of a stated language under each language; nothing stated tells nothing."""
    other = (1 - trust) / len(languages)
    return F.array(*[F.when(value == lang, F.log(F.lit(trust))).when(value.isin(*languages), F.log(F.lit(other)))
                     .otherwise(0.0) for lang in (*languages, UNKNOWN)])


def _posterior(rows: DataFrame, logs: str, name: str) -> DataFrame:
    """``rows`` with the log evidence in column ``logs`` turned into probabilities, step by step."""
    rows = rows.withColumn("_top", F.array_max(logs))
    rows = rows.withColumn("_raised", F.transform(logs, lambda x: F.exp(x - F.col("_top"))))
    rows = rows.withColumn("_all", F.aggregate("_raised", F.lit(0.0), lambda a, b: a + b))
    return rows.withColumn(name, F.transform("_raised", lambda x: x / F.col("_all"))).drop("_top", "_raised", "_all")


def _smoothed(rows: DataFrame, held: str, above: str, name: str) -> DataFrame:
    """``rows`` with counts ``held``, less the row's own share, smoothed towards ``above``."""
    rows = rows.withColumn("_rest", F.zip_with(held, "own", lambda a, b: F.greatest(a - b, F.lit(0.0))))
    rows = rows.withColumn("_n", F.aggregate("_rest", F.lit(PRIOR_WEIGHT), lambda a, b: a + b))
    return rows.withColumn(name, F.zip_with(
        "_rest", above, lambda a, b: (a + PRIOR_WEIGHT * b) / F.col("_n"))).drop("_rest", "_n")


def identify_languages(texts: DataFrame, profiles: np.ndarray, languages: tuple[str, ...] = LANGUAGES) -> DataFrame:
    """The language of every text, one of ``languages`` or ``und``.

    ``texts`` has text, declared (language code of the markup), host (an
    address's host name, or whatever names the publisher) and key columns that
    pass through. Adds language, probability and posterior (in the order of
    ``languages``, then und). Missing evidence counts as no evidence; a text
    without a letter is ``und``. Key columns may have any name; those named like
    an added column are replaced. Rows are independent of each other but for
    the host priors, from which a row's own share is taken out.
    """
    given = [c for c in texts.columns if c not in ("text", "declared", "host", "language", "probability", "posterior")]
    keys = [f"_key{k}" for k in range(len(given))]
    size = len(languages) + 1
    declared = F.lower(F.substring(F.col("declared"), 1, 2))
    suffix = F.element_at(F.create_map(*[F.lit(x) for pair in SUFFIX_LANGUAGE.items() for x in pair]),
                          F.coalesce(F.element_at(F.split("host", r"\."), -1), F.lit("")))
    rows = texts.select(*[texts[c].alias(key) for c, key in zip(given, keys)], "text", F.coalesce("host", F.lit("")).alias("host"),
                        F.col("text").rlike(r"\p{L}").alias("lettered"),
                        _told(declared, MARKUP_TRUST, languages).alias("told"),
                        _told(suffix, SUFFIX_TRUST, languages).alias("placed"))
    shared = texts.sparkSession.sparkContext.broadcast(profiles)
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name != "text")
    seen = rows.mapInArrow(_text_evidence(shared, EVIDENCE_TRIGRAMS), f"{kinds}, fit array<double>")
    unknown = F.array(*[F.lit(0.0)] * (size - 1), F.log(F.lit(UNKNOWN_PRIOR)))
    logs = F.zip_with(F.zip_with("fit", unknown, lambda a, b: a + b),
                      F.zip_with("told", "placed", lambda a, b: a + b), lambda a, b: a + b)
    seen = _posterior(seen.select(*keys, "host", "lettered", logs.alias("logs")), "logs", "own")
    seen = save_table(seen.withColumn("domain", F.substring_index("host", ".", -2)), "evidence")

    counted = [F.sum(F.when(F.col("lettered"), F.col("own")[k]).otherwise(0.0)) for k in range(size)]
    counts = save_table(seen.rollup("domain", "host").agg(F.grouping_id().alias("level"), F.array(*counted).alias("held")),
                        "counts")
    everywhere = counts.filter("level = 3").select(F.col("held").alias("all_held"))
    total = everywhere.first()
    total = [x + 1.0 for x in total[0]] if total else [1.0] * size
    overall = F.array(*[F.lit(x / sum(total)) for x in total])
    domains = counts.filter("level = 1").select("domain", F.col("held").alias("domain_held"))
    hosts = save_table(counts.filter("level = 0").join(domains, "domain").select(
        "host", F.col("held").alias("host_held"), "domain_held"), "hosts")

    joined = seen.join(hosts, "host", "left").withColumn("overall", overall)
    joined = _smoothed(_smoothed(joined, "domain_held", "overall", "above"), "host_held", "above", "prior")
    joined = joined.withColumn("fused", F.zip_with("logs", "prior", lambda a, b: a + F.log(b)))
    names = F.array(*[F.lit(x) for x in (*languages, UNKNOWN)])
    best = F.array_position("posterior", F.array_max("posterior")).cast("int")
    return _posterior(joined, "fused", "posterior").select(
        *[F.col(key).alias(c) for c, key in zip(given, keys)],
        F.when(F.col("lettered"), F.element_at(names, best)).otherwise(UNKNOWN).alias("language"),
        F.when(F.col("lettered"), F.array_max("posterior")).otherwise(1.0).alias("probability"), "posterior")


def document_texts(docs: DataFrame) -> DataFrame:
    """Documents as identify_languages takes them: they carry no markup; their source is the host."""
    return docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text",
                       F.lit(None).cast("string").alias("declared"), F.col("source").alias("host"))


def page_texts(pages: DataFrame) -> DataFrame:
    """Raw pages as identify_languages takes them: visible text, declared language, host."""
    return pages.select(
        "page_id", F.regexp_replace("html", r"(?s)<(script|style)\b.*?</\1>|<[^>]*>", " ").alias("text"),
        F.regexp_extract("html", r"(?i)<html[^>]*\blang=[\"']?([a-z]+)", 1).alias("declared"),
        F.lower(F.regexp_extract("url", r"://([^/?#]*)", 1)).alias("host"))


def drop_unknown_languages(docs: DataFrame) -> DataFrame:
    """``docs`` without the documents in none of the known languages."""
    found = identify_languages(document_texts(docs), fit_profiles(docs))
    return drop_rows(docs, found.filter(F.col("language") == UNKNOWN))


def run_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document and every raw page; kept is false where none is recognised."""
    docs = read_table(spark, tables_dir, "documents")
    pages = page_texts(read_table(spark, tables_dir, "pages"))
    texts = document_texts(docs).drop("text_key").unionByName(pages, allowMissingColumns=True)
    found = identify_languages(texts, fit_profiles(docs))
    return found.withColumn("kept", F.col("language") != UNKNOWN)
