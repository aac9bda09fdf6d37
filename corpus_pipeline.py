"""From raw documents to token ids: the corpus pipeline, stage by stage.

Each stage takes (spark, docs, tables_dir) and returns what it keeps; ``run``
writes every stage's result as Parquet below the shared checkpoint folder and
reads it back for the next one.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railyard.llm import bpe, decontaminate, exact_copies, language, near_copies
from railyard.llm.tables import drop_rows, read_table, save_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents in no known language."""
    return language.drop_unknown_languages(docs)


def keep_first_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of equal texts keep the one with the smallest doc_id, and one row of it where several share that id."""
    groups = save_table(exact_copies.exact_copy_groups(docs), "groups")
    dropped = groups.filter(~F.col("kept")).select("doc_id", "text_key")
    stay = groups.filter("kept")
    several = save_table(stay.groupBy("text_sha256").agg(
        F.count("*").alias("rows"), F.min("text_key").alias("first_text")).filter("rows > 1"), "several")
    if not several.isEmpty():
        docs = docs.dropDuplicates(["doc_id", "text"])
        rest = stay.join(several, "text_sha256").filter("text_key > first_text")
        dropped = dropped.union(rest.select("doc_id", "text_key"))
    return drop_rows(docs, dropped)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of documents linked by close fingerprints keep the one with the smallest doc_id."""
    groups = near_copies.near_copy_groups(docs)
    return drop_rows(docs, groups.filter(~F.col("kept")))


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents of which benchmark passages make up a twentieth or more."""
    hits = decontaminate.benchmark_hits(docs, read_table(spark, tables_dir, "benchmark"))
    return drop_rows(docs, hits.filter("contaminated"))


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' token ids, packed as training files hold them, and a digest of the text they decode to.

    Null and empty texts have no ids; repeated rows stay; no documents give no rows.
    """
    tokenizer = bpe.default_tokenizer()
    # Written first, so that no executor holds the processes that encode and those that decode at once.
    encoded = save_table(bpe.encode(docs, tokenizer).drop("text"), "encoded")
    decoded = bpe.decode(encoded, tokenizer)
    return decoded.select("doc_id", "lang", "source", F.expr("octet_length(token_ids) div 4").alias("n_tokens"),
                          "token_ids", F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("known languages", keep_known_languages),
    ("exact copies", keep_first_copies),
    ("near copies", keep_one_near_copy),
    ("benchmark passages", drop_contaminated),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = save_table(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
