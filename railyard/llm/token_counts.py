"""Token counts of the parts of a text, from one encoding of the whole.

Encoding the parts one by one would give other tokens at their edges than
training sees. So the whole text is encoded once, each token's span follows
from the lengths of the tokens before it, and tokens are joined to the parts
by position. A token that crosses an edge counts for the part in which it
starts.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railyard.llm.tables import read_table, text_slices, with_field

#: How the vocabulary's texts are split into words before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: White space as that pattern's ``\s`` means it, in runs too long for it to look back over.
LONG_BLANKS = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{2048,}")


class PieceEncoding:
    """A byte-pair encoding that also takes texts with any number of blanks in a row.

    The pattern makes one word of such a run, but for its last blank when
    something follows. So the run is encoded as that word, and what lies
    between long runs by the pattern.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.words = tiktoken.Encoding("words", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.whole = tiktoken.Encoding("whole", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        parts, at = [], 0
        for run in LONG_BLANKS.finditer(text):
            end = run.end() - (run.end() < len(text))
            parts += [self.words.encode_to_numpy(text[at:run.start()], disallowed_special=()),
                      self.whole.encode_to_numpy(text[run.start():end], disallowed_special=())]
            at = end
        return np.concatenate([*parts, self.words.encode_to_numpy(text[at:], disallowed_special=())]).astype(np.int64)


@lru_cache(maxsize=1)
def load_encoding(path: str) -> tuple[PieceEncoding, np.ndarray]:
    """The encoding of a rank file and the length in bytes of each of its tokens."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    sizes = np.zeros(max(ranks.values()) + 1, np.int64)
    sizes[list(ranks.values())] = [len(token) for token in ranks]
    return PieceEncoding(ranks), sizes


def tokens_per_part(text: str, part_bytes: list[int], encoding: PieceEncoding, sizes: np.ndarray) -> np.ndarray:
    """How many of the text's tokens start in each of its parts."""
    ids = encoding.encode(text)
    starts = np.cumsum(sizes[ids]) - sizes[ids]
    return np.diff(np.searchsorted(starts, np.cumsum([0, *part_bytes])))


def _count(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, sizes = load_encoding(path)
        for part in text_slices(batches, "whole"):
            counts = [None if lengths is None else tokens_per_part(text, lengths, encoding, sizes)
                      for text, lengths in zip(part["whole"].to_pylist(), part["lengths"].to_pylist())]
            yield pa.RecordBatch.from_arrays([part["row"], pa.array(counts, pa.list_(pa.int64()))], ["row", "part_tokens"])
    return run


def count_part_tokens(docs: DataFrame, parts: str, rank_file: str) -> DataFrame:
    """``docs`` without column ``parts`` but with part_tokens, the tokens of each part.

    ``parts`` is an array of strings that make up the text when put together;
    the counts add up to the tokens of that text. Null and empty parts have no
    tokens, a null array no counts. A part_tokens column is replaced; others
    pass through.
    """
    kept = [c for c in docs.columns if c not in (parts, "part_tokens")]
    rows = docs.select(F.struct(*kept).alias("row"), F.array_join(parts, "").alias("whole"),
                       F.transform(parts, lambda p: F.coalesce(F.octet_length(p), F.lit(0))).alias("lengths"))
    counted = rows.mapInArrow(_count(rank_file), with_field(rows.select("row"), "part_tokens", "array<long>"))
    return counted.select("row.*", "part_tokens")


def run_token_counts(spark: SparkSession, tables_dir: str, rank_file: str | None = None) -> DataFrame:
    """Tokens of every document and of each of its lines, with the first line and the rest as totals."""
    path = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    lines = F.split(F.coalesce("text", F.lit("")), r"(?<=\n)")
    counted = count_part_tokens(read_table(spark, tables_dir, "documents").select("doc_id", lines.alias("lines")), "lines", path)
    total = F.aggregate("part_tokens", F.lit(0).cast("long"), lambda a, b: a + b)
    return counted.select("doc_id", total.alias("n_tokens"), F.expr("part_tokens[0]").alias("title_tokens"),
                          (total - F.expr("part_tokens[0]")).alias("body_tokens"), F.col("part_tokens").alias("line_tokens"))
