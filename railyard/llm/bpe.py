"""Byte-pair encoding and decoding of whole texts with a public tokenizer file.

A long text is encoded as a tree: its halves, quarters and so on down to short
leaves are encoded on their own without splitting it into words, and neighbours
are joined by encoding a window around the joint again, wider and wider, until
it agrees with both sides on a whole token. From such a token on, both
encodings of the same characters continue alike, so the joined result is the
exact one.

White space ends every word of the vocabulary's split rule. Texts of a single
leaf are therefore put together from words that are encoded once each.
"""

from __future__ import annotations

import os
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from railyard.llm.tables import read_table, text_slices, with_field

#: Longer texts are encoded as a tree with leaves of at most this many characters.
LEAF_CHARS = 32_768
#: Very long texts are a row of trees of about this many leaves, parted at white space, to bound memory.
TREE_LEAVES = 64
KNOWN_WORDS = 300_000
#: The library's answer for a word takes far more memory than its ids, so only so many are held.
WORDS_AT_ONCE = 2_000


@lru_cache(maxsize=1)
def load_tokenizer(path: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _tokens(tokenizer: Tokenizer, texts: list[str], starts: list[int]) -> list[list[tuple[int, int, int]]]:
    """(first char, end char, id) of every token of each text."""
    return [[(a + at, z + at, i) for (a, z), i in zip(e.offsets, e.ids)]
            for at, e in zip(starts, tokenizer.encode_batch(texts, add_special_tokens=False))]


def _alone(tokens: list[tuple[int, int, int]]) -> dict[tuple[int, int, int], int]:
    """Positions of the tokens whose span no neighbour shares (bytes of one character do)."""
    spans = [t[:2] for t in tokens]
    return {t: k for k, t in enumerate(tokens)
            if spans[k] not in (spans[k - 1] if k else None, spans[k + 1] if k + 1 < len(spans) else None)}


def _join(tokenizer: Tokenizer, text: str, left: list, right: list, lo: int, cut: int, hi: int,
          reach: int = 32) -> list:
    """Tokens of text[lo:hi] from those of its two sides."""
    while True:
        a, z = max(lo, cut - reach), min(hi, cut + reach)
        window = _tokens(tokenizer, [text[a:z]], [a])[0]
        known = _alone(window)
        before, after = (0, 0) if a == lo else None, (len(right), len(window)) if z == hi else None
        if before is None:
            skip = max(0, len(left) - 8 * reach)  # no character has more than four tokens
            own = _alone(left[skip:])
            before = next(((own[t] + skip + 1, known[t] + 1) for t in reversed(left[skip:])
                           if t[1] <= cut and t in own and known.get(t, 0) > 0), None)
        if after is None:
            own = _alone(right[:8 * reach])
            after = next(((own[t], known[t]) for t in right[:8 * reach]
                          if t[0] >= cut and t in own and t in known and known[t] < len(window) - 1), None)
        if before and after and before[1] <= after[1]:
            return left[:before[0]] + window[before[1]:after[1]] + right[after[0]:]
        reach *= 2


def encode_long(tokenizer: Tokenizer, text: str, leaf_chars: int = LEAF_CHARS) -> list[int]:
    """Ids of a text of any length, encoded as a tree of halves."""
    leaves = 1
    while len(text) > leaves * leaf_chars:
        leaves *= 2
    cuts = [len(text) * k // leaves for k in range(leaves + 1)]
    for k in range(1, leaves):  # an accent stays with its letter
        while cuts[k] > cuts[k - 1] and unicodedata.combining(text[cuts[k]]):
            cuts[k] -= 1
    parts = _tokens(tokenizer, [text[a:z] for a, z in zip(cuts, cuts[1:])], cuts)
    while len(parts) > 1:
        parts = [_join(tokenizer, text, parts[k], parts[k + 1], cuts[k], cuts[k + 1], cuts[k + 2])
                 for k in range(0, len(parts), 2)]
        cuts = cuts[::2]
    return [t[2] for t in parts[0]]


def _stretches(text: str, chars: int) -> Iterator[str]:
    """``text`` in pieces that end at the first white space after ``chars`` characters."""
    start, space = 0, re.compile(r"[ \t-\r]")
    while gap := space.search(text, start + chars):
        yield text[start:gap.start()]
        start = gap.start()
    yield text[start:]


class _Words:
    """Packed ids of the words met so far; emptied when full, so memory stays bounded."""

    def __init__(self, tokenizer: Tokenizer, leaf_chars: int):
        self.tokenizer, self.leaf_chars, self.known = tokenizer, leaf_chars, {}

    def packed(self, words: list[str]) -> list[bytes]:
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        new = [w for w in words if w not in self.known]
        for at in range(0, len(new), WORDS_AT_ONCE):
            some = new[at:at + WORDS_AT_ONCE]
            for word, found in zip(some, self.tokenizer.encode_batch_fast(some, add_special_tokens=False)):
                self.known[word] = np.array(found.ids, "<u4").tobytes()
        return [self.known[w] for w in words]

    def packed_long(self, text: str) -> bytes:
        return b"".join(np.array(encode_long(self.tokenizer, part, self.leaf_chars), "<u4").tobytes()
                        for part in _stretches(text, TREE_LEAVES * self.leaf_chars))


def pack_ids(texts: pa.Array, words: _Words) -> pa.Array:
    """The ids of each text as little-endian unsigned 32-bit integers."""
    texts = pc.fill_null(texts, "")
    long = pc.greater(pc.utf8_length(texts), words.leaf_chars)
    trees = pa.array([words.packed_long(t) for t in texts.filter(long).to_pylist()], pa.large_binary())
    return pc.replace_with_mask(_pack_short(pc.if_else(long, "", texts), words), long, trees)


def _pack_short(texts: pa.Array, words: _Words) -> pa.Array:
    # A comma or full stop after a letter is a word of its own with or without
    # a space before it; parted, far fewer different words are left.
    parted = pc.replace_substring_regex(texts, r"([A-Za-z])([.,])", r"\1 \2")
    split = pc.ascii_split_whitespace(parted)
    flat = split.flatten()
    # Case does not matter to this vocabulary, except in its special tokens.
    flat = pc.if_else(pc.match_substring(flat, "<|"), flat, pc.ascii_lower(flat)).dictionary_encode()
    ids = pa.array(words.packed(flat.dictionary.to_pylist()), pa.large_binary()).take(flat.indices)
    offsets = pc.subtract(split.offsets, split.offsets[0]).cast(pa.int64())
    return pc.binary_join(pa.LargeListArray.from_arrays(offsets, ids), pa.scalar(b"", pa.large_binary()))


def _encode(path: str, leaf_chars: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark has a task for every core; threads inside each would mostly add memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        words = _Words(load_tokenizer(path), leaf_chars)
        for part in text_slices(batches, "text", 2 << 20):
            ids = pack_ids(part["text"], words).cast(pa.binary())
            yield pa.RecordBatch.from_arrays([*part.columns, ids], [*part.schema.names, "token_ids"])
    return run


def _decode(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(path)
        table = pa.array([tokenizer.id_to_token(i) for i in range(tokenizer.get_vocab_size())], pa.large_string())
        for part in text_slices(batches, "token_ids"):
            packed = [np.frombuffer(x.as_buffer() or b"", "<u4") for x in part["token_ids"]]
            if tokenizer.decoder is None:  # the library then puts a space between the tokens
                offsets = np.concatenate([[0], np.cumsum([len(x) for x in packed])]).astype(np.int64)
                tokens = table.take(pa.array(np.concatenate(packed)))
                texts = pc.binary_join(pa.LargeListArray.from_arrays(pa.array(offsets), tokens),
                                       pa.scalar(" ", pa.large_string())).cast(pa.string())
            else:
                texts = pa.array(tokenizer.decode_batch([x.tolist() for x in packed], skip_special_tokens=False))
            yield pa.RecordBatch.from_arrays([*part.columns, texts], [*part.schema.names, "decoded"])
    return run


def encode(docs: DataFrame, tokenizer_file: str, leaf_chars: int = LEAF_CHARS) -> DataFrame:
    """``docs`` with token_ids, the ids of each whole text packed as little-endian unsigned
    32-bit integers, as training files hold them.

    The ids are those of the library's own encoding without added special
    tokens. Null and empty texts have no ids. A token_ids column in the input
    is replaced; other columns pass through, repeated rows included.
    ``tokenizer_file`` must be readable on every executor and belong to a
    lower-casing vocabulary with word ends that drops white space.
    """
    docs = docs.drop("token_ids")
    return docs.mapInArrow(_encode(tokenizer_file, leaf_chars), with_field(docs, "token_ids", "binary"))


def decode(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """``encoded`` with decoded, the text of its token_ids, special tokens kept; null ids are empty."""
    encoded = encoded.drop("decoded")
    return encoded.mapInArrow(_decode(tokenizer_file), with_field(encoded, "decoded", "string"))


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def run_encoded_documents(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Token count and digests of the ids and the decoded text of every document."""
    path = tokenizer_file or default_tokenizer()
    encoded = encode(read_table(spark, tables_dir, "documents").select("doc_id", "text"), path).drop("text")
    return decode(encoded, path).select(
        "doc_id", F.expr("octet_length(token_ids) div 4").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
