"""Benchmark passages in training documents, found by winnowed word fingerprints.

Of every nine consecutive five-word hashes the smallest is kept, on both
sides. Thirteen shared words contain the same nine hashes, so they always
share a kept one. Each meeting of kept hashes is extended to the windows of
thirteen words around it, which are looked up among the benchmark's windows;
their words are compared before they count. However often a text repeats
itself, every window is looked up once.

The benchmark is handled in blocks of bounded size. A block is sent to the
tasks, which join its fingerprints with those of the documents where they are
read; the corpus is not shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railyard.llm.tables import joined_bytes, read_table, save_table, text_slices

WINDOW_WORDS = 13
GRAM_WORDS = 5
BLOCK_BYTES = 16 << 20
_PIECE = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_WORD_BYTE = np.zeros(256, np.uint8)
_WORD_BYTE[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = 1
_VALUE = np.random.default_rng(1).integers(1, 1 << 63, 256, dtype=np.uint64)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base, np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


_UP, _DOWN = _powers(_BASE, 1), _powers(pow(_BASE, -1, 1 << 64), 1)


def hashed_words(body: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of every word of lower-cased UTF-8 text that ends in a line feed."""
    global _UP, _DOWN
    found, at = [], 0
    while at < len(body):
        end = min(len(body), at + _PIECE)
        while _WORD_BYTE[body[end - 1]]:  # up to the end of a word
            end += 1
        part = body[at:end]
        if len(part) >= len(_UP):
            _UP, _DOWN = _powers(_BASE, len(part) + 1), _powers(pow(_BASE, -1, 1 << 64), len(part) + 1)
        edges = np.flatnonzero(np.diff(_WORD_BYTE[part], prepend=np.uint8(0)))
        starts, ends = edges[::2], edges[1::2]
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_VALUE[part] * _UP[:len(part)], dtype=np.uint64)])
        found.append((starts + at, ends + at, _mixed((total[ends] - total[starts]) * _DOWN[starts])))
        at = end
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return tuple(np.concatenate(x) for x in zip(*found))


def _grams(words: np.ndarray, size: int) -> np.ndarray:
    out = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for k in range(size):
        out = out * np.uint64(_BASE) + words[k:k + len(out)]
    return _mixed(out)


def winnowed(words: np.ndarray, row: np.ndarray, window: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the grams that are the smallest of some window within one text."""
    hashes = _grams(words, gram)
    span = window - gram + 1
    count = len(hashes) - span + 1
    if count <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    least = hashes[:count].copy()
    for k in range(1, span):
        np.minimum(least, hashes[k:k + count], out=least)
    inside = row[:count] == row[window - 1:window - 1 + count]
    kept = np.zeros(len(hashes), bool)
    for k in range(span):
        kept[k:k + count] |= inside & (hashes[k:k + count] == least)
    at = np.flatnonzero(kept)
    return at, hashes[at]


class BenchmarkBlock:
    """Words and kept fingerprints of some benchmark items, ready to be looked up."""

    def __init__(self, items: list[tuple[str | None, str]], window: int = WINDOW_WORDS, gram: int = GRAM_WORDS):
        self.window, self.gram, self.names = window, gram, [name for name, _ in items]
        lowered = pc.ascii_lower(pa.array([text for _, text in items], pa.large_string()))
        self.body, rows = joined_bytes(lowered)
        self.starts, self.ends, self.words = hashed_words(self.body)
        self.row = np.searchsorted(rows, self.starts, "right") - 1
        self.first = np.searchsorted(self.row, np.arange(len(items) + 1))
        lengths = np.diff(self.first)
        self.need = np.minimum(lengths, window)
        self.tables = {}
        for size in {window, *lengths[(lengths > 0) & (lengths < window)].tolist()}:
            # Items of fewer words than a window are looked up whole.
            at, hashes = winnowed(self.words, self.row, size, gram if size == window else size)
            whole = np.flatnonzero(self.need[self.row[:max(0, len(self.row) - size + 1)]] == size)
            whole = whole[self.row[whole] == self.row[whole + size - 1]]
            windows = self._windows(self.words, whole, size)
            order = np.lexsort((self.row[whole], windows))
            windows, whole = windows[order], whole[order]
            again = (np.diff(windows) == 0) & (np.diff(self.row[whole]) == 0)
            first = np.flatnonzero(~np.concatenate([np.zeros(min(1, len(whole)), bool), again]))
            self.tables[size] = np.unique(hashes[self.need[self.row[at]] == size]), windows[first], whole[first]

    @staticmethod
    def _windows(words: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
        out = np.zeros(len(at), np.uint64)
        for k in range(size):
            out = out * np.uint64(_BASE) + words[at + k]
        return _mixed(out)

    def shared(self, body: np.ndarray, starts: np.ndarray, ends: np.ndarray, words: np.ndarray,
               row: np.ndarray) -> tuple[np.ndarray, dict[int, set[int]]]:
        """Which words lie in a window that an item has too, and the items met by each text."""
        cover, items = np.zeros(len(words) + 1, np.int64), {}
        for size, (kept, windows, places) in self.tables.items():
            gram = self.gram if size == self.window else size
            at, seen = winnowed(words, row, size, gram)
            at = at[np.isin(seen, kept)]
            near = np.zeros(len(words), bool)
            for k in range(size - gram + 1):
                near[at[at >= k] - k] = True
            at = np.flatnonzero(near[:max(0, len(words) - size + 1)])
            at = at[row[at] == row[at + size - 1]]
            hashes = self._windows(words, at, size)
            known = np.isin(hashes, windows)
            at, (found, first, which) = at[known], np.unique(hashes[known], return_index=True, return_inverse=True)
            if not len(at):
                continue
            lo, hi = np.searchsorted(windows, found), np.searchsorted(windows, found, "right")
            right = self._same(body, starts, ends, words, at[first], places[lo], size)[which]
            at, which = at[right], which[right]
            cover[at] += 1
            cover[at + size] -= 1
            texts, begin = np.unique(row[at], return_index=True)
            for text, mine in zip(texts.tolist(), np.split(which, begin[1:])):
                met = items.setdefault(text, set())
                for k in np.unique(mine).tolist():
                    met.update(self.row[places[lo[k]:hi[k]]].tolist())
        return np.cumsum(cover[:-1]) > 0, items

    def _same(self, body, starts, ends, words, at: np.ndarray, places: np.ndarray, size: int) -> np.ndarray:
        """Whether the windows have the same words, not only the same hash; each different word is compared once."""
        here, there = (x[:, None] + np.arange(size) for x in (at, places))
        equal = (words[here] == self.words[there]).all(axis=1)
        here, there = here[equal], there[equal]
        _, first, which = np.unique(words[here].ravel(), return_index=True, return_inverse=True)
        same = np.array([body[starts[p]:ends[p]].tobytes() == self.body[self.starts[q]:self.ends[q]].tobytes()
                         for p, q in zip(here.ravel()[first].tolist(), there.ravel()[first].tolist())], bool)
        equal[equal] = same[which].reshape(here.shape).all(axis=1)
        return equal


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for a, z in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1] = out[-1][0], max(out[-1][1], z)
        else:
            out.append((a, z))
    return out


_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def _mark(block, keep_text: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items: BenchmarkBlock = block.value
        for part in text_slices(batches, "text"):
            body, rows = joined_bytes(pc.ascii_lower(pc.fill_null(part["text"], "")))
            starts, ends, words = hashed_words(body)
            row = np.searchsorted(rows, starts, "right") - 1
            first = np.searchsorted(row, np.arange(len(part) + 1))
            spans, names = part["spans"].to_pylist(), part["items"].to_pylist()
            spans = [[(s["start"], s["end"]) for s in found] for found in spans]
            hit, met = items.shared(body, starts, ends, words, row)
            for doc, found in met.items():
                mine = hit[first[doc]:first[doc + 1]].astype(np.int8)
                edges = np.flatnonzero(np.diff(mine, prepend=0, append=0)).tolist()
                spans[doc] += zip(edges[::2], edges[1::2])
                names[doc] += [items.names[k] for k in found if items.names[k] is not None]
            out = {"doc_id": part["doc_id"], "text_key": part["text_key"], "n_words": pa.array(np.diff(first)),
                   "spans": pa.array([[{"start": a, "end": z} for a, z in _merged(s)] if s else s for s in spans], _SPANS),
                   "items": pa.array([sorted(set(n)) if n else n for n in names], pa.list_(pa.string()))}
            if keep_text:
                out["text"] = part["text"]
            yield pa.RecordBatch.from_pydict(out)
    return run


def _blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[BenchmarkBlock]:
    held, size = [], 0
    for item_id, text in benchmark.select(F.col("item_id").cast("string"), F.coalesce("text", F.lit(""))).toLocalIterator():
        if held and size + len(text) > block_bytes:
            yield BenchmarkBlock(held)
            held, size = [], 0
        held.append((item_id, text))
        size += len(text)
    yield BenchmarkBlock(held)


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Every document with the runs of words it shares with benchmark items.

    Words are lower-cased runs of ASCII letters and digits and of any other
    non-ASCII characters. A run counts from 13 words on, or from the whole item
    where that is shorter. Returns one row per input row: doc_id, text_key,
    n_words, spans (merged word ranges, end exclusive), items (ids as text,
    sorted), n_hit and contaminated (at least a twentieth of the words lie in
    such runs). Null and empty texts have no words; items without words never
    hit; an item without an id hits but is not listed. A benchmark larger than
    ``block_bytes`` takes one pass over the documents for each block.
    """
    spark = docs.sparkSession
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, text_key long, n_words long, spans array<struct<start: long, end: long>>, items array<string>"
    found = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text").withColumns({
        "spans": F.expr("cast(array() as array<struct<start: long, end: long>>)"),
        "items": F.expr("cast(array() as array<string>)")})
    blocks = _blocks(benchmark, block_bytes)
    block = next(blocks)
    while block:
        after = next(blocks, None)
        found = found.mapInArrow(_mark(spark.sparkContext.broadcast(block), after is not None),
                                 schema + (", text string" if after else ""))
        found = save_table(found, "marked") if after else found
        block = after
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return found.withColumn("n_hit", n_hit).withColumn(
        "contaminated", F.expr("n_hit > 0 and 20 * n_hit >= n_words"))


def run_benchmark_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark contamination of every document, with a digest of the items found."""
    hits = benchmark_hits(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return hits.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                       F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated", "spans")
