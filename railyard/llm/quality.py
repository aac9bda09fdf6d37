"""Text quality by a small convolutional network over bytes, in numpy.

Learned filters slide over the bytes of a text. Each filter keeps its largest
response in every chunk of 512 bytes, chunks overlap by half and cover the
whole text, every chunk gets a score from its responses, and the mean of the
scores becomes one probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railyard.llm.tables import joined_bytes, read_table, spread_sample, text_slices

FILTERS, WIDTH, HALF_CHUNK = 12, 5, 256
#: The network is fitted on about FIT_ROWS labelled rows. Of texts longer than FIT_CHARS it sees
#: FIT_PIECES pieces, FIT_CHARS together, spread evenly from the first character to the last.
FIT_ROWS, FIT_CHARS, FIT_PIECES, PASSES, BATCH = 1200, 1 << 16, 64, 12, 32
#: Responses to a long text are held for this many bytes at a time.
BLOCK = 256 * HALF_CHUNK


class ByteNetwork:
    """Filter responses to bytes, one table of (byte, filter) per place in the window."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.tables = rng.normal(0, 0.3, (WIDTH, 256, FILTERS)).astype(np.float32)
        self.weights = rng.normal(0, 0.3, FILTERS).astype(np.float32)
        self.bias = np.zeros(1, np.float32)

    def parameters(self) -> list[np.ndarray]:
        return [self.tables, self.weights, self.bias]

    def responses(self, body: np.ndarray) -> np.ndarray:
        """Response of each filter at each byte; the last places look at zero bytes."""
        padded = np.concatenate([body, np.zeros(WIDTH - 1, np.uint8)])
        out = self.tables[0][body]
        for k in range(1, WIDTH):
            out += self.tables[k][padded[k:k + len(body)]]
        return out

    def scores(self, body: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Probability of each text; ``starts`` has the first byte of each and the end of the last.

        Every text ends in WIDTH - 1 zero bytes, from which windows would reach into the next one.
        """
        halves = -(-(np.diff(starts) - WIDTH + 1) // HALF_CHUNK)
        first = np.cumsum(halves) - halves
        at = np.repeat(starts[:-1] - first * HALF_CHUNK, halves) + np.arange(halves.sum()) * HALF_CHUNK
        over = (starts[1:, None] - np.arange(1, WIDTH)).ravel()
        edges, best = np.append(at, len(body)), np.empty((len(at), FILTERS), np.float32)
        for i in range(0, len(at), BLOCK // HALF_CHUNK):  # so that a long text's responses are never held at once
            j = min(i + BLOCK // HALF_CHUNK, len(at))
            a, z = edges[i], edges[j]
            response = self.responses(body[a:z + WIDTH - 1])[:z - a]
            response[over[(over >= a) & (over < z)] - a] = -np.inf
            best[i:j] = np.maximum.reduceat(response, at[i:j] - a, axis=0)
        chunk = np.maximum(best, np.concatenate([best[1:], best[-1:]]))
        last = first + halves - 1
        chunk[last] = best[last]  # a text's last half is a chunk of its own
        logit = (np.maximum(chunk, 0) * self.weights).sum(1, dtype=np.float64) + self.bias
        mean = np.add.reduceat(logit, first, dtype=np.float64) / halves
        return 1 / (1 + np.exp(-np.clip(mean, -30, 30)))

    def gradients(self, text: np.ndarray, label: int) -> list[np.ndarray]:
        """How the log loss of one text changes with each parameter."""
        peaks, tops = [], []
        for start in range(0, len(text), BLOCK):
            response = self.responses(text[start:start + BLOCK + HALF_CHUNK + WIDTH - 1])
            edges = range(0, min(BLOCK, len(text) - start), HALF_CHUNK)
            peak = np.stack([a + response[a:a + 2 * HALF_CHUNK].argmax(0) for a in edges])
            peaks.append(start + peak)
            tops.append(response[peak, np.arange(FILTERS)])
        peak, top = np.concatenate(peaks), np.concatenate(tops)
        active = np.maximum(top, 0)
        logit = float((active @ self.weights + self.bias).mean())
        error = (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - label) / len(peak)
        tables = np.zeros_like(self.tables)
        back = error * self.weights * (top > 0)
        padded = np.concatenate([text, np.zeros(WIDTH - 1, np.uint8)])
        for k in range(WIDTH):
            np.add.at(tables[k], (padded[peak + k], np.arange(FILTERS)[None, :]), back)
        return [tables, error * active.sum(0), np.array([error * len(peak)], np.float32)]

    def fit(self, texts: list[np.ndarray], labels: list[int], passes: int = PASSES, rate: float = 0.02) -> None:
        """Adam steps over small batches, in an order that is the same every time."""
        rng = np.random.default_rng(1)
        mean = [np.zeros_like(p) for p in self.parameters()]
        square = [np.zeros_like(p) for p in self.parameters()]
        step = 0
        for _ in range(passes):
            order = rng.permutation(len(texts))
            for a in range(0, len(order), BATCH):
                batch = order[a:a + BATCH]
                each = [self.gradients(texts[i], labels[i]) for i in batch]
                step += 1
                for k, p in enumerate(self.parameters()):
                    g = sum(x[k] for x in each) / len(batch)
                    mean[k] += 0.1 * (g - mean[k])
                    square[k] += 0.01 * (g * g - square[k])
                    p -= rate * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-6)


def held_out() -> Column:
    """Rows that are never learned from: a third, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def _spread_pieces(text: Column, chars: int) -> Column:
    """Texts of up to ``chars`` characters whole, of longer ones as many characters in evenly spread pieces."""
    size = chars // FIT_PIECES
    starts = F.transform(F.sequence(F.lit(0), F.lit(FIT_PIECES - 1)),
                         lambda k: (k * (F.length(text) - size).cast("long") / (FIT_PIECES - 1)).cast("int") + 1)
    pieces = F.transform(starts, lambda at: F.substring(text, at, F.lit(size)))
    return F.when(F.length(text) <= chars, text).otherwise(F.array_join(pieces, ""))


def fit_network(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS, fit_chars: int = FIT_CHARS) -> ByteNetwork:
    """The network fitted on about ``fit_rows`` labelled documents that aren't held out.

    Long texts count as many rows as short ones: of those over ``fit_chars``
    characters it sees evenly spread pieces.


    The sample is drawn from the labels before they meet the texts. Without
    any labelled document the network is untrained, and its scores mean nothing.
    """
    known = labels.select("doc_id", "quality").filter(
        F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1) & ~held_out())
    chosen = spread_sample(known, fit_rows, "doc_id")
    rows = docs.select("doc_id", "text").filter("length(text) > 0").join(F.broadcast(chosen), "doc_id").select(
        "doc_id", "quality", _spread_pieces(F.col("text"), fit_chars).alias("text")).toPandas()
    rows = rows.sort_values(["doc_id", "text"])
    network = ByteNetwork()
    if len(rows):
        network.fit([np.frombuffer(t.encode() + b"\n", np.uint8) for t in rows["text"]], rows["quality"].tolist())
    return network


def _score(network):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text", 256 << 10):
            body, starts = joined_bytes(pc.fill_null(part["text"], ""), b"\n" + bytes(WIDTH - 1))
            scores = pa.array(network.value.scores(body, starts))
            kept = [c for c in part.schema.names if c != "text"]
            yield pa.RecordBatch.from_arrays([*(part[c] for c in kept), scores], [*kept, "score"])
    return run


def score_quality(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """(doc_id, score) of every row's whole text; null counts as empty, and only the text decides."""
    shared = docs.sparkSession.sparkContext.broadcast(network)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(_score(shared), f"doc_id {kind}, score double")


def run_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels of two thirds."""
    docs = read_table(spark, tables_dir, "documents")
    scored = score_quality(docs, fit_network(docs, read_table(spark, tables_dir, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
