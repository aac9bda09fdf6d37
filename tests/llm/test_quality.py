import os

import numpy as np

from railyard.llm import quality
from tests.conftest import tables_dir


def test_accuracy_on_held_out_documents(spark):
    rows = quality.run_quality(spark, tables_dir("sf0.1"))
    labels = spark.read.parquet(os.path.join(tables_dir("sf0.1"), "labels.parquet"))
    judged = rows.filter("held_out").join(labels, "doc_id").select("quality", "predicted").toPandas()
    for label in (0, 1):
        mine = judged[judged.quality == label]
        assert (mine.predicted == label).mean() > 0.93


def test_scores_do_not_depend_on_neighbours(spark):
    network = quality.ByteNetwork(3)
    texts = ["Some words. " * 100, "", None, "é", "x" * 700_000, "Some words. " * 100, "y" * 256, "y" * 257]
    docs = spark.createDataFrame([(k, t, 1.0) for k, t in enumerate(texts)], "doc_id long, text string, score double")
    together = {r.doc_id: r.score for r in quality.score_quality(docs.coalesce(1), network).collect()}
    apart = {r.doc_id: r.score for r in quality.score_quality(docs.repartition(8), network).collect()}
    assert together == apart and together[0] == together[5] and together[1] == together[2]
    assert all(0 <= s <= 1 for s in together.values())
    assert quality.score_quality(docs.limit(0), network).count() == 0


def test_gradients_match_differences():
    network = quality.ByteNetwork(1)
    text = np.frombuffer(b"a small text, made up for this test. " * 20, np.uint8)

    padded = np.concatenate([text, np.zeros(quality.WIDTH - 1, np.uint8)])

    def loss():
        logit = np.log(1 / (1 / network.scores(padded, np.array([0, len(padded)]))[0] - 1))
        return np.log1p(np.exp(-logit))
    slopes = network.gradients(text, 1)
    for values, slope in zip(network.parameters(), slopes):
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        before, values[at] = loss(), values[at] + 1e-2
        assert abs((loss() - before) / 1e-2 - slope[at]) < 0.1 * abs(slope[at]) + 1e-4
        values[at] -= 1e-2


def test_learns_from_whole_texts(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(quality.ByteNetwork, "fit", lambda self, texts, labels: seen.extend(bytes(t) for t in texts))
    text = "start " + "x" * 9000 + " end"
    docs = spark.createDataFrame([(k, text, k % 2) for k in range(30)], "doc_id long, text string, quality int")
    quality.fit_network(docs.drop("quality"), docs.drop("text"))
    assert len(seen) > 10 and set(seen) == {text.encode() + b"\n"}


def test_long_texts_are_learned_in_spread_pieces(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(quality.ByteNetwork, "fit", lambda self, texts, labels: seen.extend(bytes(t) for t in texts))
    long = "start" + "é" * 300_000 + "end"
    docs = spark.createDataFrame([(k, long if k % 5 else "short", k % 2) for k in range(60)], "doc_id long, text string, quality int")
    quality.fit_network(docs.drop("quality"), docs.drop("text"))
    assert len(seen) == docs.filter(~quality.held_out()).count()
    pieces = {t.decode() for t in seen}
    assert len(pieces) == 2 and "short\n" in pieces
    piece = max(pieces, key=len)
    assert len(piece) == quality.FIT_CHARS + 1 and piece.startswith("start") and piece.endswith("end\n")


def test_scores_do_not_depend_on_blocks(monkeypatch):
    network, rng = quality.ByteNetwork(2), np.random.default_rng(4)
    gap = bytes(quality.WIDTH - 1)
    texts = [rng.integers(1, 256, n).astype(np.uint8).tobytes() + gap for n in (1, 255, 256, 257, 5000, 70_000)]
    starts = np.cumsum([0, *map(len, texts)])
    body = np.frombuffer(b"".join(texts), np.uint8)
    whole = network.scores(body, starts)
    monkeypatch.setattr(quality, "BLOCK", 2 * quality.HALF_CHUNK)
    assert np.array_equal(whole, network.scores(body, starts))


def test_gradients_do_not_depend_on_blocks(monkeypatch):
    text = np.random.default_rng(2).integers(1, 256, 5000).astype(np.uint8)
    whole = quality.ByteNetwork(1).gradients(text, 1)
    monkeypatch.setattr(quality, "BLOCK", 2 * quality.HALF_CHUNK)
    assert all(np.array_equal(a, b) for a, b in zip(whole, quality.ByteNetwork(1).gradients(text, 1)))


def test_odd_table(spark):
    assert quality.run_quality(spark, tables_dir("odd")).count() == spark.read.parquet(
        os.path.join(tables_dir("odd"), "documents.parquet")).count()
