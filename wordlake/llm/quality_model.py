"""Learned text quality: random-indexing vectors pooled per text, a two-layer network, calibrated probabilities.

Each term has a fixed sparse random index vector.  A term's own vector is the sum of the index vectors around it over
the whole corpus.  Terms are words, and the shapes of words (``Xx.``, ``X!!``), each kept in a fixed number of buckets,
so the vectors have one size however large the corpus is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordlake.llm.texts import SPACE_BYTES, bytes_except, hashes_between, mix, pieces, text_bytes, word_bounds

BUCKETS, WIDTH = 4096, 32
TRAINING_ROWS = 20_000  # the most labelled texts that a model is fitted on
_IN_WORD = bytes_except(SPACE_BYTES)
_CLASSES = np.arange(256, dtype=np.uint8)
_CLASSES[65:91], _CLASSES[97:123], _CLASSES[48:58], _CLASSES[128:] = ord("X"), ord("x"), ord("0"), ord("x")


def _index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """For each bucket, the two places of its index vector that are not zero, and their signs."""
    noise = mix(np.arange(1, 4 * BUCKETS + 1, dtype=np.uint64)).reshape(2 * BUCKETS, 2)
    return (noise % np.uint64(WIDTH)).astype(np.int64), np.where(noise >> np.uint64(63), 1, -1)


def _terms(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Buckets of the words, then of their shapes, each with the text's number."""
    data, begins = text_bytes(texts)
    starts, ends = word_bounds(data, begins, _IN_WORD)
    text_of = np.searchsorted(begins, starts, "right") - 1
    bucket = lambda hashes: (hashes % np.uint64(BUCKETS)).astype(np.int64)
    yield bucket(hashes_between(data, starts, ends)), text_of
    classes = _CLASSES[data]
    new = np.ones(len(data), bool)
    new[1:] = classes[1:] != classes[:-1]
    new[starts] = True
    moved = np.concatenate([[0], np.cumsum(new)])
    yield BUCKETS + bucket(hashes_between(classes[new], moved[starts], moved[ends], lower=False)), text_of


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    places, signs = _index_vectors()
    sums = np.zeros(2 * BUCKETS * WIDTH)
    for batch in batches:
        for piece in pieces(batch, "text"):
            for terms, text_of in _terms(piece.column("text")):
                same = text_of[1:] == text_of[:-1]
                a, b = terms[:-1][same], terms[1:][same]
                for term, near in ((terms, terms), (a, b), (b, a)):
                    for k in range(2):
                        sums += np.bincount(term * WIDTH + places[near, k], signs[near, k], len(sums))
    table = sums.astype(np.int64).reshape(-1, WIDTH)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(table)))] + [pa.array(c) for c in table.T],
                                     names=["bucket"] + [f"v{k}" for k in range(WIDTH)])


def term_vectors(docs: DataFrame) -> np.ndarray:
    """The unit vectors of all buckets, summed over every text of ``docs``."""
    names = [f"v{k}" for k in range(WIDTH)]
    parts = docs.select("text").mapInArrow(_contexts, "bucket long, " + ", ".join(f"{n} long" for n in names))
    rows = parts.groupBy("bucket").agg(*[F.sum(n).alias(n) for n in names]).collect()
    vectors = np.zeros((2 * BUCKETS, WIDTH))
    for row in rows:
        vectors[row[0]] = row[1:]
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)).astype(np.float32)


def pooled(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """For each text, the mean vector of its words beside that of their shapes; zeros if it has no words."""
    out = []
    for terms, text_of in _terms(texts):
        sums = np.zeros((len(texts), WIDTH))
        if len(terms):
            first = np.flatnonzero(np.diff(text_of, prepend=-1))
            sums[text_of[first]] = np.add.reduceat(vectors[terms], first, axis=0, dtype=np.float64)
        out.append(sums / np.maximum(np.bincount(text_of, minlength=len(texts)), 1)[:, None])
    return np.concatenate(out, axis=1)


@dataclass
class Network:
    """A hidden layer and a temperature-calibrated output."""

    mean: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        a, b, c, d = self.weights
        return np.tanh((x - self.mean) / self.scale @ a + b) @ c + d

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -30, 30)))


def fit(x: np.ndarray, y: np.ndarray, hidden: int = 16, steps: int = 500, decay: float = 1e-3) -> Network:
    """Fits on four fifths of the rows; the rest sets the temperature.  Without both labels every score is alike."""
    rng = np.random.default_rng(7)
    if len(np.unique(y)) < 2:
        share = (y.sum() + 1) / (len(y) + 2)
        zeros = [np.zeros((x.shape[1], 1)), np.zeros(1), np.zeros(1), np.log(share / (1 - share))]
        return Network(np.zeros(x.shape[1]), np.ones(x.shape[1]), zeros)
    aside = np.arange(len(y)) % 5 == 4
    train, target = x[~aside], y[~aside]
    model = Network(train.mean(0), train.std(0) + 1e-3, [
        rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], hidden)), np.zeros(hidden), rng.normal(0, hidden**-0.5, hidden), np.zeros(1)])
    inputs = (train - model.mean) / model.scale
    first, second = [np.zeros_like(w) for w in model.weights], [np.zeros_like(w) for w in model.weights]
    for step in range(1, steps + 1):
        a, b, c, d = model.weights
        inner = np.tanh(inputs @ a + b)
        error = (1 / (1 + np.exp(-np.clip(inner @ c + d, -30, 30))) - target) / len(target)
        back = error[:, None] * c * (1 - inner**2)
        for k, slope in enumerate((inputs.T @ back + decay * a, back.sum(0), inner.T @ error + decay * c, error.sum(keepdims=True))):
            first[k], second[k] = 0.9 * first[k] + 0.1 * slope, 0.999 * second[k] + 0.001 * slope**2
            model.weights[k] = model.weights[k] - 0.02 * first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
    if aside.any():
        logits, truth = model.logits(x[aside]), 2 * y[aside] - 1
        choices = np.geomspace(0.25, 8, 41)
        model.temperature = float(choices[np.argmin([np.logaddexp(0, -truth * logits / t).mean() for t in choices])])
    return model


def quality_scores(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS, corpus: DataFrame | None = None) -> DataFrame:
    """``docs`` (doc_id, text, ...) with held_out, score (0 to 1, higher is better) and predicted (1 from 0.5 up).

    Learns from at most ``rows`` rows of ``labels`` (doc_id, quality) and the texts of ``corpus`` (``docs`` if not
    given), but never from a row whose id is held out: crc32 of the id as text leaves 1 when divided by 3.  Rows without
    a label, an id or a text are scored like all others; an empty text has a score too.  Of repeated labels of one id the
    higher counts.  All columns of ``docs`` stay, but for those named like the new ones, which are replaced.
    """
    corpus = docs if corpus is None else corpus
    held_out = lambda: F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    sent = docs.sparkSession.sparkContext.broadcast(term_vectors(corpus))
    known = (labels.filter("quality is not null and doc_id is not null").filter(~held_out()).groupBy("doc_id")
             .agg(F.max("quality").alias("quality")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                yield pa.RecordBatch.from_arrays(
                    [piece.column("doc_id"), piece.column("quality").cast(pa.float64()),
                     pa.array(list(pooled(piece.column("text"), sent.value)), pa.list_(pa.float64()))], names=["doc_id", "y", "x"])

    labelled = corpus.select("doc_id", "text").join(F.broadcast(known), "doc_id")
    sample = sorted(labelled.mapInArrow(features, "doc_id long, y double, x array<double>").dropDuplicates(["doc_id"]).collect())
    x = np.array([r["x"] for r in sample]).reshape(len(sample), 2 * WIDTH)
    model = fit(x, np.array([r["y"] for r in sample]))

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                score = pa.array(model.score(pooled(piece.column("text"), sent.value)))
                yield pa.RecordBatch.from_arrays([*piece.columns, score], names=[*piece.schema.names, "score"])

    docs = docs.drop("held_out", "score", "predicted")
    scored = docs.mapInArrow(scores, docs.withColumn("score", F.lit(0.0)).schema)
    return scored.withColumns({"held_out": held_out(), "predicted": (F.col("score") >= 0.5).cast("int")})


def without_low_quality(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """``docs`` without the texts that are predicted to be of low quality.  All columns stay."""
    packed = docs.select("doc_id", "text", F.struct(*[c for c in docs.columns if c != "text"]).alias("row"))
    good = quality_scores(packed, labels, rows).filter("predicted = 1")
    return good.select(*[F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])
