"""Score texts for quality with random-indexing word vectors and a small network.

Each word has a fixed sparse random vector; its context vector is the sum of
its neighbours' random vectors over the training texts. A document is the mean
of its words' vectors. A two-layer network turns that into a probability, and a
temperature fitted on texts it hasn't seen makes the probability honest. Words
are hashed to a fixed number of rows, so the model has the same few megabytes
for every corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from affinity.llm.common import broadcast_if_small, settle
from affinity.llm.words import hash_words, slices

ROW_BITS, DIMENSIONS, NONZERO, HIDDEN = 14, 64, 6, 32
CHUNK = 1 << 16


def word_rows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The vector row of each word; runs of letters and runs of marks are words of their own."""
    hashes, bounds = hash_words(texts, lower=False, marks_apart=True)
    return (hashes >> np.uint64(64 - ROW_BITS)).astype(np.int64), bounds


def index_vectors(seed: int = 0) -> np.ndarray:
    """A few entries of 1 or -1 in each row."""
    rng = np.random.default_rng(seed)
    out = np.zeros((1 << ROW_BITS, DIMENSIONS), np.float32)
    places = rng.random(out.shape).argpartition(NONZERO, axis=1)[:, :NONZERO]
    np.put_along_axis(out, places, rng.choice(np.array([-1, 1], np.float32), places.shape), axis=1)
    return out


def context_vectors(rows: np.ndarray, window: int = 2) -> np.ndarray:
    """Each word's own random vector plus the mean of its neighbours'."""
    index = index_vectors()
    total, counts = np.zeros_like(index), np.bincount(rows, minlength=len(index))
    for low in range(0, len(rows), CHUNK):
        own = index[rows[max(low - window, 0) : low + CHUNK + window]]
        near = np.zeros_like(own)
        for k in range(1, window + 1):
            near[k:] += own[:-k]
            near[:-k] += own[k:]
        skip = min(low, window)
        part, near = rows[low : low + CHUNK], near[skip : skip + CHUNK]
        order = np.argsort(part, kind="stable")
        words, starts = np.unique(part[order], return_index=True)
        total[words] += np.add.reduceat(near[order], starts, axis=0)
    return (index + total / np.maximum(counts, 1)[:, None] / window).astype(np.float32)


def pool(rows: np.ndarray, bounds: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """The mean vector of each text's words and its length; zeros for a text without words.

    Vectors of different words cancel out, so the mean is long where a text repeats few words.
    """
    out = np.zeros((len(bounds) - 1, vectors.shape[1]), np.float64)
    for low in range(0, len(rows), CHUNK):
        high = min(low + CHUNK, len(rows))
        first = int(np.searchsorted(bounds, low, side="right")) - 1
        last = int(np.searchsorted(bounds, high))
        texts = np.arange(first, last)
        texts = texts[bounds[texts + 1] > bounds[texts]]
        starts = np.maximum(bounds[texts] - low, 0)
        out[texts] += np.add.reduceat(vectors[rows[low:high]], starts, axis=0)
    out /= np.maximum(np.diff(bounds), 1)[:, None]
    return np.column_stack([out, np.linalg.norm(out, axis=1)])


class QualityModel:
    """Word vectors, the network's two layers and the temperature."""

    def __init__(self, texts: list[str | None], labels: np.ndarray, seed: int = 0, steps: int = 1500, rate: float = 0.01) -> None:
        rng = np.random.default_rng(seed)
        self.prior, self.layers = float(labels.mean()) if len(labels) else 0.5, None
        if len(set(labels.tolist())) < 2:
            return  # nothing to tell apart
        rows, bounds = word_rows(pa.array(texts, pa.large_string()))
        self.vectors = context_vectors(rows)
        x = pool(rows, bounds, self.vectors)
        self.center, self.scale = x.mean(axis=0), x.std(axis=0) + 1e-6
        x, y = (x - self.center) / self.scale, labels.astype(np.float64)
        unseen = rng.random(len(y)) < 0.2
        if len(set(y[~unseen])) < 2 or not unseen.any():
            unseen[:] = False
        self.temperature = 1.0
        self.layers = self._train(x[~unseen], y[~unseen], rng, steps, rate)
        if unseen.any():
            logits = self._logits(x[unseen])
            choices = np.geomspace(0.25, 16, 60)
            loss = [np.mean(np.logaddexp(0, logits / t) - y[unseen] * logits / t) for t in choices]
            self.temperature = float(choices[int(np.argmin(loss))])

    @staticmethod
    def _train(x: np.ndarray, y: np.ndarray, rng: np.random.Generator, steps: int, rate: float) -> list[np.ndarray]:
        """Adam on the log loss, with small weight decay, over random batches."""
        layers = [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN), rng.normal(0, HIDDEN**-0.5, HIDDEN), np.zeros(1)]
        means, squares = ([np.zeros_like(p) for p in layers] for _ in range(2))
        for step in range(1, steps + 1):
            at = rng.integers(0, len(y), 512)
            hidden = np.tanh(x[at] @ layers[0] + layers[1])
            error = (1 / (1 + np.exp(-(hidden @ layers[2] + layers[3]))) - y[at]) / len(at)
            back = np.outer(error, layers[2]) * (1 - hidden**2)
            slopes = [x[at].T @ back + 1e-4 * layers[0], back.sum(axis=0), hidden.T @ error + 1e-4 * layers[2], error.sum(keepdims=True)]
            for p, g, m, s in zip(layers, slopes, means, squares):
                m += 0.1 * (g - m)
                s += 0.001 * (g**2 - s)
                p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
        return layers

    def _logits(self, x: np.ndarray) -> np.ndarray:
        return np.tanh(x @ self.layers[0] + self.layers[1]) @ self.layers[2] + self.layers[3]

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability that each text is good."""
        if self.layers is None:
            return np.full(len(texts), self.prior)
        x = (pool(*word_rows(texts), self.vectors) - self.center) / self.scale
        return 1 / (1 + np.exp(-np.clip(self._logits(x) / self.temperature, -500, 500)))


def fit(docs: DataFrame, labels: DataFrame, max_bytes: int = 32 << 20) -> QualityModel:
    """Fit on labelled documents: ``docs`` (doc_id, text), ``labels`` (doc_id, quality 0 or 1).

    Takes a sample of about ``max_bytes`` of text, drawn by a hash of the id.
    Rows without an id or a label teach nothing.
    """
    known = labels.where("quality IS NOT NULL").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    # Only ids and sizes are joined to find the sampling rate; texts meet the few sampled labels.
    sizes = docs.select("doc_id", F.octet_length("text").alias("size"))
    total = sizes.join(known, "doc_id").agg(F.sum("size")).first()[0] or 0
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int((1 << 20) * min(1.0, max_bytes / max(total, 1)))
    sampled = broadcast_if_small(settle(known.where(chosen)))
    sample = docs.select("doc_id", "text").join(sampled, "doc_id").toArrow().sort_by("doc_id")
    return QualityModel(sample["text"].to_pylist(), sample["quality"].to_numpy().astype(np.int64))


def score_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id and score (0 to 1) of every row of ``docs`` (doc_id, text).

    Null and empty texts get the score of a text without words. Null and
    repeated ids are scored row by row; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = T.StructType([docs.schema["doc_id"], T.StructField("score", T.DoubleType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(shared.value.score(part.column("text")))], names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, schema)


def keep_good(docs: DataFrame, model: QualityModel, min_score: float = 0.5) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text scores at least ``min_score``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield part.filter(pa.array(shared.value.score(part.column("text")) >= min_score))

    return docs.mapInArrow(keep, docs.schema)
