"""Document quality from random-indexing word vectors and a small neural network.

Every word has a fixed sparse random index vector.  A word's vector is the sum
of the index vectors of its neighbours over the whole corpus, so words used in
like company get like vectors.  A document is the mean of its word vectors,
and a two-layer network scores it.  Words share ``BUCKETS`` rows by hash, which
bounds the table however many words a corpus has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retentionkit.llm.common import labelled_sample
from retentionkit.llm.wordbytes import word_hashes

BUCKETS, DIMENSIONS, REACH = 1 << 14, 32, 2
MAX_EXAMPLES = 20_000
"""Most labelled documents that the network is fitted on, taken by hash of their id."""


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(50)).astype(np.int64)


def neighbour_sums(texts: pa.Array) -> np.ndarray:
    """What the texts add to the word vectors: a flat table of ``BUCKETS`` times ``DIMENSIONS``."""
    total = np.zeros(BUCKETS * DIMENSIONS)
    for hashes, text in word_hashes(texts):
        row = _bucket(hashes) * DIMENSIONS
        # An index vector has two non-zero places; place and sign come from the word's hash.
        places = [((hashes >> np.uint64(s)) & np.uint64(DIMENSIONS - 1)).astype(np.int64) for s in (0, 8)]
        signs = [1.0 - 2.0 * ((hashes >> np.uint64(s)) & np.uint64(1)) for s in (16, 17)]
        at, weight = [], []
        for lag in range(1, REACH + 1):
            near = np.flatnonzero(text[lag:] == text[:-lag])
            for place, sign in zip(places, signs):
                at += [row[near] + place[near + lag], row[near + lag] + place[near]]
                weight += [sign[near + lag], sign[near]]
        if at:
            total += np.bincount(np.concatenate(at), np.concatenate(weight), len(total))
    return total


def word_vectors(docs: DataFrame) -> np.ndarray:
    """Unit word vectors learned from every text of ``docs``, one row per bucket."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS * DIMENSIONS)
        for batch in batches:
            total += neighbour_sums(batch["text"])
        # Whole numbers, so their sum is the same in any order.
        yield pa.RecordBatch.from_pydict({"sums": [total.tobytes()]})

    def plus(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return a + b

    sums = docs.select("text").mapInArrow(add_up, "sums binary").rdd.map(lambda r: np.frombuffer(r.sums))
    table = sums.treeAggregate(np.zeros(BUCKETS * DIMENSIONS), plus, plus).reshape(BUCKETS, DIMENSIONS)
    return (table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def pooled(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Two pools of each text's word vectors: their mean, and the mean product of neighbouring ones.

    The second tells running text from repeated words.  A text without words
    has zeros.
    """
    width = vectors.shape[1]
    total, n = np.zeros((len(texts), 2 * width)), np.zeros(len(texts))
    for hashes, text in word_hashes(texts):
        if len(text):
            words = vectors[_bucket(hashes)]
            first = np.flatnonzero(np.diff(text, prepend=-1))
            total[text[first], :width] += np.add.reduceat(words, first, axis=0)
            words[:-1] *= words[1:]
            words[np.append(first[1:], len(text)) - 1] = 0
            total[text[first], width:] += np.add.reduceat(words, first, axis=0)
            n += np.bincount(text, minlength=len(texts))
    return total / np.maximum(n, 1)[:, None]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


class Network:
    """Inputs, one hidden layer of tanh units, and one output, whose logit is divided by a temperature."""

    def __init__(self, x: np.ndarray, y: np.ndarray, hidden: int = 64, epochs: int = 80, seed: int = 0):
        r = np.random.default_rng(seed)
        self.mean, self.scale, self.temperature = x.mean(0), x.std(0) + 1e-6, 1.0
        self.parameters = [r.normal(0, x.shape[1] ** -0.5, (x.shape[1], hidden)), np.zeros(hidden), r.normal(0, hidden**-0.5, hidden), np.zeros(1)]
        order = r.permutation(len(x))
        check, train = order[: len(x) // 5], order[len(x) // 5 :]
        speed, size, step = [np.zeros_like(p) for p in self.parameters], [np.zeros_like(p) for p in self.parameters], 0
        z = (x - self.mean) / self.scale
        for _ in range(epochs):
            r.shuffle(train)
            for k in range(0, len(train), 128):
                some, step = train[k : k + 128], step + 1
                for p, g, v, s in zip(self.parameters, self._gradients(z[some], y[some]), speed, size):
                    v += 0.1 * (g - v)
                    s += 0.001 * (g * g - s)
                    p -= 0.003 * (v / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
        if len(check):
            logits = self.logits(x[check])
            # The temperature with the least log loss on documents that the weights were not fitted on.
            self.temperature = min(np.geomspace(0.25, 8, 61), key=lambda t: np.logaddexp(0, np.where(y[check] == 1, -logits, logits) / t).mean())

    def _gradients(self, z: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
        w1, b1, w2, b2 = self.parameters
        h = np.tanh(z @ w1 + b1)
        error = (sigmoid(h @ w2 + b2) - y) / len(y)
        inner = error[:, None] * w2 * (1 - h * h)
        return [z.T @ inner + 1e-4 * w1, inner.sum(0), h.T @ error + 1e-4 * w2, error.sum(keepdims=True)]

    def logits(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.parameters
        return np.tanh((x - self.mean) / self.scale @ w1 + b1) @ w2 + b2

    def probability(self, x: np.ndarray) -> np.ndarray:
        return sigmoid(self.logits(x) / self.temperature)


def quality_score(docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES) -> Column:
    """A column over ``text``: the probability that a document is good, from 0 to 1.

    ``labels`` has ``doc_id`` and ``label`` (1 good, 0 bad; null rows are left
    out).  Word vectors come from all of ``docs``, the network from at most
    ``max_examples`` labelled rows.  Without two kinds of labels every score
    is the share of good ones, or 0.5.  A null text counts as empty.
    """
    spark = docs.sparkSession
    vectors = spark.sparkContext.broadcast(word_vectors(docs))

    @F.arrow_udf("array<double>")
    def pool(texts: pa.Array) -> pa.Array:
        return pa.array(list(pooled(texts, vectors.value)), pa.list_(pa.float64()))

    found = labelled_sample(docs, labels, max_examples).select("label", pool("text").alias("x"), "place").toArrow()
    found = found.sort_by([("place", "ascending"), ("label", "ascending")])
    y = found["label"].to_numpy().astype(float)
    if len(set(y)) < 2:
        return F.lit(float(y.mean()) if len(y) else 0.5)
    network = spark.sparkContext.broadcast(Network(np.array(found["x"].to_pylist()), y))

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(network.value.probability(pooled(texts, vectors.value)))

    return score("text")
