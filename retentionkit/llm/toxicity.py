"""Toxicity by logistic regression over hashed word n-grams, trained with FTRL-proximal.

Features are single words, pairs of neighbours and pairs with one word between
them.  Each weight has a learning rate of its own, and the L1 term keeps a
weight at zero until there is evidence for it, so the model that is sent to
every task is small.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retentionkit.llm.common import labelled_sample
from retentionkit.llm.quality import sigmoid
from retentionkit.llm.wordbytes import mixed, word_hashes

FEATURE_BITS = 20
MAX_EXAMPLES = 20_000
"""Most labelled documents that the weights are fitted on, taken by hash of their id."""


def features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For ranges of the texts: hashed features, and the position of the text of each.

    A text of several ranges also has the pairs that cross from one to the next.
    """
    hashes, text = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    for new, of in word_hashes(texts, lower=True):
        before = len(hashes[-2:])
        hashes, text = np.concatenate([hashes[-2:], new]), np.concatenate([text[-2:], of])
        found, where = [new], [of]
        for lag, salt in ((1, 0x9E3779B97F4A7C15), (2, 0xC2B2AE3D27D4EB4F)):
            near = np.flatnonzero(text[lag:] == text[:-lag])
            near = near[near + lag >= before]
            found.append(mixed(hashes[near] * np.uint64(salt) + hashes[near + lag]))
            where.append(text[near])
        yield (np.concatenate(found) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64), np.concatenate(where)


def distinct_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each feature of each text once, in order of the texts, and the bounds of the texts."""
    found = [np.unique((text << FEATURE_BITS) | feature) for feature, text in features(texts)]
    pairs = np.unique(np.concatenate([*found, np.zeros(0, np.int64)]))
    return (pairs & ((1 << FEATURE_BITS) - 1)).astype(np.int32), np.searchsorted(pairs >> FEATURE_BITS, np.arange(len(texts) + 1))


class Ftrl:
    """FTRL-proximal for logistic regression on binary features; the last weight is the bias."""

    def __init__(self, alpha: float = 3.0, beta: float = 1.0, l1: float = 4.0, l2: float = 0.0):
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2
        self.z, self.n = np.zeros((1 << FEATURE_BITS) + 1), np.zeros((1 << FEATURE_BITS) + 1)

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        return np.where(np.abs(z) <= self.l1, 0, -(z - np.sign(z) * self.l1) / ((self.beta + np.sqrt(n)) / self.alpha + self.l2))

    def learn(self, examples: list[np.ndarray], labels: np.ndarray) -> None:
        """One step per coordinate for a few texts, given the features of each."""
        text = np.repeat(np.arange(len(examples)), [len(e) + 1 for e in examples])
        at, which = np.unique(np.concatenate([np.append(e, 1 << FEATURE_BITS) for e in examples]), return_inverse=True)
        w = self.weights(at)
        error = sigmoid(np.bincount(text, w[which], len(examples))) - labels
        g, g2 = np.bincount(which, error[text], len(at)), np.bincount(which, error[text] ** 2, len(at))
        self.z[at] += g - (np.sqrt(self.n[at] + g2) - np.sqrt(self.n[at])) / self.alpha * w
        self.n[at] += g2


def packed_features(texts: pa.Array) -> pa.Array:
    """The distinct features of each text, as the bytes of 32-bit numbers."""
    found, bounds = distinct_features(texts)
    return pa.array([found[a:b].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary())


def fit(sample: DataFrame, epochs: int = 3) -> np.ndarray:
    """Weights (bias last) from ``label`` and ``text`` of a bounded sample.

    All tasks turn texts into features; one task learns from these.
    """

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, examples, labels, places = Ftrl(), [], [], []
        for batch in batches:
            examples += [np.frombuffer(f, np.int32) for f in batch["features"].to_pylist()]
            labels += batch["label"].to_pylist()
            places += batch["place"].to_pylist()
        same = np.lexsort((labels, places))
        for epoch in range(epochs):
            order = same[np.random.default_rng(epoch).permutation(len(labels))]
            for k in range(0, len(order), 32):
                some = order[k : k + 32]
                model.learn([examples[i] for i in some], np.array([labels[i] for i in some]))
        w = model.weights()
        at = np.flatnonzero(w)
        yield pa.RecordBatch.from_pydict({"feature": at, "weight": w[at]})

    features_of = F.arrow_udf(packed_features, "binary")
    found = sample.select(F.col("label").cast("int"), features_of("text").alias("features"), "place").coalesce(1).mapInArrow(learn, "feature long, weight double").toArrow()
    weights = np.zeros((1 << FEATURE_BITS) + 1, np.float32)
    weights[found["feature"].to_numpy()] = found["weight"].to_numpy()
    return weights


def toxicity_score(docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES) -> Column:
    """A column over ``text``: the probability that a document is toxic, from 0 to 1.

    ``labels`` has ``doc_id`` and ``label`` (1 toxic, 0 not; null rows are
    left out).  The weights are fitted on at most ``max_examples`` of them.
    Without labels every score is 0.5.  A null text counts as empty.
    """
    weights = docs.sparkSession.sparkContext.broadcast(fit(labelled_sample(docs, labels, max_examples)))

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        w, total, seen = weights.value, np.full(len(texts), float(weights.value[-1])), np.zeros(0, np.int64)
        for feature, text in features(texts):
            some = np.flatnonzero(w[feature])
            pair = np.setdiff1d((text[some] << FEATURE_BITS) | feature[some], seen)
            total += np.bincount(pair >> FEATURE_BITS, w[pair & ((1 << FEATURE_BITS) - 1)], len(texts))
            # Only the last text of a range can go on in the next, where its features don't count again.
            seen = np.concatenate([seen, pair])
            seen = seen[seen >> FEATURE_BITS == seen.max(initial=0) >> FEATURE_BITS]
        return pa.array(sigmoid(total))

    return score("text")
