"""Longest-match counts against plain matching; classifiers by held-out accuracy."""

from __future__ import annotations

import json
import math
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from retentionkit.llm import jobs, piece_counts, quality, toxicity, wordbytes
from retentionkit.llm.quality import quality_score
from retentionkit.llm.tokens import read_tokenizer
from retentionkit.llm.toxicity import toxicity_score
from tests.llm.helpers import SCHEMA, made_up_docs


def plain_count(word, vocabulary):
    n, at = 0, 0
    while at < len(word):
        end = next((e for e in range(len(word), at, -1) if word[at:e] in vocabulary), None)
        if end is None:
            return 1
        n, at = n + 1, end
    return n


def test_automaton_matches_plain_longest_match():
    r = random.Random(5)
    for _ in range(30):
        vocabulary = {"".join(r.choice("abc") for _ in range(r.randint(1, 5))) for _ in range(r.randint(1, 12))}
        match = piece_counts.LongestMatch(sorted(vocabulary))
        for _ in range(200):
            word = "".join(r.choice("abc") for _ in range(r.randint(0, 12)))
            assert match.count(word) == plain_count(word, vocabulary)


def test_counts_of_whole_texts():
    spec = read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    counter = piece_counts.PieceCounter(spec)
    vocabulary = {p.replace("</w>", "") for p in json.loads(spec)["model"]["vocab"]}
    texts = ["The weather, isn't it?\nGood!!", "Überall naïveté 123", None, "", "<|endoftext|> " * 3, "x" * 5000]
    for text, got in zip(texts, counter.count(pa.array(texts, pa.string()))):
        words = counter.tokenizer.pre_tokenizer.pre_tokenize_str(counter.tokenizer.normalizer.normalize_str(text or ""))
        assert got == sum(plain_count(w, vocabulary) for w, _ in words)
    # No word of known letters gets stuck at its end.
    assert counter.count(pa.array(["x" * 2000]))[0] > 100


@pytest.mark.parametrize("job, label, modulus, remainder, least", [(jobs.quality_scores, "quality", 3, 1, 0.97), (jobs.toxicity_scores, "toxic", 5, 0, 0.95)])
def test_held_out_accuracy(spark, data_root, job, label, modulus, remainder, least):
    folder = os.path.join(data_root, "sf0.1")
    got = job(spark, folder)
    assert got.count() == spark.read.parquet(f"{folder}/documents.parquet").count()
    rows = got.join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("held_out").select("score", "predicted", F.col(label).alias("label")).collect()
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)
    assert sum(r.predicted == r.label for r in rows) / len(rows) >= least


@pytest.mark.parametrize("score", [quality_score, toxicity_score])
def test_odd_rows_get_a_score(spark, score):
    docs = made_up_docs(spark, 40)
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("label")).unionByName(spark.createDataFrame([(None, 1), (3, None)], "doc_id long, label int"))
    for some in (labels, labels.where("label = 1"), labels.limit(0)):
        rows = docs.select(score(docs, some).alias("p")).collect()
        assert len(rows) == docs.count() and all(0 <= r.p <= 1 for r in rows)
    assert spark.createDataFrame([], SCHEMA).select(score(spark.createDataFrame([], SCHEMA), labels).alias("p")).count() == 0


def test_toxic_features_do_not_depend_on_ranges(monkeypatch):
    texts = pa.array(["one two three four five six seven eight nine ten " * 3, "short", None, "a b", " " * 90 + "c d" + " " * 90 + "e f"])
    whole = toxicity.distinct_features(texts)
    monkeypatch.setattr(wordbytes, "BYTES_AT_ONCE", 32)
    assert [x.tolist() for x in toxicity.distinct_features(texts)] == [x.tolist() for x in whole]


def test_a_long_text_gets_the_score_of_its_distinct_features(spark):
    # Made up for the test: "vile" stands for toxic words, "kind" for others.
    docs = spark.createDataFrame([(k, f"{'vile' if k % 2 else 'kind'} word{k}") for k in range(200)], "doc_id long, text string")
    score = toxicity_score(docs, docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("label")))
    unit, times = "kind day . ", 3 * wordbytes.BYTES_AT_ONCE // 11
    texts = [(0, unit * 3), (1, unit * times), (2, "vile . " + unit * 3), (3, "vile . " + unit * times), (4, "kind")]
    got = {r.doc_id: r.p for r in spark.createDataFrame(texts, "doc_id long, text string").coalesce(1).select("doc_id", score.alias("p")).collect()}
    assert got[0] < 0.5 and got[0] < got[2]
    assert got[1] == pytest.approx(got[0], rel=1e-9) and got[3] == pytest.approx(got[2], rel=1e-9) and got[4] == pytest.approx(got[0], rel=1e-9)


@pytest.mark.parametrize("score", [quality_score, toxicity_score])
def test_scores_do_not_depend_on_the_layout_of_the_rows(spark, score):
    docs = made_up_docs(spark, 120)
    labels = docs.where("doc_id is not null").select("doc_id", (F.length("text") > 300).cast("int").alias("label")).where("label is not null").distinct()
    one, many = docs.coalesce(1).orderBy("text"), docs.repartition(7, "n_chars")
    a, b = (sorted(((r.doc_id or -1, r.text or "", r.p) for r in d.select("doc_id", "text", score(d, labels).alias("p")).collect())) for d in (one, many))
    assert [x[:2] for x in a] == [x[:2] for x in b]
    assert [x[2] for x in a] == pytest.approx([x[2] for x in b], abs=1e-9)


def word_lists(texts):
    """The hashed words of each text, one text at a time."""
    return [[int(h) for hashes, _ in wordbytes.word_hashes(pa.array([t], pa.string())) for h in hashes] for t in texts]


def test_word_vectors_and_pools_match_plain_loops():
    texts = ["good day to you", None, "", "word", "to you to you to", "a, b. c!"]
    sums = np.zeros((quality.BUCKETS, quality.DIMENSIONS))
    for words in word_lists(texts):
        for i, word in enumerate(words):
            for j in range(max(0, i - quality.REACH), min(len(words), i + quality.REACH + 1)):
                if j != i:
                    for place, sign in ((0, 16), (8, 17)):
                        sums[word >> 50, (words[j] >> place) % quality.DIMENSIONS] += 1 - 2 * (words[j] >> sign & 1)
    assert (quality.neighbour_sums(pa.array(texts)).reshape(sums.shape) == sums).all()

    vectors = np.random.default_rng(0).normal(size=sums.shape)
    for words, got in zip(word_lists(texts), quality.pooled(pa.array(texts), vectors)):
        rows, n = [vectors[w >> 50] for w in words], max(1, len(words))
        zero = np.zeros(quality.DIMENSIONS)
        want = np.concatenate([sum(rows, zero) / n, sum((a * b for a, b in zip(rows, rows[1:])), zero) / n])
        assert got == pytest.approx(want)


def test_ftrl_steps_match_plain_loops():
    r = random.Random(3)
    examples = [np.array(sorted(r.sample(range(12), r.randint(0, 6)))) for _ in range(90)]
    labels = np.array([float(3 in e) for e in examples])
    model, z, n, bias = toxicity.Ftrl(l1=0.5), {}, {}, 1 << toxicity.FEATURE_BITS

    def weight(f):
        at, seen = z.get(f, 0.0), n.get(f, 0.0)
        return 0.0 if abs(at) <= model.l1 else -(at - math.copysign(model.l1, at)) / ((model.beta + math.sqrt(seen)) / model.alpha + model.l2)

    for k in range(0, 90, 3):
        model.learn([e.astype(np.int64) for e in examples[k : k + 3]], labels[k : k + 3])
        gradients = {}
        for e, label in zip(examples[k : k + 3], labels[k : k + 3]):
            used = [*map(int, e), bias]
            error = 1 / (1 + math.exp(-sum(map(weight, used)))) - label
            for f in used:
                gradients.setdefault(f, []).append(error)
        old = {f: weight(f) for f in gradients}
        for f, errors in gradients.items():
            seen, more = n.get(f, 0.0), sum(x * x for x in errors)
            z[f] = z.get(f, 0.0) + sum(errors) - (math.sqrt(seen + more) - math.sqrt(seen)) / model.alpha * old[f]
            n[f] = seen + more
    got = model.weights()
    assert got[[*range(12), bias]] == pytest.approx([weight(f) for f in [*range(12), bias]])
    assert np.count_nonzero(got) == sum(weight(f) != 0 for f in z) > 0
