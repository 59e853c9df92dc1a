"""Language models against a plain Kneser-Ney model, and by held-out accuracy."""

from __future__ import annotations

import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from retentionkit.llm import jobs, language
from retentionkit.llm.language import ORDER, LanguageModels, identify_language, ngrams


def plain_letters(text):
    out = [" "]
    for c in text or "":
        c = c.lower() if c.isalpha() else " "
        if c != " " or out[-1] != " ":
            out.append(c)
    return "".join(out)


def plain_grams(text, n=ORDER):
    whole = " " * (n - 1) + plain_letters(text)
    return [whole[k : k + n] for k in range(len(whole) - n + 1)]


def plain_probability(levels, gram, n_letters):
    """Interpolated Kneser-Ney over a list of count tables, longest first."""
    if not levels:
        return 1 / (n_letters + 1)
    counts = levels[0]
    once, twice = (sum(c == k for c in counts.values()) for k in (1, 2))
    discount = min(max(once / max(once + 2 * twice, 1), 0.1), 0.9)
    after = [c for g, c in counts.items() if g[:-1] == gram[:-1]]
    shorter = plain_probability(levels[1:], gram[1:], n_letters)
    return (max(counts.get(gram, 0) - discount, 0) + discount * len(after) * shorter) / sum(after) if after else shorter


def test_models_equal_plain_kneser_ney():
    r = random.Random(2)
    corpora = [[" ".join("".join(r.choice(letters) for _ in range(r.randint(1, 5))) for _ in range(12)) for _ in range(5)] for letters in ("abcd", "bcdé")]
    counts = [Counter(g for text in corpus for g in plain_grams(text)) for corpus in corpora]
    every = sorted(set(counts[0]) | set(counts[1]))
    key = {g: sum(ord(c) << 16 * (ORDER - 1 - k) for k, c in enumerate(g)) for g in every}
    every.sort(key=key.get)
    models = LanguageModels(["x", "y"], np.array([key[g] for g in every], np.uint64), np.array([[c[g] for c in counts] for g in every]))
    n_letters = len({g[-1] for g in every})
    tests = ["abca dcb", "éé b", "zzz", "a! b?", ""]
    got, _ = models.nats(tests)
    for k, corpus in enumerate(counts):
        levels = [corpus]
        for _ in range(ORDER - 1):
            levels.append(Counter(g[1:] for g in levels[-1]))
        for text, nats in zip(tests, got[:, k]):
            grams = plain_grams(text)
            assert nats == pytest.approx(-sum(math.log(plain_probability(levels, g, n_letters)) for g in grams) / len(grams), rel=1e-4)


def test_ngrams_do_not_depend_on_ranges(monkeypatch):
    texts = ["One, two -- three", None, "", "   four", "x" * 50 + "  " * 20 + "y", "Ünï 12 cöde", "!"]

    def all_grams():
        found = list(ngrams(texts))
        return np.concatenate([k for k, _ in found]).tolist(), np.concatenate([t for _, t in found]).tolist()

    whole = all_grams()
    assert whole[1] == [k for k, text in enumerate(texts) for _ in plain_grams(text)]
    for size in (1, 2, 3, 7):
        monkeypatch.setattr(language, "CHARS_AT_ONCE", size)
        assert all_grams() == whole


@pytest.mark.parametrize(("cells", "divided"), [(language.CELLS, False), (100_000, True)])
def test_every_ngram_counts(spark, monkeypatch, cells, divided):
    monkeypatch.setattr(language, "CELLS", cells)
    # Invented words of random letters, so that nearly every n-gram is a new one.
    r = random.Random(5)
    rows = [(k, "".join(r.choices("abcdefghijklmnopqrstuvwxyzäöüéèà ", k=400)), "xy"[k % 2]) for k in range(300)]
    examples = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    learned = language.learn_languages(examples)
    assert (len(learned.pieces) > 1) == divided
    counted = examples.where(F.pmod(F.xxhash64("doc_id"), F.lit(50)) != 0).collect()
    counts = [Counter(k for keys, _ in ngrams([d.text for d in counted if d.lang == lang]) for k in keys.tolist()) for lang in "xy"]
    every = sorted(set(counts[0]) | set(counts[1]))
    whole = LanguageModels(["x", "y"], np.array(every, np.uint64), np.array([[c[g] for c in counts] for g in every]))
    texts = [text for _, text, _ in rows[:40]] + ["Ωmega abc", "", None, "12", rows[0][1]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = [d.nats for d in learned.with_nats(docs, "nats").orderBy("doc_id").collect()]
    for nats, letters, found in zip(*whole.nats(texts), got):
        assert found == (pytest.approx(nats.tolist(), rel=1e-6) if letters else None)


def test_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    got = jobs.text_languages(spark, folder).join(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang"), "doc_id")
    right, n = got.where("held_out and lang is not null").agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int")), F.count("*")).first()
    assert right >= 0.99 and n > 1000
    assert got.where("score < 0 or score > 1 or score is null or lang_pred is null").isEmpty()


def test_odd_texts(spark):
    examples = spark.createDataFrame([(k, t, lang) for k in range(40) for t, lang in ((f"the house and the tree {k}", "en"), ("das haus und der baum", "de"), (None, "fr"), ("la maison", None))], "doc_id long, text string, lang string")
    docs = spark.createDataFrame([(1, "the tree", "a"), (2, None, "a"), (3, "", "a"), (4, "12 + 3 = ?", "a"), (5, "das haus " * 60_000, "a"), (5, "der baum", "a"), (None, "the house", "a"), (7, "漢字", "a")], "doc_id long, text string, Score string")
    rows = identify_language(docs, examples).collect()
    assert [r.lang_pred for r in rows[:7]] == ["en", "und", "und", "und", "de", "de", "en"]
    assert rows[7].lang_pred in ("de", "en") and not rows[7].accepted
    assert [c.lower() for c in identify_language(docs, examples).columns] == ["doc_id", "text", "lang_pred", "score", "accepted"]
    assert {r.lang_pred for r in identify_language(docs, examples.limit(0)).collect()} == {"und"}
    assert identify_language(docs.limit(0), examples).count() == 0
