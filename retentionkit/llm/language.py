"""The language of a text, by character models with interpolated Kneser-Ney smoothing.

One model is learned for each language from all example texts.  A text gets the
language whose model needs the fewest nats a character for it.  What the models
know lies in sorted arrays of n-gram hashes, one for each order, with one column
a language, so a single search serves all languages.
"""

from __future__ import annotations

import math
import pickle
import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retentionkit.llm.common import cut, hidden, stored
from retentionkit.llm.wordbytes import mixed

ORDER = 4
SPACE = 32
CHARS_AT_ONCE = 1 << 18
CELLS = 1 << 24
"""About how many n-grams, times languages, one task holds at once. More of them are divided over several pieces."""
UNKNOWN = "und"


@lru_cache(maxsize=1)
def letter_codes() -> np.ndarray:
    """For every code point, 16 bits that stand for its lower-case letter, or ``SPACE`` for all but letters and marks."""
    codes = np.full(0x110000, SPACE, np.uint16)
    for c in range(0x110000):
        if unicodedata.category(chr(c))[0] in "LM":
            low = ord(chr(c).lower()[0])
            # Letters beyond 16 bits share the places of the private-use area.
            codes[c] = low if low < 0x10000 else 0xE000 + low % 0x1900
    return codes


def ngrams(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For ranges of the texts: each character with the ones before it, packed 16 bits each, and the position of its text.

    Runs of other characters than letters count as one space, and each text
    starts with one.  How the texts are cut into ranges makes no difference.
    """
    pieces, size, before = [], 0, np.full(ORDER - 1, SPACE, np.uint16)

    def packed() -> tuple[np.ndarray, np.ndarray]:
        whole = letter_codes()[np.frombuffer("".join(p for _, _, p in pieces).encode("utf-32-le", "surrogatepass"), np.uint32)]
        text = np.repeat([t for t, _, _ in pieces], [len(p) for _, _, p in pieces])
        starts = np.cumsum([0] + [len(p) for _, _, p in pieces[:-1]])[[new for _, new, _ in pieces]]
        fresh = np.zeros(len(whole), bool)
        fresh[starts] = True
        keep = (whole != SPACE) | (np.concatenate([before[-1:], whole[:-1]]) != SPACE) | fresh
        whole, text, fresh = np.concatenate([before, whole[keep]]), text[keep], np.flatnonzero(fresh[keep])
        before[:] = whole[-len(before) :]
        if len(fresh):
            before[: max(0, fresh[-1] + 2 * len(before) - len(whole))] = SPACE
        keys = whole[ORDER - 1 :].astype(np.uint64)
        for back in range(1, ORDER):
            earlier = whole[ORDER - 1 - back : len(whole) - back].copy()
            for k in range(back):
                # What lies before a text's start is a space, not the text before it.
                earlier[fresh[fresh + k < len(earlier)] + k] = SPACE
            keys |= earlier.astype(np.uint64) << np.uint64(16 * back)
        return keys, text

    for k, text in enumerate(texts):
        text = " " + (text or "")
        for a in range(0, len(text), CHARS_AT_ONCE):
            piece = text[a : a + CHARS_AT_ONCE]
            pieces.append((k, a == 0, piece))
            size += len(piece)
            if size >= CHARS_AT_ONCE:
                yield packed()
                pieces, size = [], 0
    if pieces:
        yield packed()


def _summed(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    found, at = np.unique(np.concatenate(keys), return_inverse=True)
    return found, np.bincount(at, np.concatenate(counts)).astype(np.int64)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: dict[str, tuple[list, list]] = {}

    def out(lang: str) -> pa.RecordBatch:
        keys, counts = _summed(*held.pop(lang))
        return pa.RecordBatch.from_pydict({"lang": pa.repeat(lang, len(keys)), "ngram": keys.view(np.int64), "n": counts})

    for batch in batches:
        for lang in pc.unique(batch["lang"]).to_pylist():
            for keys, _ in ngrams(batch["text"].filter(pc.equal(batch["lang"], lang)).to_pylist()):
                all_keys, all_counts = held.setdefault(lang, ([], []))
                found, counts = np.unique(keys, return_counts=True)
                all_keys.append(found)
                all_counts.append(counts)
                if sum(map(len, all_keys)) > 1 << 21:
                    merged = _summed(all_keys, all_counts)
                    held[lang] = ([merged[0]], [merged[1]])
                    if len(merged[0]) > 1 << 20:
                        yield out(lang)
    for lang in list(held):
        yield out(lang)


class SortedHashes:
    """Finds hashes in a sorted array, each from the place that its first bits point to."""

    def __init__(self, hashes: np.ndarray):
        bits = max(1, len(hashes).bit_length())
        self.shift = np.uint64(64 - bits)
        self.first = np.searchsorted(hashes, np.arange(1 << bits, dtype=np.uint64) << self.shift).astype(np.int32)
        self.hashes = np.append(hashes, np.uint64(2**64 - 1))

    def find(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The place of each hash, and whether it is there at all."""
        at = self.first[wanted >> self.shift]
        here = self.hashes[at]
        behind = np.flatnonzero(here < wanted)
        while len(behind):
            at[behind] += 1
            here[behind] = self.hashes[at[behind]]
            behind = behind[here[behind] < wanted[behind]]
        known = (here == wanted) & (at < len(self.hashes) - 1)
        return np.minimum(at, len(self.hashes) - 2), known


class LanguageModels:
    """Character models of several languages over one set of n-grams."""

    def __init__(self, languages: list[str], ngram: np.ndarray, counts: np.ndarray, shared: tuple | None = None):
        """``counts`` has a row for each of the distinct ``ngram`` and a column for each language.

        If these are only the n-grams with some middle characters, ``shared`` tells
        about all of them: how many of the two highest orders occur once and twice in
        each language, and the n-grams of two characters with their counts.
        """
        self.languages = languages
        seldom, pairs = shared or ([], None)
        levels = [(ngram, counts.astype(np.float64))]
        for _ in range(ORDER - 1):
            if pairs and len(levels) == ORDER - 2:
                levels.append(pairs)
                continue
            # A shorter n-gram counts once for every different character before it.
            ngram, counts = levels[-1]
            shorter, at = np.unique(ngram & np.uint64((1 << 16 * (ORDER - len(levels))) - 1), return_inverse=True)
            levels.append((shorter, np.stack([np.bincount(at, c > 0, len(shorter)) for c in counts.T], 1)))
        self.unseen = 1 / (len(levels[-1][0]) + 1)
        self.hashes, self.logs, self.contexts, self.weights = [], [], [], []
        below, below_ngram = np.full((1, len(languages)), self.unseen), None
        for level, (ngram, counts) in reversed(list(enumerate(levels))):
            once, twice = seldom[level] if level < len(seldom) else ((counts == 1).sum(0), (counts == 2).sum(0))
            discount = np.clip(once / np.maximum(once + 2 * twice, 1), 0.1, 0.9)
            context, at = np.unique(ngram >> np.uint64(16), return_inverse=True)
            total = np.stack([np.bincount(at, c, len(context)) for c in counts.T], 1)
            kinds = np.stack([np.bincount(at, c > 0, len(context)) for c in counts.T], 1)
            # How much of a context's probability is left to the shorter one; all, if the language never had it.
            weight = np.where(total > 0, discount * kinds / np.maximum(total, 1), 1.0)
            if below_ngram is not None:
                below = below[np.searchsorted(below_ngram, ngram & np.uint64((1 << 16 * len(self.hashes)) - 1))]
            here = np.maximum(counts - discount, 0) / np.maximum(total[at], 1) + weight[at] * below
            for keys, values, arrays, tables in ((ngram, np.log(here), self.hashes, self.logs), (context, np.log(weight), self.contexts, self.weights)):
                hashes = mixed(keys)
                order = np.argsort(hashes)
                arrays.append(SortedHashes(hashes[order]))
                tables.append(values[order].astype(np.float32))
            below, below_ngram = here, ngram

    def log_probabilities(self, ngram: np.ndarray) -> np.ndarray:
        """For each n-gram and language, the log probability of its last character after the ones before."""
        at, known = self.hashes[-1].find(mixed(ngram))
        found, left = self.logs[-1].take(at, axis=0), np.flatnonzero(~known)
        found[left] = 0
        for n in range(ORDER, 0, -1):
            # What the longer model leaves to the shorter one, and then that one's probability where it has any.
            at, known = self.contexts[n - 1].find(mixed((ngram[left] & np.uint64((1 << 16 * n) - 1)) >> np.uint64(16)))
            found[left[known]] += self.weights[n - 1][at[known]]
            if n > 1:
                at, known = self.hashes[n - 2].find(mixed(ngram[left] & np.uint64((1 << 16 * (n - 1)) - 1)))
                found[left[known]] += self.logs[n - 2][at[known]]
                left = left[~known]
        found[left] += np.float32(np.log(self.unseen))
        return found

    def nats(self, texts: list[str | None], among: tuple[list[int], int] | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Cross-entropy a character of each text in each language, and how many letters it has.

        ``among`` names the pieces whose n-grams count, and how many there are in all.
        """
        total, n, letters = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts)), np.zeros(len(texts))
        for keys, text in ngrams(texts):
            n += np.bincount(text, minlength=len(texts))
            letters += np.bincount(text, keys & np.uint64(0xFFFF) != SPACE, len(texts))
            if among:
                own = np.isin(_piece((keys >> np.uint64(16) & np.uint64(0xFFFFFFFF)).astype(np.int64), among[1]), among[0])
                keys, text = keys[own], text[own]
            if len(keys):
                first = np.flatnonzero(np.diff(text, prepend=-1))
                total[text[first]] -= np.add.reduceat(self.log_probabilities(keys), first, axis=0, dtype=np.float64)
        return total / np.maximum(n, 1)[:, None], letters


def _piece(pair: np.ndarray | Column, pieces: int) -> np.ndarray | Column:
    """The piece of the models that an n-gram belongs to, by its two middle characters."""
    return pair * 2654435 % 1000003 % pieces


def _own_share(nats: Column, own: Column, heat: Column) -> Column:
    """The probability of one language, from the cross-entropies of all."""
    best = F.array_min(nats)
    return F.exp((best - own) * heat) / F.aggregate(nats, F.lit(0.0), lambda total, x: total + F.exp((best - x) * heat))


@dataclass
class LearnedLanguages:
    """Models that all tasks can use, in as many pieces as it takes for one to fit into memory."""

    languages: list[str]
    pieces: list[tuple[Broadcast, list[int]]]
    """Each with the numbers of the n-grams that it is asked for."""
    heat: float = 1.0
    limits: dict[str, float] = field(default_factory=dict)

    def _asked(self, piece: int) -> Callable[[str], Column]:
        models, numbers = self.pieces[piece]
        among = len(self.pieces) > 1 and (numbers, sum(len(n) for _, n in self.pieces))

        @F.arrow_udf("array<double>")
        def nats(texts: pa.Array) -> pa.Array:
            found = []
            for a in range(0, len(texts), 256):
                some, letters = models.value.nats(texts.slice(a, 256).to_pylist(), among)
                bounds = pa.array(np.arange(len(some) + 1, dtype=np.int32) * some.shape[1])
                found.append(pa.ListArray.from_arrays(bounds, pa.array(some.ravel()), mask=pa.array(letters == 0)))
            return pa.concat_arrays(found) if found else pa.array([], pa.list_(pa.float64()))

        return nats

    def with_nats(self, docs: DataFrame, column: str) -> DataFrame:
        """Adds the cross-entropy a character of ``text`` in each language; null without a letter.

        With several pieces, every text is read once for each, and the parts are
        added up by text.
        """
        if len(self.pieces) == 1:
            return docs.withColumn(column, self._asked(0)("text"))
        key, part = hidden("text_key"), hidden("part")
        docs = docs.withColumn(key, F.sha2("text", 256))
        parts = [docs.select(key, F.lit(k).alias(part), self._asked(k)("text").alias(column)) for k in range(len(self.pieces))]
        once = reduce(DataFrame.union, parts).where(F.col(column).isNotNull()).groupBy(key, part).agg(F.any_value(column).alias(column))
        sums = once.groupBy(key).agg(F.array(*[F.sum(F.get(column, F.lit(k))) for k in range(len(self.languages))]).alias(column))
        return docs.join(sums, key, "left").drop(key)

    def calibrate(self, texts: DataFrame) -> None:
        """Fits on texts that were not counted: how sharp the scores are, and what cross-entropy a text of a language stays under."""
        place = F.array_position(F.lit(self.languages), F.col("lang"))
        judged = self.with_nats(texts.where(place > 0), "nats").where("nats is not null")
        judged = cut(judged.select("lang", "nats", F.get("nats", (place - 1).cast("int")).alias("own")))
        by_lang = judged.groupBy("lang").agg(F.count("own").alias("n"), F.percentile("own", F.lit(0.99)).alias("most"), F.stddev_pop("own").alias("spread")).collect()
        if sum(r.n for r in by_lang) < 2:
            return
        # Well above what nearly all texts of the language need.
        self.limits = {r.lang: r.most + r.spread + 0.1 for r in by_lang if r.n > 1}
        loss = -F.log(F.greatest(_own_share(F.col("nats"), F.col("own"), F.col("heat")), F.lit(1e-12)))
        heats = judged.withColumn("heat", F.explode(F.lit(np.geomspace(0.5, 64, 43).tolist())))
        self.heat = heats.groupBy("heat").agg(F.avg(loss).alias("loss")).orderBy("loss", "heat").first().heat


def learn_languages(examples: DataFrame) -> LearnedLanguages | None:
    """Models of every ``lang`` among ``examples`` (``doc_id``, ``text``, ``lang``), or none without any example.

    All n-grams of the whole texts count, but those of the few examples that
    calibrate the scores.  Where they are too many for one task, they are
    divided by their two middle characters.  What n-grams of different pieces
    share, such as how often two letters follow each other, is counted before
    and given to every piece, so the number of pieces makes no difference.
    """
    examples = examples.where("text is not null and lang is not null").select(F.xxhash64("doc_id").alias("key"), "text", F.col("lang").cast("string").alias("lang"))
    aside = F.pmod("key", F.lit(50)) == 0
    parts = examples.where(~aside).select("text", "lang").mapInArrow(_count_ngrams, "lang string, ngram long, n long")
    grams = stored(parts.groupBy("ngram", "lang").agg(F.sum("n").alias("n")))
    rare = [F.count_if(F.col("n") == 1).alias("once"), F.count_if(F.col("n") == 2).alias("twice")]
    # One row for each language.
    by_lang = grams.groupBy("lang").agg(F.count("n").alias("kinds"), *rare).orderBy("lang").collect()
    if not by_lang:
        return None
    languages = [r.lang for r in by_lang]
    pieces = -(-sum(r.kinds for r in by_lang) * max(4, len(languages)) // CELLS)
    grams = grams.select("ngram", (F.array_position(F.lit(languages), F.col("lang")) - 1).cast("int").alias("lang"), "n")

    def table(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        ngram, at = np.unique(rows["ngram"].to_numpy().view(np.uint64), return_inverse=True)
        counts = np.zeros((len(ngram), len(languages)), np.float32)
        counts[at, rows["lang"].to_numpy()] = rows["n"].to_numpy()
        return ngram, counts

    shared = None
    if pieces > 1:

        def shorter(longer: DataFrame, chars: int) -> DataFrame:
            return longer.groupBy(F.col("ngram").bitwiseAND(F.lit((1 << 16 * chars) - 1)).alias("ngram"), "lang").agg(F.count("n").alias("n"))

        triples = stored(shorter(grams, 3))
        rare_triples = {r.lang: r for r in triples.groupBy("lang").agg(*rare).collect()}
        seldom = [np.array([[r.once, r.twice] for r in rows]).T for rows in (by_lang, [rare_triples[k] for k in range(len(languages))])]
        # At most one row for every two letters and language.
        shared = grams.sparkSession.sparkContext.broadcast((seldom, table(shorter(triples, 2).toArrow())))

    def build(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        models = LanguageModels(languages, *table(rows), shared and shared.value)
        return pa.table({"piece": pa.array([key[0].as_py()], pa.int64()), "models": pa.array([pickle.dumps(models)], pa.binary())})

    pair = F.shiftright("ngram", 16).bitwiseAND(F.lit(0xFFFFFFFF))
    built = cut(grams.groupBy(_piece(pair, pieces).alias("piece")).applyInArrow(build, "piece long, models binary"))
    found = sorted(r.piece for r in built.select("piece").collect())
    # Any piece can tell what is left for n-grams with middles that were never seen.
    asked = {found[0]: sorted(set(range(pieces)) - set(found[1:]))}
    context = grams.sparkSession.sparkContext
    learned = LearnedLanguages(languages, [(context.broadcast(pickle.loads(built.where(F.col("piece") == k).first().models)), asked.get(k, [k])) for k in found])
    learned.calibrate(examples.where(aside).select("text", "lang"))
    return learned


def identify_language(docs: DataFrame, examples: DataFrame) -> DataFrame:
    """Every row of ``docs`` with ``lang_pred``, ``score`` and ``accepted``, by models of the languages in ``examples``.

    ``score`` (0 to 1) is the calibrated probability of ``lang_pred``.
    ``accepted`` is false where even the best model finds the text stranger than
    its own language's texts are.  A text that is null, empty or has no letter,
    or any text if there is no example, gets ``und`` and 0.  Languages that tie
    go by name.  Whole texts count, however long; equal texts get equal results.
    Input columns named like an output column are replaced.
    """
    learned = learn_languages(examples)
    kept = [c for c in docs.columns if c.lower() not in ("lang_pred", "score", "accepted")]
    if learned is None:
        return docs.select(*kept, F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(False).alias("accepted"))
    nats = F.col(hidden("nats"))
    best = F.array_min(nats)
    at = F.array_position(nats, best).cast("int") - 1
    limits = F.lit([learned.limits.get(lang, math.inf) for lang in learned.languages])
    return learned.with_nats(docs, hidden("nats")).select(
        *kept,
        F.coalesce(F.get(F.lit(learned.languages), at), F.lit(UNKNOWN)).alias("lang_pred"),
        F.coalesce(_own_share(nats, best, F.lit(learned.heat)), F.lit(0.0)).alias("score"),
        F.coalesce(best <= F.get(limits, at), F.lit(False)).alias("accepted"),
    )


def example_texts(docs: DataFrame, wanted: Column) -> DataFrame:
    """The rows of ``docs`` that ``wanted`` marks, as examples to learn from."""
    return docs.where(wanted).select("doc_id", "text", "lang")
