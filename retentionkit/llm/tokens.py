"""Token ids of whole texts, with every distinct word encoded once per worker."""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from retentionkit.llm.wordbytes import LOWER, pieces, runs, text_buffer

MAX_KNOWN_WORDS = 700_000
WORDS_AT_ONCE = 500
LONG_WORD = 255

#: Lower-case Latin letters that normalisation leaves alone: a-z and U+00DF to U+00FF without the division sign.
PLAIN_WORD = re.compile(rb"(?:[a-z]|\xc3[\x9f-\xb6\xb8-\xbf])+")


def byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + k) for k, b in enumerate(others)}


class WordIds:
    """Encodes texts exactly as the tokenizer does, without special tokens added.

    It is for lower-casing byte-level BPE tokenizers that drop white space,
    split letters from signs and mark the last piece of each word.  There a
    text's ids are those of its words in turn, so a word is encoded once and
    found by its hash afterwards.  A text that spells a special token or has
    a word of over ``LONG_WORD`` bytes goes through the tokenizer as a whole.
    """

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        self.whole = Tokenizer.from_str(tokenizer_json)
        self.special = [t["content"].lower().encode() for t in spec["added_tokens"]]
        suffix = spec["model"]["end_of_word_suffix"]
        self.ends_word = np.zeros(max(spec["model"]["vocab"].values()) + 1, bool)
        self.ends_word[[k for token, k in spec["model"]["vocab"].items() if token.endswith(suffix)]] = True
        self.pieces = Tokenizer.from_str(json.dumps(spec | {"normalizer": None, "added_tokens": [], "pre_tokenizer": {"type": "WhitespaceSplit"}}))
        self.letters = str.maketrans({chr(b): letter for b, letter in byte_letters().items() if b != 32})
        self._forget()

    def _forget(self) -> None:
        #: Hashes in order, where the ids of each word start in the pool, and how many they are.
        self.hashes, self.start, self.count = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.pool = np.zeros(0, np.uint32)

    def word_ids(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of lower-case words, one after another, and the number of ids of each."""
        plain = np.array([PLAIN_WORD.fullmatch(w) is not None for w in words], bool)
        easy, hard = [w for w, p in zip(words, plain) if p], [w for w, p in zip(words, plain) if not p]
        lines = [b" ".join(easy[k : k + WORDS_AT_ONCE]).decode("latin-1").translate(self.letters) for k in range(0, len(easy), WORDS_AT_ONCE)]
        ids = [np.array(e.ids, np.uint32) for e in self.pieces.encode_batch_fast(lines, add_special_tokens=False)]
        ids = np.concatenate([*ids, np.zeros(0, np.uint32)])
        counts = np.zeros(len(words), np.int64)
        counts[plain] = np.diff(np.flatnonzero(self.ends_word[ids]), prepend=-1)
        rest = [e.ids for e in self.whole.encode_batch_fast([w.decode("utf-8", "replace") for w in hard], add_special_tokens=False)]
        counts[~plain] = [len(r) for r in rest]
        out = np.empty(counts.sum(), np.uint32)
        mine = np.repeat(plain, counts)
        out[mine], out[~mine] = ids, np.concatenate([*(np.array(r, np.uint32) for r in rest), np.zeros(0, np.uint32)])
        return out, counts

    def _learn(self, hashes: np.ndarray, words: list[bytes]) -> None:
        """Adds words under their hashes, which come in order."""
        ids, counts = self.word_ids(words)
        at = np.searchsorted(self.hashes, hashes)
        self.start = np.insert(self.start, at, len(self.pool) + np.cumsum(counts) - counts)
        self.count = np.insert(self.count, at, counts)
        self.hashes, self.pool = np.insert(self.hashes, at, hashes), np.concatenate([self.pool, ids])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after another, and the bounds of the texts in them."""
        data, bounds = text_buffer(texts)
        data = LOWER[data]
        found, before, odd = [np.zeros(0, np.uint32)], np.zeros(len(bounds), np.int64), set()
        for a, b in pieces(data, bounds):
            part = data[a:b]
            start, end, hashes = runs(part, bounds[(bounds >= a) & (bounds <= b)] - a)
            distinct, first, which = np.unique(hashes, return_index=True, return_inverse=True)
            at = np.minimum(np.searchsorted(self.hashes, distinct), max(0, len(self.hashes) - 1))
            new = self.hashes[at] != distinct if len(self.hashes) else np.ones(len(distinct), bool)
            if new.any():
                if len(self.hashes) > MAX_KNOWN_WORDS:
                    self._forget()
                    new[:] = True
                raw, s, e = part.tobytes(), start[first[new]].tolist(), end[first[new]].tolist()
                self._learn(distinct[new], [raw[i:j] if j - i <= LONG_WORD else b"" for i, j in zip(s, e)])
                at = np.searchsorted(self.hashes, distinct)
            count = self.count[at][which]
            after = np.cumsum(count)
            found.append(self.pool[np.repeat(self.start[at][which] - (after - count), count) + np.arange(count.sum())])
            # Each word adds its ids to every bound after it.
            before += np.concatenate([[0], after])[np.searchsorted(start, bounds - a)]
            long = np.flatnonzero(end - start > LONG_WORD)
            odd |= set((np.searchsorted(bounds, start[long] + a, "right") - 1).tolist())
        ids, raw = np.concatenate(found), data.tobytes()
        if any(s in raw for s in self.special):
            odd |= {k for k in range(len(texts)) if any(s in raw[bounds[k] : bounds[k + 1]] for s in self.special)}
        if not odd:
            return ids, before
        each = [ids[i:j] for i, j in zip(before[:-1], before[1:])]
        for k in odd:
            text = texts[k].as_py()
            each[k] = np.array(self.whole.encode(text if isinstance(text, str) else text.decode("utf-8", "replace"), add_special_tokens=False).ids, np.uint32)
        return np.concatenate(each), np.concatenate([[0], np.cumsum([len(e) for e in each])])


@lru_cache(maxsize=2)
def word_ids(tokenizer_json: str) -> WordIds:
    """One encoder per worker process, so that words stay known from task to task.

    A task has one core.  More threads would each keep memory of their own, so
    the encoder uses one, unless ``TOKENIZERS_PARALLELISM`` is set.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordIds(tokenizer_json)


def read_tokenizer(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()
