"""Token counts by greedy longest match, in time linear in the text.

The vocabulary is a trie.  Each node knows where matching goes on when no
child fits, and how many pieces are complete by then.  So a word's count is a
sum of these numbers along its path; no piece is ever built, and no letter is
read twice.
"""

from __future__ import annotations

import json
from collections import deque
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from retentionkit.llm.tokens import MAX_KNOWN_WORDS, PLAIN_WORD, byte_letters
from retentionkit.llm.wordbytes import LOWER, pieces, runs, text_buffer


class LongestMatch:
    """Counts the pieces of a word when the longest vocabulary entry is taken again and again."""

    def __init__(self, vocabulary: list[str]):
        self.children: list[dict[str, int]] = [{}]
        entry = [False]
        for piece in vocabulary:
            node = 0
            for letter in piece:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    entry.append(False)
                node = self.children[node][letter]
            entry[node] = node > 0
        #: Where matching goes on, or -1 if the word can't be split, and the pieces completed on the way.
        self.next, self.done = [-1] * len(entry), [0] * len(entry)
        queue = deque([0])
        while queue:
            parent = queue.popleft()
            for letter, node in self.children[parent].items():
                queue.append(node)
                if entry[node]:
                    self.next[node], self.done[node] = 0, 1
                    continue
                at, done = self.next[parent], self.done[parent]
                while at >= 0 and letter not in self.children[at]:
                    at, done = self.next[at], done + self.done[at]
                if at >= 0:
                    self.next[node], self.done[node] = self.children[at][letter], done

    def count(self, word: str) -> int:
        """Pieces of ``word``; 1 for a word that the vocabulary can't spell."""
        node, total = 0, 0
        for letter in word:
            while letter not in self.children[node]:
                total, node = total + self.done[node], self.next[node]
                if node < 0:
                    return 1
            node = self.children[node][letter]
        while node:
            total, node = total + self.done[node], self.next[node]
            if node < 0:
                return 1
        return total


class PieceCounter:
    """Pieces of whole texts, with the tokenizer's own normalisation, words and vocabulary; each distinct word is counted once.

    An entry may stand anywhere in a word, whether or not it is one for the
    word's end.  Otherwise greedy matching would often get stuck there.
    """

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        suffix = spec["model"]["end_of_word_suffix"]
        self.match = LongestMatch(sorted({p.removesuffix(suffix) for p in spec["model"]["vocab"]} - {""}))
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.letters = str.maketrans({chr(b): letter for b, letter in byte_letters().items()})
        self.known: dict[int, int] = {}

    def word(self, word: bytes) -> int:
        if PLAIN_WORD.fullmatch(word):
            return self.match.count(word.decode("latin-1").translate(self.letters))
        text = self.tokenizer.normalizer.normalize_str(word.decode("utf-8", "replace"))
        return sum(self.match.count(part) for part, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text))

    def count(self, texts: pa.Array) -> np.ndarray:
        """Pieces of each text; null counts as empty."""
        data, bounds = text_buffer(texts)
        data, total, known = LOWER[data], np.zeros(len(texts) + 1, np.int64), self.known
        for a, b in pieces(data, bounds):
            part = data[a:b]
            start, end, hashes = runs(part, bounds[(bounds >= a) & (bounds <= b)] - a)
            distinct, first, which = np.unique(hashes, return_index=True, return_inverse=True)
            raw, values = part.tobytes(), distinct.tolist()
            if len(known) > MAX_KNOWN_WORDS:
                known.clear()
            for value, i, j in zip(values, start[first].tolist(), end[first].tolist()):
                if value not in known:
                    known[value] = self.word(raw[i:j])
            counts = np.fromiter(map(known.__getitem__, values), np.int64, len(values))[which]
            total += np.concatenate([[0], np.cumsum(counts)])[np.searchsorted(start, bounds - a)]
        return np.diff(total)


@lru_cache(maxsize=2)
def piece_counter(tokenizer_json: str) -> PieceCounter:
    return PieceCounter(tokenizer_json)


def piece_count(text: Column, tokenizer_json: str) -> Column:
    """Number of longest-match pieces of a text column; null and blank texts have 0."""

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        return pa.array(piece_counter(tokenizer_json).count(texts))

    return count(text)
