"""Rows made up for the tests of the corpus operators."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def made_up_docs(spark, n=300, seed=1, extra=()):
    """Invented prose with exact copies, near copies, empty and null texts and repeated rows."""
    r = random.Random(seed)
    words = ["".join(r.choice("abdegilmnorstu") for _ in range(r.randint(2, 8))) for _ in range(400)]
    texts = [" ".join(r.choice(words) for _ in range(r.randint(1, 300))) for _ in range(n)]
    for k in range(0, n, 7):
        texts[k] = texts[k // 2]
    for k in range(3, n, 11):
        changed = texts[k // 3].split()
        changed[len(changed) // 2] = "changed"
        texts[k] = " ".join(changed)
    texts[5], texts[6], texts[8] = None, "", " \n\t "
    rows = [(k, t, "en", f"s{k % 5}" if k % 17 else None, len(t or "")) for k, t in enumerate(texts)]
    rows += [rows[10], rows[10], (20, "another text under a used id", "en", "s1", 28), (None, "a text without an id", "en", "s1", 20), (None, texts[30], "en", "s1", 20)]
    return spark.createDataFrame(rows + list(extra), SCHEMA)
