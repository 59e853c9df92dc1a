"""Conversation repair against a plain search over all edits."""

from __future__ import annotations

import hashlib
import random
from functools import lru_cache

import pytest

from retentionkit.llm import dialogues
from retentionkit.llm.dialogues import WHITE, repair_conversations, summarise_repairs

SCHEMA = "conv_id long, turn long, role string, text string, Stretch string"


def plain_repair(rows):
    """Cheapest cost, least audit and repaired lines, trying every edit from every row and state."""
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}
    seen, marked = set(), []
    for role, text in rows:
        fault = "blank" if not text.strip(WHITE) else "duplicate" if (role, text) in seen else "" if text.rstrip(WHITE)[-1] in ".!?" else "truncated"
        seen.add((role, text))
        marked.append((role, text, fault))

    @lru_cache(None)
    def best(k, last, inserted):
        ways = [(0, "", ())] if k == len(marked) and last in ("", "a") else []

        def way(cost, edit, line, rest):
            ways.append((cost + rest[0], edit + rest[1], line + rest[2]))

        if inserted < 3:
            for role in ("user", "assistant"):
                if role[0] in follows[last]:
                    way(3, "I", (role + ":",), best(k, role[0], inserted + 1))
        if k < len(marked):
            role, text, fault = marked[k]
            way(4, "D", (), best(k + 1, last, 0))
            if fault in ("", "truncated"):
                extra = 3 * (fault == "truncated")
                if role[:1] and role[:1] in follows[last]:
                    way(extra, "K", (f"{role}:{text}",), best(k + 1, role[0], 0))
                for new in ("user", "assistant"):
                    if new[0] in follows[last]:
                        way(extra + 3, "R", (f"{new}:{text}",), best(k + 1, new[0], 0))
        return min(ways, default=(10**6, "", ()))

    cost, audit, lines = best(0, "", 0)
    faults = [f for _, _, f in marked]
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(marked, marked[1:]))
    return cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest(), illegal, *(faults.count(f) for f in ("blank", "duplicate", "truncated"))


def made_up_chats(n, seed=3):
    """Conversations made up for the test, with wrong roles, gaps, blanks, repeats and cut-off sentences."""
    r, rows = random.Random(seed), []
    for conv in range(n):
        for turn in range(r.randint(1, 12)):
            role = r.choice(["system", "user", "user", "assistant", "assistant", "tool", "", None])
            text = r.choice(["Yes.", "No!", "why", "", " \n", None, "Good?\t", f"turn {turn}.", f"turn {turn}"])
            for _ in range(r.choice([1, 1, 1, 2])):
                rows.append((conv if conv else None, r.choice([turn, turn, turn * 2, None]), role, text, "other"))
    return rows


@pytest.mark.parametrize("at_once", [dialogues.ROWS_AT_ONCE, 3])
def test_every_repair_is_the_cheapest(spark, monkeypatch, at_once):
    monkeypatch.setattr(dialogues, "ROWS_AT_ONCE", at_once)
    rows = made_up_chats(60)
    got = {r.conv_id: r for r in summarise_repairs(repair_conversations(spark.createDataFrame(rows, SCHEMA))).collect()}
    assert len(got) == 60
    for conv, r in got.items():
        mine = sorted(((t is not None, t or 0, role if role is not None else " ", text if text is not None else " ") for c, t, role, text, _ in rows if c == conv))
        want = plain_repair([(role, text) for _, _, role, text in mine])
        assert (r.cost, r.audit, r.repaired_sha256, r.illegal, r.blank, r.duplicate, r.truncated) == want
        turns = [t for known, t, _, _ in mine if known]
        assert r.gaps == (max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0)


def test_no_rows_give_no_repair(spark):
    assert repair_conversations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_a_very_long_text_and_conversation(spark):
    rows = [(1, t, "user" if t % 2 == 0 else "assistant", f"Row {t}.") for t in range(30_000)] + [(2, 0, "user", "word " * 2_000_000 + "?"), (2, 1, "assistant", "Yes.")]
    got = {r.conv_id: (r.cost, r.audit) for r in summarise_repairs(repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))).collect()}
    assert got == {1: (0, "K" * 30_000), 2: (0, "KK")}
