"""Repairs the structure of conversations with the cheapest edits.

A sound conversation has an optional system row and then pairs of a user's and
an assistant's row.  Rows can be kept, given another role or deleted, and empty
rows inserted.  The least cost from each of the four states of that pattern to
the end is worked out backwards, and the edits are read off forwards.  Only the
costs at every ``sqrt(n)``-th row are stored; those between are worked out again
on the way.

A very long conversation is cut into stretches.  The costs of crossing each one
are found side by side, so that no task meets the whole conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from math import isqrt

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retentionkit.llm.common import stored
from retentionkit.llm.wordbytes import small_batches

ROWS_AT_ONCE, CHARS_AT_ONCE = 20_000, 1 << 23
"""Longer conversations are repaired in stretches of about so many rows or characters."""
WHITE = " \t\n\x0b\x0c\r"
RETYPE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
NEVER = 1 << 40

#: The role that may be written next, and the state after it. States: 0 nothing yet, 1 after the system row, 2 after a user's row, 3 after an assistant's row.
NEXT = {0: ("user", 2), 1: ("user", 2), 2: ("assistant", 3), 3: ("user", 2)}
KEPT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
FOLLOWS = ("su", "ua", "au")
START, AT_END = 0, (0, NEVER, NEVER, 0)

Costs = tuple[int, int, int, int]


def _with_inserts(costs: list[int]) -> Costs:
    for _ in range(3):
        costs = [min(c, INSERT + costs[NEXT[s][1]]) for s, c in enumerate(costs)]
    return tuple(min(c, NEVER) for c in costs)


@lru_cache(maxsize=1 << 14)
def _before(row: tuple[str, int], relative: Costs) -> Costs:
    initial, extra = row
    return _with_inserts(
        [min(DELETE + relative[s], extra + RETYPE + relative[NEXT[s][1]], extra + relative[KEPT[s, initial]] if (s, initial) in KEPT else NEVER) for s in range(4)]
    )


def costs_before(row: tuple[str, int], after: Costs) -> Costs:
    """Least costs from each state before ``row`` (its role's initial and what it costs to keep), from those after it."""
    least = min(after)
    # Only few different costs occur relative to the least, so nearly all of this is looked up.
    return tuple(min(c + least, NEVER) for c in _before(row, tuple(c - least if c < NEVER else NEVER for c in after)))


def cheapest_edits(rows: list[tuple[str, int]], state: int, after: Costs) -> Iterator[tuple[int, str, int]]:
    """Row number, edit and new state of the cheapest edits; of equally cheap ones, the first by alphabet.

    ``after`` are the costs from each state behind the last row.  ``D``, ``K``
    and ``R`` use up a row, ``I`` does not.
    """
    step = isqrt(len(rows)) + 1
    checkpoints, costs = {}, _with_inserts(list(after))
    for k in range(len(rows) - 1, -1, -1):
        if (k + 1) % step == 0 or k + 1 == len(rows):
            checkpoints[k + 1] = costs
        costs = costs_before(rows[k], costs)
    for start in range(0, len(rows), step):
        end = min(start + step, len(rows))
        block = [checkpoints[end]]
        for k in range(end - 1, start - 1, -1):
            block.append(costs_before(rows[k], block[-1]))
        for k in range(start, end):
            now, then = block[end - k], block[end - k - 1]
            initial, extra = rows[k]
            while True:
                role, new = NEXT[state]
                if now[state] == DELETE + then[state]:
                    yield k, "D", state
                    break
                if now[state] == INSERT + now[new]:
                    state = new
                    yield k, "I", state
                    continue
                if (state, initial) in KEPT and now[state] == extra + then[KEPT[state, initial]]:
                    state = KEPT[state, initial]
                    yield k, "K", state
                    break
                state = new
                yield k, "R", state
                break


def last_inserts(state: int) -> Iterator[int]:
    """States after the rows to insert at a conversation's end."""
    while AT_END[state]:
        state = NEXT[state][1]
        yield state


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, list[dict]]]:
    rows = (row for batch in small_batches(batches) for row in batch.to_pylist())
    for key, some in groupby(rows, key=lambda r: (r["conv_id"], r["stretch"])):
        yield key, list(some)


def _faults(rows: list[dict]) -> Iterator[tuple[dict, str, int]]:
    """Each row with its fault, and how many more copies of it follow."""
    seen = set()
    for row in rows:
        text, what = row["text"].rstrip(WHITE), (row["role"], row["text"])
        if not text:
            fault = "blank"
        elif row["seen"] or what in seen:
            fault = "duplicate"
        else:
            fault = "" if text[-1] in ".!?" else "truncated"
        seen.add(what)
        yield row, fault, row["copies"] - 1


def _usable(rows: list[dict]) -> list[tuple[str, int]]:
    # Blank and repeated rows always go, which costs the same in every state.
    return [(row["role"][:1], TRUNCATED if fault else 0) for row, fault, _ in _faults(rows) if fault in ("", "truncated")]


CROSSING = "conv_id long, stretch int, costs array<long>"


def _cross(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The costs of getting through each stretch, from each state to each."""
    for (conv, stretch), rows in _stretches(batches):
        ways, usable = [], _usable(rows)
        for end in range(4):
            costs = tuple(0 if s == end else NEVER for s in range(4))
            for row in reversed(usable):
                costs = costs_before(row, costs)
            ways += costs
        yield pa.RecordBatch.from_pydict({"conv_id": pa.array([conv], pa.int64()), "stretch": pa.array([stretch], pa.int32()), "costs": pa.array([ways], pa.list_(pa.int64()))})


def _costs_after(table: pa.Table) -> pa.Table:
    """The costs behind each stretch of one conversation."""
    rows, after = sorted(table.to_pylist(), key=lambda r: -r["stretch"]), _with_inserts(list(AT_END))
    for row in rows:
        ways, row["costs"] = row["costs"], list(after)
        after = _with_inserts([min(ways[4 * end + s] + after[end] for end in range(4)) for s in range(4)])
    return pa.Table.from_pylist(rows, table.schema)


def _ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The state in which the cheapest edits leave each stretch, for each state they may enter it in."""
    for (conv, stretch), rows in _stretches(batches):
        ends, usable = [], _usable(rows)
        for state in range(4):
            for _, _, state in cheapest_edits(usable, state, tuple(rows[0]["after"])):
                pass
            ends.append(state)
        yield pa.RecordBatch.from_pydict({"conv_id": pa.array([conv], pa.int64()), "stretch": pa.array([stretch], pa.int32()), "costs": pa.array([ends], pa.list_(pa.int64()))})


def _entries(table: pa.Table) -> pa.Table:
    """The state in which the edits enter each stretch of one conversation."""
    rows, state = sorted(table.to_pylist(), key=lambda r: r["stretch"]), START
    for row in rows:
        ends, row["costs"] = row["costs"], [state]
        state = ends[state]
    return pa.Table.from_pylist(rows, table.schema)


REPAIRED = (
    "conv_id long, stretch int, first_turn long, last_turn long, turns long, blank long, duplicate long, truncated long, "
    "illegal long, first_initial string, last_initial string, cost long, audit string, repaired string"
)


SUMMARY = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


def _batch(rows: list[dict], columns: str) -> pa.RecordBatch:
    types = {"long": pa.int64(), "int": pa.int32(), "string": pa.string()}
    return pa.RecordBatch.from_pylist(rows, pa.schema([(name, types[kind]) for name, kind in (c.split() for c in columns.split(", "))]))


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    done: list[dict] = []
    size = 0
    for (conv, stretch), rows in _stretches(batches):
        row = _repaired(rows) | {"conv_id": conv, "stretch": stretch}
        size += len(row["repaired"])
        done.append(row)
        if size > CHARS_AT_ONCE or len(done) >= 10_000:
            yield _batch(done, REPAIRED)
            done, size = [], 0
    if done:
        yield _batch(done, REPAIRED)


def _repaired(rows: list[dict]) -> dict:
    faults = {"": 0, "blank": 0, "duplicate": 0, "truncated": 0}
    plan: list[tuple[dict | None, int]] = []
    illegal, before = 0, None
    for row, fault, more in _faults(rows):
        faults[fault] += 1
        faults["blank" if fault == "blank" else "duplicate"] += more
        initial = row["role"][:1]
        illegal += (before is not None and before + initial not in FOLLOWS) + more
        before = initial
        usable = fault in ("", "truncated")
        plan.append((row if usable else None, more + (not usable)))
    usable, state = [row for row, _ in plan if row], rows[0]["entry"]
    edits = cheapest_edits(_usable(rows), state, tuple(rows[0]["after"]))
    audit, lines, cost = [], [], 0
    for row, deleted in plan:
        while row:
            _, edit, state = next(edits)
            audit.append(edit)
            role = row["role"] if edit == "K" else "assistant" if state == 3 else "user"
            if edit == "I":
                lines.append(role + ":")
                cost += INSERT
                continue
            if edit == "D":
                cost += DELETE
            else:
                lines.append(f"{role}:{row['text']}")
                cost += (RETYPE if edit == "R" else 0) + (0 if row["text"].rstrip(WHITE)[-1] in ".!?" else TRUNCATED)
            break
        audit.append("D" * deleted)
        cost += DELETE * deleted
    for state in last_inserts(state) if rows[0]["is_last"] else ():
        audit.append("I")
        lines.append("assistant:" if state == 3 else "user:")
        cost += INSERT
    turns = [row["turn"] for row in rows if row["turn"] is not None]
    faults.pop("")
    return faults | {
        "first_turn": min(turns, default=None), "last_turn": max(turns, default=None), "turns": len(set(turns)), "illegal": illegal,
        "first_initial": rows[0]["role"][:1], "last_initial": before, "cost": cost, "audit": "".join(audit), "repaired": "\n".join(lines),
    }


ORDER = ("conv_id", "stretch", "turn", "role", "text")


def _in_order(rows: DataFrame) -> DataFrame:
    return rows.repartition("conv_id", "stretch").sortWithinPartitions(*ORDER)


def _in_stretches(rows: DataFrame) -> DataFrame:
    """The rows of long conversations cut into stretches, with the costs behind each and the state before it."""
    alike = ["conv_id", "role", "text"]
    place = F.struct(F.col("turn").isNotNull(), "turn")
    # Copies within a turn become one row with a count, so they never gather in one stretch.
    rows = stored(rows.groupBy(*alike, "turn").agg(F.count("*").alias("copies")))
    first = stored(rows.groupBy(*alike).agg(F.min(place).alias("first")))
    rows = rows.join(first, alike).withColumn("seen", place > F.col("first")).drop("first")
    n = rows.agg(F.count("*"), F.sum(F.length("text"))).first()
    parts = max(n[0] // ROWS_AT_ONCE, (n[1] or 0) // CHARS_AT_ONCE) + 1
    # A prefix of the text orders the rows as the text does, and keeps the sampled bounds short.
    dealt = stored(rows.repartitionByRange(parts, "conv_id", "turn", "role", F.substring("text", 1, 64)).withColumn("stretch", F.spark_partition_id()))
    crossing = _in_order(dealt).mapInArrow(_cross, CROSSING).groupBy("conv_id").applyInArrow(_costs_after, CROSSING)
    last = crossing.groupBy("conv_id").agg(F.max("stretch").alias("last"))
    after = stored(crossing.join(last, "conv_id").select("conv_id", "stretch", F.col("costs").alias("after"), (F.col("stretch") == F.col("last")).alias("is_last")))
    dealt = dealt.join(after, ["conv_id", "stretch"])
    entries = _in_order(dealt).mapInArrow(_ends, CROSSING).groupBy("conv_id").applyInArrow(_entries, CROSSING)
    return dealt.join(stored(entries.select("conv_id", "stretch", F.col("costs")[0].cast("int").alias("entry"))), ["conv_id", "stretch"])


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """The cheapest repair of every conversation, one row for each, or for each stretch of a long one.

    Rows are taken by turn, nulls first, and within a turn by role and text; a
    null role or text counts as one space.  A row is ``blank`` without any
    character but white space, else ``duplicate`` if an earlier row has its role
    and text, else ``truncated`` if its last character is none of ``.!?``.
    Blank and duplicate rows are deleted.  ``repaired`` holds the new rows as
    ``role:text`` lines, and ``audit`` the edits: ``K`` keep, ``R`` new role,
    ``D`` delete, ``I`` insert.  ``illegal`` counts neighbours whose roles don't
    follow each other.  Rows with a null ``conv_id`` form one conversation; an
    empty table gives no row; other columns are ignored.
    """
    text, role = F.coalesce("text", F.lit(" ")), F.coalesce("role", F.lit(" "))
    rows = conversations.select(F.coalesce(F.col("conv_id").cast("long"), F.lit(-(2**63))).alias("conv_id"), F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    sizes = rows.groupBy("conv_id").agg(F.count("*").alias("n"), F.sum(F.length("text")).alias("chars"))
    long = stored(sizes.where((F.col("n") > ROWS_AT_ONCE) | (F.col("chars") > CHARS_AT_ONCE)).select("conv_id"))
    whole = {"stretch": F.lit(0), "copies": F.lit(1).cast("long"), "seen": F.lit(False), "entry": F.lit(START), "after": F.array(*(F.lit(c).cast("long") for c in AT_END)), "is_last": F.lit(True)}
    if long.isEmpty():
        rows = rows.withColumns(whole)
    else:
        rows = rows.join(long, "conv_id", "left_anti").withColumns(whole).unionByName(_in_stretches(rows.join(long, "conv_id", "left_semi")))
    return _in_order(rows).mapInArrow(_repair, REPAIRED).withColumn("conv_id", _real_id())


def _real_id() -> Column:
    return F.when(F.col("conv_id") != -(2**63), F.col("conv_id"))


def _join_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in small_batches(batches, "repaired") for row in batch.to_pylist())
    done: list[dict] = []
    for conv, parts in groupby(rows, key=lambda r: r["conv_id"]):
        total = dict.fromkeys(("blank", "duplicate", "truncated", "illegal", "cost"), 0)
        digest, audit, begun, turns, low, high, before = hashlib.sha256(), [], False, 0, None, None, None
        for part in parts:
            for name in total:
                total[name] += part[name]
            total["illegal"] += before is not None and before + part["first_initial"] not in FOLLOWS
            before = part["last_initial"]
            if part["turns"]:
                turns += part["turns"] - (part["first_turn"] == high)
                low, high = part["first_turn"] if low is None else low, part["last_turn"]
            if part["repaired"]:
                digest.update(("\n" * begun + part["repaired"]).encode())
                begun = True
            audit.append(part["audit"])
        done.append(total | {"conv_id": conv, "gaps": high - low + 1 - turns if turns else 0, "audit": "".join(audit), "repaired_sha256": digest.hexdigest()})
        if len(done) == 10_000:
            yield _batch(done, SUMMARY)
            done = []
    if done:
        yield _batch(done, SUMMARY)


def summarise_repairs(repaired: DataFrame) -> DataFrame:
    """One row for each conversation: missing turns, faults, cost, edits, and the SHA-256 of its repaired rows.

    The hash needs a conversation's stretches in order.  They pass through one
    task as a stream, of which only the edits are held.
    """
    return repaired.repartition("conv_id").sortWithinPartitions("conv_id", "stretch").mapInArrow(_join_up, SUMMARY)
