"""Words of many texts at once, as runs in one byte buffer, with numpy."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

BYTES_AT_ONCE = 1 << 19
BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: 0 white space, 1 ASCII letters and digits, 2 ASCII signs, 3 the apostrophe and all other bytes.
KIND = np.full(256, 3, np.uint8)
KIND[33:127] = 2
KIND[[*range(48, 58), *range(65, 91), *range(97, 123)]] = 1
KIND[[*range(9, 14), 32]] = 0
KIND[39] = 3

#: Where a run ends between two kinds: at white space, and between letters or digits and signs.
ENDS = np.zeros(16, bool)
ENDS[[4 * a + b for a in range(4) for b in range(4) if (a == 0) != (b == 0) or {a, b} == {1, 2}]] = True


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string or binary array and the bounds of its texts; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    large = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, bounds, data = texts.buffers()
    bounds = np.frombuffer(bounds, np.int64 if large else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]] if data is not None and data.size else np.zeros(0, np.uint8)
    return data, bounds - bounds[0]


def small_batches(batches: Iterable[pa.RecordBatch], column: str = "text", most: int = 4 * BYTES_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """The same rows in batches with at most ``most`` bytes of text, or a single row.

    After the last batch, memory that Arrow keeps for later goes back to the
    system.  Spark's Python workers wait for more tasks and would hold it meanwhile.
    """
    for batch in batches:
        bounds, at = text_buffer(batch[column])[1], 0
        while at < len(batch):
            end = max(at + 1, int(np.searchsorted(bounds, bounds[at] + most, "right")) - 1)
            yield batch.slice(at, end - at)
            at = end
    batch = None
    pa.default_memory_pool().release_unused()


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """At least ``n`` powers of ``BASE`` and of its inverse modulo 2**64."""
    return _powers(1 << (max(BYTES_AT_ONCE, n) - 1).bit_length())


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(n, BASE, np.uint64), np.full(n, pow(BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spreads a hash over all its bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def pieces(data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of at most ``BYTES_AT_ONCE`` bytes that end at a text's end or at white space.

    Only a word longer than that makes a longer range.
    """
    at, n = 0, len(data)
    while at < n:
        end = min(n, at + BYTES_AT_ONCE)
        if end < n:
            stop = int(bounds[np.searchsorted(bounds, end, "right") - 1])
            if stop <= at:
                white = np.flatnonzero(KIND[data[at:end]] == 0)
                if len(white) == 0:
                    white = np.flatnonzero(KIND[data[end:]] == 0) + end - at
                stop = min(at + int(white[-1 if at + white[-1] < end else 0]) + 1 if len(white) else n, int(bounds[np.searchsorted(bounds, at, "right")]))
            end = stop
        yield at, end
        at = end


def runs(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and 64-bit hash of every run of one kind; no run crosses ``bounds``."""
    kind = KIND[data]
    breaks = np.ones(len(data) + 1, bool)
    breaks[1:-1] = ENDS[4 * kind[:-1] + kind[1:]]
    breaks[bounds] = True
    at = np.flatnonzero(breaks)
    start, end = at[:-1], at[1:]
    words = kind[start] != 0
    start, end = start[words], end[words]
    up, down = powers(len(data))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data + np.uint64(1)) * up[: len(data)], out=total[1:])
    return start, end, mixed((total[end] - total[start]) * down[start])


def word_hashes(texts: pa.Array, lower: bool = False) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For ranges of the texts: the hash of each word in turn, and the position of its text."""
    data, bounds = text_buffer(texts)
    for a, b in pieces(data, bounds):
        part = LOWER[data[a:b]] if lower else data[a:b]
        inside = bounds[(bounds >= a) & (bounds <= b)] - a
        start, _, hashes = runs(part, inside)
        yield hashes, np.searchsorted(bounds, start + a, "right") - 1
