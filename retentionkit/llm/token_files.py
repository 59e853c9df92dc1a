"""Token ids on disk as wavelet matrices.

A shard keeps its ids as bit planes, highest bit first.  Each plane is in the
order that the planes above it left: first the positions whose bit was 0, then
the others.  With running counts of ones, a single token, the number of times
an id occurs before a position, and the place of its n-th occurrence are all
found from the planes, without unpacking the rest.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retentionkit.llm.common import whole_text
from retentionkit.llm.tokens import word_ids
from retentionkit.llm.wordbytes import small_batches

SHARD_TOKENS = 1 << 20
HEADER = np.dtype([("tokens", "<u8"), ("planes", "<u8")])


class WaveletMatrix:
    """A sequence of token ids with access, counting and search on its compressed form."""

    def __init__(self, n: int, planes: list[np.ndarray]):
        self.n, self.planes = n, planes
        self.before = [np.concatenate([[0], np.cumsum(np.bitwise_count(p), dtype=np.int64)]) for p in planes]
        self.zeros = [n - int(b[-1]) for b in self.before]

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        width = max(1, int(ids.max(initial=0)).bit_length())
        order = ids.astype(np.uint16 if width <= 16 else np.uint32)
        planes = []
        for shift in range(width - 1, -1, -1):
            bit = (order >> order.dtype.type(shift)) & order.dtype.type(1) == 1
            packed = np.zeros(-(-len(ids) // 64) * 8, np.uint8)
            packed[: -(-len(ids) // 8)] = np.packbits(bit, bitorder="little")
            planes.append(packed.view("<u8"))
            order = np.concatenate([order[~bit], order[bit]])
        return cls(len(ids), planes)

    def to_bytes(self) -> bytes:
        return np.array([(self.n, len(self.planes))], HEADER).tobytes() + b"".join(p.tobytes() for p in self.planes)

    @classmethod
    def from_bytes(cls, raw: bytes) -> WaveletMatrix:
        n, width = (int(v) for v in np.frombuffer(raw, HEADER, 1)[0])
        return cls(n, list(np.frombuffer(raw, "<u8", offset=HEADER.itemsize).reshape(width, -1)))

    def _ones(self, plane: int, at: int) -> int:
        word, bit = divmod(at, 64)
        inside = int(self.planes[plane][word]) & ((1 << bit) - 1) if bit else 0
        return int(self.before[plane][word]) + inside.bit_count()

    def _step(self, plane: int, at: int, bit: int) -> int:
        ones = self._ones(plane, at)
        return self.zeros[plane] + ones if bit else at - ones

    def access(self, at: int) -> int:
        """The id at position ``at``."""
        token = 0
        for k, plane in enumerate(self.planes):
            bit = int(plane[at // 64]) >> (at % 64) & 1
            token, at = token << 1 | bit, self._step(k, at, bit)
        return token

    def rank(self, token: int, end: int) -> int:
        """How often ``token`` occurs before position ``end``."""
        if token >> len(self.planes):
            return 0
        start = 0
        for k in range(len(self.planes)):
            bit = token >> (len(self.planes) - 1 - k) & 1
            start, end = self._step(k, start, bit), self._step(k, end, bit)
        return end - start

    def select(self, token: int, nth: int) -> int:
        """Position of occurrence ``nth`` (from 0) of ``token``, or -1 if there are not so many."""
        if nth >= self.rank(token, self.n):
            return -1
        low, high = 0, self.n
        while low < high:
            middle = (low + high) // 2
            low, high = (middle + 1, high) if self.rank(token, middle + 1) <= nth else (low, middle)
        return low

    def decode(self) -> np.ndarray:
        """All ids in turn."""
        ids = np.zeros(self.n, np.uint32)
        for k in range(len(self.planes) - 1, -1, -1):
            bit = np.unpackbits(self.planes[k].view(np.uint8), count=self.n, bitorder="little").view(bool)
            back = np.empty_like(ids)
            back[~bit] = ids[: self.zeros[k]]
            back[bit] = ids[self.zeros[k] :] | np.uint32(1 << (len(self.planes) - 1 - k))
            ids = back
        return ids


def write_token_files(docs: DataFrame, path: str, tokenizer_json: str, end_id: int = 2) -> None:
    """Tokenizes ``docs`` in ascending ``doc_id`` order (null first) and writes them to a new folder.

    Each row of the Parquet files is a shard of whole documents with about
    ``SHARD_TOKENS`` tokens: a wavelet matrix, and the id and length of each
    document.  ``end_id`` ends every document; null texts count as empty.
    """
    order = [F.col("doc_id").asc_nulls_first(), F.col("tie")]
    sorted_docs = docs.select("doc_id", F.col("text"), F.xxhash64(whole_text()).alias("tie")).repartitionByRange(*order).sortWithinPartitions(*order)

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, shard = word_ids(tokenizer_json), TaskContext.get().partitionId(), 0
        names, lengths, kept = [], [], []

        def written() -> pa.RecordBatch:
            tokens = WaveletMatrix.build(np.concatenate(kept)).to_bytes()
            n = np.concatenate(lengths)
            return pa.RecordBatch.from_pydict(
                {"part": pa.array([part], pa.int32()), "shard": pa.array([shard], pa.int32()), "n_tokens": [int(n.sum())], "doc_ids": pa.array([pa.concat_arrays(names)], pa.list_(pa.int64())), "lengths": pa.array([n], pa.list_(pa.int64())), "tokens": [tokens]}
            )

        for batch in small_batches(batches):
            ids, bounds = encoder.encode(batch["text"])
            ids = np.insert(ids, bounds[1:], end_id)
            bounds = bounds + np.arange(len(bounds))
            at = 0
            while at + 1 < len(bounds):
                room = SHARD_TOKENS - sum(map(len, kept))
                end = max(at + 1, int(np.searchsorted(bounds, bounds[at] + room, "right")) - 1)
                names.append(batch["doc_id"].slice(at, end - at))
                lengths.append(np.diff(bounds[at : end + 1]))
                kept.append(ids[bounds[at] : bounds[end]])
                at = end
                if sum(map(len, kept)) >= SHARD_TOKENS or at + 1 < len(bounds):
                    yield written()
                    names, lengths, kept, shard = [], [], [], shard + 1
        if kept:
            yield written()

    sorted_docs.mapInArrow(shards, "part int, shard int, n_tokens long, doc_ids array<long>, lengths array<long>, tokens binary").write.option("compression", "zstd").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` of every document, decoded from the files under ``path``.

    ``start`` counts the tokens of all documents before it.
    """
    stored = spark.read.schema("part int, shard int, n_tokens long, doc_ids array<long>, lengths array<long>, tokens binary").parquet(path)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                ids = WaveletMatrix.from_bytes(batch["tokens"][row].as_py()).decode()
                lengths = batch["lengths"][row].values.to_numpy()
                ends, raw = np.cumsum(lengths), memoryview(ids.astype("<u4").tobytes())
                crc = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip((ends - lengths).tolist(), ends.tolist())]
                n = len(lengths)
                yield pa.RecordBatch.from_pydict(
                    {"part": pa.repeat(batch["part"][row], n), "shard": pa.repeat(batch["shard"][row], n), "doc_id": batch["doc_ids"][row].values, "inside": ends - lengths, "n_tokens": lengths, "ids_crc32": pa.array(crc, pa.int64())}
                )

    found = stored.mapInArrow(documents, "part int, shard int, doc_id long, inside long, n_tokens long, ids_crc32 long")
    before = F.sum("n_tokens").over(Window.orderBy("part", "shard")) - F.col("n_tokens")
    starts = stored.select("part", "shard", before.alias("before"))
    return found.join(starts, ["part", "shard"]).select("doc_id", (F.col("before") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32")
