"""Hard negatives: rows of another class that are nearly as close to an anchor as its positives.

Closeness is the inner product.  Vectors are dealt to cells by hash of their id,
and every anchor passes through every cell.  A cell keeps its vectors in buckets
of like length with one sorted list a coordinate.  To reach a given product, a
vector needs values within a narrow range at the coordinates where the anchor is
largest.  The lists give the vectors in these ranges; only those are compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retentionkit.llm.common import cut

ROWS_PER_BUCKET = 2_048
ROWS_PER_CELL = 1 << 17
FOCUS = 3
"""How many coordinates of an anchor limit its candidates."""


def padded(vectors: pa.Array, width: int = 0) -> np.ndarray:
    """A list column as a matrix of at least ``width`` columns; shorter lists end in zeros."""
    n = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(n), max(width, n.max(initial=0))))
    row = np.repeat(np.arange(len(n)), n)
    out[row, np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)] = vectors.flatten().to_numpy()
    return out


class Bucket:
    """Vectors of like length, with a sorted list of the values of their unit vectors at each coordinate."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, lengths: np.ndarray):
        self.ids, self.labels, self.vectors, self.longest = ids, labels, vectors, lengths.max()
        self.units = (vectors / np.maximum(lengths, 1e-300)[:, None]).astype(np.float32).T.copy()
        self.order = np.argsort(self.units, axis=1).astype(np.int32)
        self.sorted = np.take_along_axis(self.units, self.order, axis=1)

    def candidates(self, unit: np.ndarray, focus: np.ndarray, cosine: float) -> np.ndarray:
        """Positions of all vectors that may have at least this cosine with ``unit``."""
        if cosine <= 0:
            return np.arange(len(self.ids))
        # On the unit sphere, two vectors at most ``apart`` from each other differ by no more at any one coordinate's angle.
        apart, angle = np.arccos(min(cosine, 1.0)), np.arccos(np.clip(unit[focus], -1, 1))
        low, high = np.cos(np.minimum(angle + apart, np.pi)) - 1e-5, np.cos(np.maximum(angle - apart, 0)) + 1e-5
        ends = [(np.searchsorted(self.sorted[f], a), np.searchsorted(self.sorted[f], b, "right")) for f, a, b in zip(focus, low, high)]
        first = min(range(len(focus)), key=lambda k: ends[k][1] - ends[k][0])
        some = self.order[focus[first], slice(*ends[first])]
        for k in range(len(focus)):
            if k != first:
                values = self.units[focus[k], some]
                some = some[(values >= low[k]) & (values <= high[k])]
        return some


class Cell:
    """Buckets of vectors, longest first."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        lengths = np.sqrt((vectors**2).sum(1))
        order = np.argsort(-lengths, kind="stable")
        self.width = vectors.shape[1]
        self.buckets = [Bucket(ids[k], labels[k], vectors[k], lengths[k]) for k in np.split(order, range(ROWS_PER_BUCKET, len(order), ROWS_PER_BUCKET)) if len(k)]

    def scan(self, anchor: np.ndarray, least: Callable[[], float]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Ids, labels and products of all vectors whose product with ``anchor`` may reach ``least()``, which may rise on the way."""
        anchor = anchor[: self.width]
        length = np.sqrt(anchor @ anchor)
        unit = anchor / max(length, 1e-300)
        focus = np.argsort(-np.abs(unit))[:FOCUS]
        for bucket in self.buckets:
            needed, reach = least(), length * bucket.longest
            # Products are whole numbers, so a small slack loses nothing.
            cosine = (needed - 0.5) / reach if reach > 0 and np.isfinite(needed) else -1.0 if needed <= 0 else 2.0
            if cosine > 1:
                return
            some = bucket.candidates(unit, focus, cosine)
            if len(some):
                yield bucket.ids[some], bucket.labels[some], bucket.vectors[some] @ anchor


def first_ids(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores, ties to the smaller id."""
    if len(ids) > 4 * k:
        some = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
        return some[np.lexsort((ids[some], -scores[some]))][:k]
    return np.lexsort((ids, -scores))[:k]


def _positives(cell: Cell, anchor: dict, vector: np.ndarray, k: int, low: int) -> list[tuple]:
    ids, scores = np.zeros(0, np.int64), np.zeros(0)
    for some, labels, products in cell.scan(vector, lambda: scores[-1] if len(scores) == k else -np.inf):
        mine = (labels == anchor["label"]) & (some != anchor["vec_id"])
        ids, scores = np.append(ids, some[mine]), np.append(scores, products[mine])
        best = first_ids(ids, scores, k)
        ids, scores = ids[best], scores[best]
    return [(anchor["vec_id"], None, None, i, s) for i, s in zip(ids.tolist(), scores.tolist())]


def _negatives(cell: Cell, anchor: dict, vector: np.ndarray, k: int, low: int) -> list[tuple]:
    wanted = [(p["id"], p["score"]) for p in anchor["positives"] if p["score"] >= 0]
    if not wanted:
        return []
    least, most = min(s for _, s in wanted) * low, max(s for _, s in wanted)
    held = [(np.zeros(0, np.int64), np.zeros(0))] * len(wanted)
    for some, labels, products in cell.scan(vector, lambda: least / 100):
        other = (labels != anchor["label"]) & (100 * products >= least) & (products <= most)
        some, products = some[other], products[other]
        for n, (_, score) in enumerate(wanted):
            fits = (products <= score) & (100 * products >= low * score)
            ids, scores = np.append(held[n][0], some[fits]), np.append(held[n][1], products[fits])
            best = first_ids(ids, scores, k)
            held[n] = ids[best], scores[best]
    return [(anchor["vec_id"], p, s, i, t) for (p, s), (ids, scores) in zip(wanted, held) for i, t in zip(ids.tolist(), scores.tolist())]


FOUND = pa.schema([("anchor_id", pa.int64()), ("positive_id", pa.int64()), ("positive_score", pa.int64()), ("id", pa.int64()), ("score", pa.int64())])


def _search(find: Callable[..., list[tuple]], k: int, low: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, waiting, cell = None, [], None
        for batch in batches:
            cells, asks = batch["cell"].to_numpy(), batch["is_anchor"].to_numpy(zero_copy_only=False)
            for a, b in zip(*_runs(cells, asks)):
                if cells[a] != number:
                    number, waiting, cell = cells[a], [], None
                part = batch.slice(a, b - a)
                if not asks[a]:
                    waiting.append(part)
                    continue
                if waiting:
                    cell, waiting = _cell(waiting), []
                if cell is None:
                    continue
                vectors = padded(part["vector"], cell.width)
                found = [row for anchor, v in zip(part.drop_columns(["vector"]).to_pylist(), vectors) for row in find(cell, anchor, v, k, low)]
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), FOUND.types)], schema=FOUND)

    return search


def _runs(*columns: np.ndarray) -> tuple[list[int], list[int]]:
    change = np.any([np.diff(c.astype(np.int64), prepend=-1) != 0 for c in columns], axis=0)
    change[:1] = True
    first = np.flatnonzero(change).tolist()
    return first, [*first[1:], len(change)]


def _cell(parts: list[pa.RecordBatch]) -> Cell:
    table = pa.Table.from_batches(parts).combine_chunks()
    ids = table["vec_id"].to_numpy()
    # Rows come sorted, so the first of each id is its least row.
    once = np.append(True, ids[1:] != ids[:-1])
    return Cell(ids[once], table["label"].to_numpy()[once], padded(table["vector"].combine_chunks())[once])


def whole_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """``vec_id``, ``label`` and ``vector``, each component times ``scale`` rounded down, of the rows that take part."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    return rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), whole.alias("vector"))


def hard_negatives(vectors: DataFrame, is_anchor: Column, scale: int = 256, positives: int = 5, negatives: int = 5, low: int = 80) -> DataFrame:
    """For every anchor and each of its positives, the closest rows of other labels that are no closer than the positive.

    An anchor's positives are the ``positives`` other rows of its label with the
    highest product.  A negative's product is at most the positive's, and at
    least ``low`` percent of it.  Returns ``anchor_id``, ``positive_id``,
    ``rank`` (from 1), ``negative_id``, ``positive_score`` and
    ``negative_score``; ties go to the smaller id.  Products are exact for
    components of ``vec_id``, ``label`` and ``embedding`` that keep them under
    2**53.  Rows with a null id, label or vector, or a component that is null or
    not finite, take no part.  Shorter vectors count as if they ended in zeros.
    Of a repeated id, the least row by label and vector counts.  Anchors without
    positives or negatives have no row.

    Work is all anchors times all rows, less what the ranges exclude.  Only
    anchors are copied, once a cell.
    """
    spark = vectors.sparkSession
    rows = whole_vectors(vectors, scale)
    n = rows.count()
    cells = max(n // ROWS_PER_CELL, min(spark.sparkContext.defaultParallelism, n // 1000)) + 1
    asked = vectors.where(is_anchor).select(F.col("vec_id").cast("long").alias("vec_id")).distinct()
    anchors = rows.join(asked, "vec_id", "left_semi").groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("one")).select("vec_id", "one.*")
    stored = rows.withColumns({"cell": F.pmod(F.xxhash64("vec_id"), F.lit(cells)), "is_anchor": F.lit(False)})
    everywhere = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(cells - 1).cast("long")))

    def searched(anchors: DataFrame, find: Callable[..., list[tuple]], k: int) -> DataFrame:
        both = stored.unionByName(anchors.withColumns({"cell": everywhere, "is_anchor": F.lit(True)}), allowMissingColumns=True)
        dealt = both.repartition(cells, "cell").sortWithinPartitions("cell", "is_anchor", "vec_id", "label", "vector")
        return dealt.mapInArrow(_search(find, k, low), "anchor_id long, positive_id long, positive_score long, id long, score long")

    def best(found: DataFrame, k: int, *keys: str) -> DataFrame:
        near = F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("minus"), "id")))
        return found.groupBy(*keys).agg(F.slice(near, 1, k).alias("near"))

    close = best(searched(anchors, _positives, positives), positives, "anchor_id")
    close = close.select(F.col("anchor_id").alias("vec_id"), F.transform("near", lambda x: F.struct(x["id"].alias("id"), (-x["minus"]).alias("score"))).alias("positives"))
    far = best(searched(cut(anchors.join(close, "vec_id")), _negatives, negatives), negatives, "anchor_id", "positive_id", "positive_score")
    return far.select("anchor_id", "positive_id", F.posexplode("near"), "positive_score").select(
        "anchor_id", "positive_id", (F.col("pos") + 1).alias("rank"), F.col("col.id").alias("negative_id"), "positive_score", (-F.col("col.minus")).alias("negative_score")
    )
