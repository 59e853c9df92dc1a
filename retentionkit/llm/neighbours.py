"""Approximate nearest neighbours with learned partitions.

On a bounded sample, the graph of nearest neighbours is split into balanced
parts that cut few of its edges.  A small classifier then learns which part a
vector belongs to.  It places every vector of the table, and it sends a query
to its most probable parts, where exact distances rank the candidates.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE_ROWS = 12_000
"""Most vectors that the partition is learned from, taken by hash of their id."""
ROWS_PER_CELL = 4_000
GRAPH_NEIGHBOURS = 10


def nearest(queries: np.ndarray, vectors: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` vectors nearest to each query, in blocks, in single precision."""
    length, found = (vectors**2).sum(1), []
    for a in range(0, len(queries), 128):
        apart = length - 2 * queries[a : a + 128] @ vectors.T
        found.append(np.argpartition(apart, k - 1, axis=1)[:, :k] if k < len(vectors) else np.tile(np.arange(len(vectors)), (len(apart), 1)))
    return np.concatenate(found)


def balanced_parts(vectors: np.ndarray, graph: np.ndarray, n_parts: int, rounds: int = 12, seed: int = 0) -> np.ndarray:
    """Splits the neighbour graph of ``vectors`` into parts of nearly equal size.

    Starts from the nearest of random centres.  In each round every vector
    asks for the part of most of its neighbours, and those with the clearest
    majority are placed first, until a part is full.
    """
    r, n = np.random.default_rng(seed), len(vectors)
    part = nearest(vectors, vectors[r.choice(n, n_parts, replace=False)], 1)[:, 0]
    room = -(-n * 11 // (10 * n_parts))
    for _ in range(rounds):
        votes = np.zeros((n, n_parts), np.float32)
        np.add.at(votes, (np.repeat(np.arange(n), graph.shape[1]), part[graph].ravel()), 1)
        votes += r.random(votes.shape, np.float32) * 0.1
        free, new, waiting = np.full(n_parts, room), np.full(n, -1), np.arange(n)
        while len(waiting):
            wish = votes[waiting].argmax(1)
            order = np.lexsort((-votes[waiting, wish], wish))
            place = np.arange(len(order)) - np.searchsorted(wish[order], wish[order])
            fits = order[place < free[wish[order]]]
            new[waiting[fits]] = wish[fits]
            free -= np.bincount(wish[fits], minlength=n_parts)
            votes[:, free <= 0] = -1
            waiting = np.flatnonzero(new < 0)
        part = new
    return part


class Router:
    """Multinomial logistic regression from a vector to the parts where its neighbours are.

    ``visits`` is how many parts a query needs so that the sample finds
    ``recall`` of its true neighbours in them.
    """

    def __init__(self, vectors: np.ndarray, n_parts: int, recall: float, epochs: int = 60, seed: int = 0):
        r, graph = np.random.default_rng(seed), nearest(vectors, vectors, min(len(vectors), GRAPH_NEIGHBOURS + 1))
        part = balanced_parts(vectors, graph, n_parts)
        wanted = np.zeros((len(vectors), n_parts))
        np.add.at(wanted, (np.repeat(np.arange(len(vectors)), graph.shape[1]), part[graph].ravel()), 1 / graph.shape[1])
        self.mean, self.scale = vectors.mean(0), vectors.std() + 1e-9
        x, self.weights, speed = self._inputs(vectors), np.zeros((vectors.shape[1] + 1, n_parts)), 0.0
        for epoch in range(epochs):
            order = r.permutation(len(x))
            for a in range(0, len(x), 256):
                some = order[a : a + 256]
                p = self._probabilities(x[some]) - wanted[some]
                speed = 0.9 * speed - 0.5 / (1 + epoch / 10) * (x[some].T @ p / len(some) + 1e-5 * self.weights)
                self.weights += speed
        order, home = self.parts(vectors, n_parts), self.parts(vectors, 1)[:, 0]
        turn = np.argsort(order, axis=1)[np.arange(len(vectors))[:, None], home[graph]]
        self.visits = int(np.sort(turn[graph != np.arange(len(vectors))[:, None]])[int(recall * (graph.size - len(vectors)))]) + 1

    def _inputs(self, vectors: np.ndarray) -> np.ndarray:
        return np.column_stack([(vectors - self.mean) / self.scale, np.ones(len(vectors))])

    def _probabilities(self, x: np.ndarray) -> np.ndarray:
        e = x @ self.weights
        e = np.exp(e - e.max(1, keepdims=True))
        return e / e.sum(1, keepdims=True)

    def parts(self, vectors: np.ndarray, n: int) -> np.ndarray:
        """The ``n`` most probable parts of each vector, most probable first."""
        return np.argsort(-self._probabilities(self._inputs(vectors)), axis=1, kind="stable")[:, :n]

    def visited(self, vectors: np.ndarray, held: np.ndarray, least: int) -> list[np.ndarray]:
        """The ``visits`` most probable parts of each vector, and the next ones until they hold ``least`` ids, given how many each part holds."""
        order = self.parts(vectors, len(held))
        enough = (np.cumsum(held[order], axis=1) < least).sum(1) + 1
        return [one[:n] for one, n in zip(order, np.maximum(enough, self.visits))]


def as_matrix(vectors: pa.Array) -> np.ndarray:
    """A list column without nulls, whose lists have one length, as a matrix of doubles."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1) if len(vectors) else np.zeros((0, 1))


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` of the vectors that take part: not null, not all zero, every component finite."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select("vec_id", "embedding").where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))


def fit_router(sample: DataFrame, n_parts: int, recall: float) -> Router:
    """Fits a router on a bounded sample, in one task."""

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors = np.concatenate([as_matrix(b["embedding"]) for b in batches]).astype(np.float32)
        yield pa.RecordBatch.from_pydict({"router": [pickle.dumps(Router(vectors, n_parts, recall))]})

    return pickle.loads(sample.select("embedding").coalesce(1).mapInArrow(fit, "router binary").first().router)


def _rank(k: int):
    def rank(table: pa.Table) -> pa.Table:
        asked, stored = table.filter(table["is_query"]), table.filter(pc.invert(table["is_query"]))
        ids, v = stored["vec_id"].to_numpy(), as_matrix(stored["embedding"])
        order = np.argsort(ids, kind="stable")
        v, (ids, first) = v[order], np.unique(ids[order], return_index=True)
        out_q, out_v, out_d = [], [], []
        for one, vector in zip(asked["vec_id"].to_pylist(), as_matrix(asked["embedding"])) if len(ids) else ():
            apart = np.sqrt(np.minimum.reduceat(((v - vector) ** 2).sum(1), first))
            apart[ids == one] = np.inf
            near = np.flatnonzero(apart <= np.partition(apart, k - 1)[k - 1]) if k < len(ids) else np.arange(len(ids))
            near = near[np.lexsort((ids[near], apart[near]))][:k]
            near = near[np.isfinite(apart[near])]
            out_q += [one] * len(near)
            out_v += ids[near].tolist()
            out_d += apart[near].tolist()
        return pa.table({"query_id": pa.array(out_q, pa.int64()), "vec_id": pa.array(out_v, pa.int64()), "score": pa.array(out_d, pa.float64())})

    return rank


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 10, recall: float = 0.95) -> DataFrame:
    """The ``k`` nearest other vectors found for every row that ``is_query`` marks.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the
    Euclidean distance in double precision; ties go to the smaller id.
    Vectors that are null, all zero or not finite take no part, and all others
    need one length.  A repeated id counts once, with its smallest distance.
    A query visits its most probable parts, as many as gave ``recall`` on the
    sample, and more where these hold fewer than ``k`` others.  A part is
    divided into cells of about ``ROWS_PER_CELL`` rows by hash of the id, so
    equal vectors don't gather in one task; each cell returns its own ``k``
    nearest, and these are merged.
    """
    spark = vectors.sparkSession
    rows = usable(vectors.withColumn("vec_id", F.col("vec_id").cast("long")))
    marked = vectors.select(F.col("vec_id"), is_query.alias("is_query")).where("is_query").select("vec_id").distinct()
    n = rows.count()
    n_parts = max(1, min(64, min(n, SAMPLE_ROWS) // 150))
    router = fit_router(rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS), n_parts, recall) if n_parts > 1 else None
    shared = spark.sparkContext.broadcast(router)
    n_cells = n // (n_parts * ROWS_PER_CELL) + 1

    @F.arrow_udf("int")
    def home(embedding: pa.Array) -> pa.Array:
        return pa.array(shared.value.parts(as_matrix(embedding), 1)[:, 0] if shared.value else np.zeros(len(embedding), int), pa.int32())

    placed = rows.select("*", home("embedding").alias("part"))
    held = np.zeros(n_parts, np.int64)
    if router:
        # An id with vectors in several parts counts in one of them, so parts never seem to hold more ids than they do.
        for part, count in placed.groupBy("vec_id").agg(F.min("part").alias("part")).groupBy("part").count().collect():
            held[part] = count

    @F.arrow_udf("array<int>")
    def visited(embedding: pa.Array) -> pa.Array:
        # One more than k, as the query's own id may be among them.
        found = shared.value.visited(as_matrix(embedding), held, k + 1) if shared.value else np.zeros((len(embedding), 1), int)
        return pa.array([one.tolist() for one in found], pa.list_(pa.int32()))

    stored = placed.select("*", F.pmod(F.xxhash64("vec_id"), F.lit(n_cells)).alias("cell"), F.lit(False).alias("is_query"))
    asked = rows.join(marked, "vec_id", "left_semi").select("*", F.explode(visited("embedding")).alias("part"))
    asked = asked.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_cells - 1).cast("long"))).alias("cell"), F.lit(True).alias("is_query"))
    found = stored.unionByName(asked).groupBy("part", "cell").applyInArrow(_rank(k), "query_id long, vec_id long, score double")
    best = found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score")).groupBy("query_id").agg(F.slice(F.array_sort(F.collect_list(F.struct("score", "vec_id"))), 1, k).alias("near"))
    return best.select("query_id", F.posexplode("near")).select("query_id", (F.col("pos") + 1).alias("rank"), "col.vec_id", "col.score")
