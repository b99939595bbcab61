"""Approximate nearest neighbours with a hierarchical k-means tree.

A tree of centroids is grown on a bounded sample of the vectors; every vector is
then sent down to its leaf. A search opens the most promising branches first,
kept in a priority queue, until it has visited a number of leaves. That number
is calibrated: it grows until a set of trial queries, compared with an
exhaustive search over all rows, finds the wanted share of true neighbours.

Nearness is the cosine. Vectors are searched by direction, and the final score
is computed in double precision on the original vectors. Vectors that are null,
all zero, hold a null or a non-finite number, or differ in length from most of
the sample take no part.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import keep, unit_hash

NEIGHBOURS = 5
BRANCHES = 8
# Bounds of the sample that shapes the tree, and of the trial queries.
SAMPLE_VECTORS = 20_000
TRIAL_QUERIES = 200
# Sampled vectors in a leaf at most.
LEAF_VECTORS = 60
RECALL = 0.97
# Vectors of one leaf that a task compares with the queries at a time.
BLOCK_VECTORS = 4_000


def directions(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def cosine(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Cosines in double precision, the same for equal vectors wherever they stand."""
    dot = (one * others).sum(axis=-1)
    return dot / (np.sqrt((one * one).sum(axis=-1)) * np.sqrt((others * others).sum(axis=-1)))


@dataclass
class Tree:
    """Nodes with the centroids of their children; a child is another node or, if negative, leaf -1 - child."""

    centroids: list[np.ndarray] = field(default_factory=list)
    children: list[list[int]] = field(default_factory=list)
    n_leaves: int = 0

    def grow(self, vectors: np.ndarray, draw: np.random.Generator) -> int:
        """Add the subtree of ``vectors`` and return its number."""
        spread = len(vectors) > LEAF_VECTORS and np.ptp(vectors, axis=0).max() > 1e-6
        if spread:
            centroids, owner = _k_means(vectors, BRANCHES, draw)
            spread = len(centroids) > 1
        if not spread:
            self.n_leaves += 1
            return -self.n_leaves
        node = len(self.centroids)
        self.centroids.append(centroids)
        self.children.append([])
        self.children[node] = [self.grow(vectors[owner == k], draw) for k in range(len(centroids))]
        return node

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector, following the nearest centroid at every node."""
        at = np.full(len(vectors), 0 if self.centroids else -1)
        for node in range(len(self.centroids)):  # a node comes before its children
            here = np.flatnonzero(at == node)
            if len(here):
                nearest = (vectors[here] @ self.centroids[node].T).argmax(axis=1)
                at[here] = np.array(self.children[node])[nearest]
        return -1 - at

    def search(self, vector: np.ndarray, sizes: np.ndarray, least: int) -> Iterator[tuple[int, bool]]:
        """Leaves by promise, best branch first, with whether ``least`` vectors lie in those before it."""
        queue, seen = [(0.0, 0 if self.centroids else -1)], 0
        while queue:
            _, node = heapq.heappop(queue)
            if node < 0:
                yield -1 - node, seen >= least
                seen += sizes[-1 - node]
            else:
                for far, child in zip(-(self.centroids[node] @ vector), self.children[node], strict=True):
                    heapq.heappush(queue, (float(far), child))


def _k_means(vectors: np.ndarray, k: int, draw: np.random.Generator, turns: int = 8) -> tuple[np.ndarray, np.ndarray]:
    centroids = vectors[draw.choice(len(vectors), k, replace=False)]
    for _ in range(turns):
        owner = (vectors @ centroids.T).argmax(axis=1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, owner, vectors)
        length = np.linalg.norm(sums, axis=1)
        centroids = sums[length > 0] / length[length > 0, None]
    owner = (vectors @ centroids.T).argmax(axis=1)
    used = np.unique(owner)
    return centroids[used], np.searchsorted(used, owner)


def _matrix(vectors: pa.Array) -> np.ndarray:
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(vectors), -1) if len(vectors) else values.reshape(0, 0)


def _nearest(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int):
    """(query, row) positions and scores of each query's k best rows, ties to smaller ids, its own id left out."""
    # Of equal vectors only the k + 1 smallest ids can be wanted.
    by_id = np.argsort(ids, kind="stable")
    ids, vectors = ids[by_id], np.ascontiguousarray(vectors[by_id])
    rows = vectors.view(np.dtype((np.void, vectors.dtype.itemsize * vectors.shape[1]))).ravel()
    _, same = np.unique(rows, return_inverse=True)
    order = np.argsort(same, kind="stable")
    first = np.concatenate(([0], np.cumsum(np.bincount(same))))
    wanted = np.sort(order[np.arange(len(order)) - first[same[order]] <= k])
    ids, vectors = ids[wanted], vectors[wanted]
    rough = directions(queries) @ directions(vectors).T
    rough[query_ids[:, None] == ids] = -np.inf
    n = min(k, len(ids))
    limit = np.partition(rough, len(ids) - n, axis=1)[:, len(ids) - n] - 1e-12
    of, row = np.nonzero((rough >= limit[:, None]) & (rough > -np.inf))
    score = cosine(queries[of], vectors[row])
    order = np.lexsort((ids[row], -score, of))
    of, row, score = of[order], row[order], score[order]
    best = np.arange(len(of)) - np.searchsorted(of, of) < k
    return of[best], ids[row[best]], score[best]


FOUND = "query_id long, vec_id long, score double"


def _found(query_ids: np.ndarray, found) -> pa.RecordBatch:
    of, ids, score = found
    return pa.RecordBatch.from_arrays([pa.array(query_ids[of]), pa.array(ids), pa.array(score)], ["query_id", "vec_id", "score"])


def _best(found: DataFrame, k: int) -> DataFrame:
    """Rank the candidates of each query; a query has at most k from each block."""
    by_score = F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("far"), "vec_id", "score")))
    return (found.groupBy("query_id").agg(F.slice(by_score, 1, k).alias("best"))
            .select("query_id", F.posexplode("best").alias("rank", "b"))
            .select("query_id", (F.col("rank") + 1).alias("rank"), "b.vec_id", "b.score"))


def exhaustive(rows: DataFrame, query_ids: np.ndarray, queries: np.ndarray, k: int) -> DataFrame:
    """The true neighbours of a bounded set of queries among all (id, vector) rows, compared block by block."""
    shared = rows.sparkSession.sparkContext.broadcast((query_ids, queries))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, vectors = shared.value
        for batch in batches:
            for at in range(0, len(batch), BLOCK_VECTORS):
                part = batch.slice(at, BLOCK_VECTORS)
                yield _found(own, _nearest(part.column(0).to_numpy(), _matrix(part.column(1)), own, vectors, k))

    return _best(rows.select("id", "vector").mapInArrow(compare, FOUND), k)


def nearest(table: DataFrame, is_query, key: str = "vec_id", vector: str = "embedding", k: int = NEIGHBOURS,
            recall: float = RECALL) -> DataFrame:
    """Return (query_id, rank, vec_id, score): the ``k`` nearest rows of every row for which ``is_query`` holds."""
    spark = table.sparkSession
    values = F.col(vector).cast("array<double>")
    usable = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(values, lambda x: x != 0)
    rows = table.select(F.col(key).cast("long").alias("id"), values.alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks")).where(
        F.col("id").isNotNull() & F.coalesce(usable, F.lit(False)))
    n = rows.count()
    if not n:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    # About nine tenths of the bound, so that the limit only guards it.
    sample = rows.where(unit_hash("id") < 0.9 * SAMPLE_VECTORS / n).limit(SAMPLE_VECTORS).select("id", "vector").toPandas()
    if sample.empty:
        sample = rows.limit(1).select("id", "vector").toPandas()
    width = int(sample["vector"].map(len).mode()[0])
    sample = sample[sample["vector"].map(len) == width]
    rows = rows.where(F.size("vector") == width)
    known = np.stack(sample["vector"].to_list())
    tree = Tree()
    tree.grow(directions(known), np.random.default_rng(0))
    shared = spark.sparkContext.broadcast(tree)

    @F.arrow_udf("int")
    def leaf(vectors: pa.Array) -> pa.Array:
        return pa.array(shared.value.leaves(directions(_matrix(vectors))), pa.int32())

    rows = keep(rows.withColumn("leaf", leaf("vector")), "vector-leaves")
    sizes = np.zeros(tree.n_leaves, np.int64)
    for r in rows.groupBy("leaf").count().collect():  # one row for each leaf of the bounded tree
        sizes[r["leaf"]] = r["count"]

    trial_ids, trial = sample["id"].to_numpy()[:TRIAL_QUERIES], known[:TRIAL_QUERIES]
    true = exhaustive(rows, trial_ids, trial, k).join(rows.select(F.col("id").alias("vec_id"), "leaf"), "vec_id").toPandas()
    place = {q: {leaf: at for at, (leaf, _) in enumerate(tree.search(v, sizes, k + 1))}
             for q, v in zip(trial_ids.tolist(), directions(trial), strict=True)}
    needed = sorted(place[q][leaf] + 1 for q, leaf in zip(true["query_id"], true["leaf"], strict=True))
    visits = needed[min(len(needed) - 1, int(recall * len(needed)))] if needed else 1

    @F.arrow_udf("array<int>")
    def to_visit(vectors: pa.Array) -> pa.Array:
        out = []
        for v in directions(_matrix(vectors)):
            out.append([])
            for at, (found, enough) in enumerate(shared.value.search(v, sizes, k + 1)):
                if at >= visits and enough:
                    break
                out[-1].append(found)
        return pa.array(out, pa.list_(pa.int32()))

    # A crowded leaf is dealt to several blocks, and its queries go to each of them.
    blocks = F.element_at(F.lit(np.maximum(1, -(-sizes // BLOCK_VECTORS)).tolist()), F.col("leaf") + 1).cast("int")
    data = rows.select("leaf", F.pmod(F.xxhash64("id"), blocks).cast("int").alias("block"), "id", "vector")
    asked = (rows.where("asks").select("id", "vector", F.explode(to_visit("vector")).alias("leaf"))
             .select("leaf", F.explode(F.sequence(F.lit(0), blocks - 1)).alias("block"), "id", "vector"))

    def compare(rows_of: pa.Table, queries: pa.Table) -> pa.Table:
        if not len(rows_of) or not len(queries):
            return pa.Table.from_batches([], _found(np.empty(0, np.int64), (np.empty(0, int), np.empty(0, np.int64), np.empty(0))).schema)
        rows_of, queries = rows_of.combine_chunks(), queries.combine_chunks()
        ids, vectors = rows_of["id"].to_numpy(), _matrix(rows_of["vector"].combine_chunks())
        parts = []
        for at in range(0, len(queries), 1_000):
            part = queries.slice(at, 1_000)
            own = part["id"].to_numpy()
            parts.append(_found(own, _nearest(ids, vectors, own, _matrix(part["vector"].combine_chunks()), k)))
        return pa.Table.from_batches(parts)

    found = data.groupBy("leaf", "block").cogroup(asked.groupBy("leaf", "block")).applyInArrow(compare, FOUND)
    return _best(found, k)


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one, among all."""
    table = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return nearest(table, F.col("vec_id") % 50 == 0)
