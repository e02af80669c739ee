"""Exact top-k search by inner product, with a KD-tree per shard.

Each tree splits its vectors at medians and keeps the tight bounding box of
every node. The best score that a box allows is known without looking inside,
so a query visits boxes from the most promising one on and stops once none can
beat its k-th best score. A first such score comes from a small sample and
travels with the query to every shard.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

LEAF = 128
#: Vectors in a shard at most, and at least where that gives more tasks.
SHARD_ROWS, LEAST_SHARD_ROWS = 100_000, 2_000
#: Rows that the first k-th best score comes from, and queries that travel together.
SAMPLE_ROWS, QUERY_BLOCK = 2_000, 500
SCALE = 1024
SCHEMA = "shard int, is_query boolean, ids binary, vectors binary, bounds binary"


class Tree:
    """A KD-tree over integer vectors; nodes lie in arrays, children after their parent."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        order, self.children, lows, highs, self.spans = np.argsort(ids), [], [], [], []
        open_nodes = [(0, len(ids))]
        for start, end in open_nodes:  # grows while nodes are split
            part = vectors[order[start:end]]
            low, high = part.min(0), part.max(0)
            lows.append(low)
            highs.append(high)
            self.spans.append((start, end))
            wide = int(np.argmax(high - low))
            if end - start > LEAF and high[wide] > low[wide]:
                middle = (end - start) // 2
                order[start:end] = order[start:end][np.argpartition(part[:, wide], middle)]
                self.children.append((len(open_nodes), len(open_nodes) + 1))
                open_nodes += [(start, start + middle), (start + middle, end)]
            else:
                self.children.append(None)
        self.ids, self.vectors = ids[order], vectors[order]
        self.lows, self.highs = np.array(lows), np.array(highs)

    def best_scores(self, queries: np.ndarray) -> np.ndarray:
        """The highest inner product that each node's box allows each query."""
        return np.maximum(queries, 0) @ self.highs.T + np.minimum(queries, 0) @ self.lows.T

    def search(self, query_id: int, query: np.ndarray, allowed: np.ndarray, bound: float, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of up to ``k`` vectors that score at least ``bound``, best first, ties by id."""
        ids, scores = np.zeros(0, np.int64), np.zeros(0)
        heap = [(-allowed[0], 0)]
        while heap and -heap[0][0] >= bound:
            _, node = heappop(heap)
            if self.children[node]:
                for child in self.children[node]:
                    if allowed[child] >= bound:
                        heappush(heap, (-allowed[child], child))
                continue
            start, end = self.spans[node]
            found = self.vectors[start:end] @ query
            good = np.flatnonzero((found >= bound) & (self.ids[start:end] != query_id))
            if len(good):
                ids, scores = np.concatenate([ids, self.ids[start:end][good]]), np.concatenate([scores, found[good]])
                first = np.lexsort((ids, -scores))[:k]
                ids, scores = ids[first], scores[first]
                if len(ids) == k:
                    bound = max(bound, scores[-1])
        return ids, scores


def _matrix(values: list, width: int) -> np.ndarray:
    """Vectors as whole numbers, filled up with zeros to the same length."""
    rows = np.zeros((len(values), width))
    for i, v in enumerate(values):
        rows[i, :len(v)] = v
    return np.floor(rows * SCALE)


def _pack_shards(batches: Iterator[pa.RecordBatch], shards: int, width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, vectors = batch.column(0).to_numpy(), _matrix(batch.column(1).to_pylist(), width)
        shard = (ids % shards).astype(np.int32)
        for s in np.unique(shard):
            yield _packed([int(s)], False, ids[shard == s], vectors[shard == s], np.zeros(0))


def _pack_queries(batches: Iterator[pa.RecordBatch], shards: int, width: int, k: int, sample) -> Iterator[pa.RecordBatch]:
    """Blocks of queries with the k-th best score that each finds in the sample, one copy per shard."""
    sample_ids, sample_vectors = sample.value
    for batch in batches:
        for at in range(0, batch.num_rows, QUERY_BLOCK):
            part = batch.slice(at, QUERY_BLOCK)
            ids, vectors = part.column(0).to_numpy(), _matrix(part.column(1).to_pylist(), width)
            scores = np.where(sample_ids == ids[:, None], -np.inf, vectors @ sample_vectors.T)
            bounds = np.partition(scores, -k, axis=1)[:, -k] if len(sample_ids) >= k else np.full(len(ids), -np.inf)
            yield _packed([*range(shards)], True, ids, vectors, bounds)


def _packed(shards: list[int], is_query: bool, ids: np.ndarray, vectors: np.ndarray, bounds: np.ndarray) -> pa.RecordBatch:
    values = [x.tobytes() for x in (ids.astype(np.int64), vectors, bounds)]
    return pa.RecordBatch.from_arrays(
        [pa.array(shards, pa.int32()), pa.array([is_query] * len(shards)), *[pa.array([v] * len(shards), pa.binary()) for v in values]],
        names=["shard", "is_query", "ids", "vectors", "bounds"])


def _search(batches: Iterator[pa.RecordBatch], width: int, k: int) -> Iterator[pa.RecordBatch]:
    """Build each shard's tree from its vectors, which come first, then answer the queries that follow."""
    shard, parts, tree = None, [], None
    for row in (r for b in batches for r in b.to_pylist()):
        if row["shard"] != shard:
            shard, parts, tree = row["shard"], [], None
        ids, vectors = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["vectors"]).reshape(-1, width)
        if not row["is_query"]:
            parts.append((ids, vectors))
            continue
        if tree is None and parts:
            tree, parts = Tree(*(np.concatenate(x) for x in zip(*parts, strict=True))), []
        if tree is None:
            continue
        allowed = tree.best_scores(vectors)
        found = [tree.search(i, v, a, b, k) for i, v, a, b in zip(ids.tolist(), vectors, allowed, np.frombuffer(row["bounds"]).tolist(), strict=True)]
        yield pa.RecordBatch.from_arrays([
            pa.array(np.repeat(ids, [len(f[0]) for f in found])), pa.array(np.concatenate([f[0] for f in found])),
            pa.array(np.concatenate([f[1] for f in found]).astype(np.int64)),
        ], names=["query_id", "vec_id", "score"])


def top_k(vectors: DataFrame, is_query: Column, k: int = 10, vector: str = "embedding") -> DataFrame:
    """For each row that ``is_query`` marks, the ``k`` other rows with the highest inner product.

    Components count as ``floor(1024 * x)``. Returns ``query_id``, ``rank``
    from 1, ``vec_id`` and ``score``; ties go to the smaller ``vec_id``. Null
    ids, null vectors and vectors with null or non-finite components take no
    part. Shorter vectors are filled up with zeros. Repeated ids are rows of
    their own, but none is matched with its own id, and only the smallest
    vector of a repeated id is a query.
    """
    spark = vectors.sparkSession
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col(vector).isNotNull() & finite).select(
        "vec_id", F.col(vector).cast("array<double>").alias("vector"), F.coalesce(is_query, F.lit(False)).alias("is_query"))
    queries = rows.where("is_query").groupBy("vec_id").agg(F.min("vector").alias("vector"))
    rows = rows.drop("is_query")
    n, width = rows.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    width = max(width, 1)
    shards = max(1, -(-n // SHARD_ROWS), min(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-n // LEAST_SHARD_ROWS)))
    few = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).collect()
    sample = spark.sparkContext.broadcast((np.array([r[0] for r in few], np.int64), _matrix([r[1] for r in few], width)))
    dealt = rows.mapInArrow(partial(_pack_shards, shards=shards, width=width), SCHEMA).union(
        queries.mapInArrow(partial(_pack_queries, shards=shards, width=width, k=k, sample=sample), SCHEMA))
    found = dealt.repartition(shards, "shard").sortWithinPartitions("shard", "is_query").mapInArrow(
        partial(_search, width=width, k=k), "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
