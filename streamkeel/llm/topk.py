"""Exact top-k search by inner product: a ball tree per shard of vectors, searched best bound first."""

from __future__ import annotations

from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamkeel.session import stored

LEAF_ROWS = 512
LOWEST = -(1 << 63)


class BallTree:
    """Vectors in nested balls; the inner product with any vector of a ball is at most ``q.center + |q| radius``."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.centers, self.radii, self.spans, self.children = [], [], [], []
        order = np.arange(len(ids))
        self._split(order, 0)
        self.ids, self.vectors = ids[order], vectors[order]
        self.centers, self.radii = np.array(self.centers), np.array(self.radii)

    def _split(self, order: np.ndarray, start: int) -> int:
        """Add the node of ``order``, a slice that starts at ``start``; sorts it in place."""
        own = self.vectors[order]
        node, center = len(self.radii), own.mean(axis=0)
        self.centers.append(center)
        self.radii.append(np.sqrt(((own - center) ** 2).sum(axis=1).max()))
        self.spans.append((start, start + len(order)))
        self.children.append(())
        if len(order) > LEAF_ROWS and self.radii[node] > 0:
            half = len(order) // 2
            order[:] = order[np.argpartition(own[:, np.ptp(own, axis=0).argmax()], half)]
            self.children[node] = (self._split(order[:half], start), self._split(order[half:], start + half))
        return node

    def search(self, query: np.ndarray, own_id: int, k: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best vectors scoring at least ``floor``; ties to the smaller id."""
        bounds = self.centers @ query + np.sqrt(query @ query) * self.radii + 1e-3  # for rounding
        ids, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        heap = [(-bounds[0], 0)]
        while heap and -heap[0][0] >= floor:
            node = heappop(heap)[1]
            if self.children[node]:
                for child in self.children[node]:
                    heappush(heap, (-bounds[child], child))
                continue
            start, end = self.spans[node]
            found = np.rint(self.vectors[start:end] @ query).astype(np.int64)
            near = np.flatnonzero((found >= floor) & (self.ids[start:end] != own_id))
            ids = np.concatenate([ids, self.ids[start:end][near]])
            scores = np.concatenate([scores, found[near]])
            best = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[best], scores[best]
            if len(ids) == k:
                floor = max(floor, int(scores[-1]))
        return ids, scores


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows of doubles, which hold these integers exactly; shorter ones end in zeros."""
    out = np.zeros((len(column), width))
    for i, v in enumerate(column):
        out[i, : len(v.values)] = v.values.to_numpy()
    return out


def _search(vectors: DataFrame, queries: DataFrame, k: int, width: int) -> DataFrame:
    """Search each (shard, block) group: a bounded shard of vectors for a bounded block of queries."""

    def run(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        out = [(np.zeros(0, np.int64),) * 3]
        if len(vectors) and len(queries):
            tree = BallTree(vectors["id"].to_numpy(), _matrix(vectors["vector"], width))
            rows = zip(queries["id"].to_pylist(), _matrix(queries["vector"], width), queries["floor"].to_pylist())
            for query_id, query, floor in rows:
                ids, scores = tree.search(query, query_id, k, floor)
                out.append((np.full(len(ids), query_id), ids, scores))
        return pa.table(dict(zip(("query_id", "id", "score"), map(np.concatenate, zip(*out)))))

    group = ("shard", "block")
    # both come from one table; new names keep their columns apart
    queries = queries.select(*[F.col(c).alias(c) for c in ("id", "vector", "floor", *group)])
    return vectors.groupBy(*group).cogroup(queries.groupBy(*group)).applyInArrow(run, "query_id long, id long, score long")


def top_k(vectors: DataFrame, is_query: str, k: int = 5, shard_rows: int = 1 << 14) -> DataFrame:
    """The ``k`` highest inner products of each query with all other vectors.

    ``vectors`` has a long ``id`` and an integer array ``vector``; ``is_query``
    is the SQL condition that picks the queries among them.  Vectors are dealt
    by hash to shards, and queries to blocks, of about ``shard_rows`` rows.  A
    query is first searched in its own shard; the k-th score found there is the
    least that the other shards have to beat.  Returns ``(query_id, rank, id,
    score)``, ranks from 1, ties to the smaller id; fewer rows where fewer
    vectors exist.  Rows without id or vector take no part.  Repeated ids are
    separate vectors, none of which is matched with its own id.
    """
    vectors = stored(vectors.where("id is not null and vector is not null").select("id", "vector"), "vectors")
    rows, queries, width = vectors.agg(
        F.count(F.lit(1)), F.count_if(F.expr(is_query)), F.max(F.size("vector"))
    ).first()
    shards, blocks = max(1, -(-rows // shard_rows)), max(1, -(-queries // shard_rows))
    by_hash = lambda n, seed: F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(n))
    dealt = vectors.withColumn("shard", by_hash(shards, 1))
    asked = dealt.where(is_query).dropDuplicates(["id"]).withColumn("block", by_hash(blocks, 2))
    spread = dealt.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<bigint>")))
    at_home = stored(_search(spread, asked.withColumn("floor", F.lit(LOWEST)), k, width or 0), "home")
    floors = at_home.groupBy(F.col("query_id").alias("id")).agg(
        F.when(F.count(F.lit(1)) >= k, F.min("score")).otherwise(LOWEST).alias("floor")
    )
    elsewhere = (
        asked.withColumnRenamed("shard", "home")
        .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)).cast("array<bigint>")))
        .where("shard != home")
        .join(floors, "id", "left")
        .withColumn("floor", F.coalesce("floor", F.lit(LOWEST)))
    )
    found = at_home.union(_search(spread, elsewhere, k, width or 0)) if shards > 1 else at_home
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "id", "score"
    )
