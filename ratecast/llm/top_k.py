"""Exact top-k inner products by reading sorted lists, without random access.

Each block of vectors keeps one sorted list per dimension.  A query reads every
list from the end that serves the sign of its own component, a stretch at a
time.  What was read gives each vector a lower and an upper bound on its score;
the last value read in each list bounds everything not yet seen.  Reading stops
once only a few vectors can still be among the k best, and only their scores
are then completed.  Blocks are independent tasks; their winners are merged.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratecast.session import cut_lineage

BLOCK_ROWS, QUERY_ROWS, FEW = 4096, 1024, 8


def best_in_block(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, own: np.ndarray, k: int) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """For each query its row, and the rows and scores of a set of vectors that holds its k best; rows with the id ``own`` are left out."""
    exact = np.abs(vectors).max(initial=0.0) * np.abs(queries).max(initial=0.0) * vectors.shape[1] < 2**53
    n, order = len(vectors), np.argsort(vectors, axis=0, kind="stable")
    ranks = np.empty_like(order)
    np.put_along_axis(ranks, order, np.arange(n)[:, None], axis=0)
    lists = np.take_along_axis(vectors, order, axis=0)
    found, active, depth = [], np.arange(len(queries)), max(k, n // 8)
    while len(active):
        depth = min(depth, n)
        up, down = np.maximum(queries[active], 0), np.minimum(queries[active], 0)
        top, low = ranks >= n - depth, ranks < depth
        known = (vectors * top) @ up.T + (vectors * low) @ down.T
        upper = known + ~top @ (up * lists[n - depth]).T + ~low @ (down * lists[depth - 1]).T
        lower = known + ~top @ (up * lists[0]).T + ~low @ (down * lists[-1]).T
        others = ids[:, None] != own[active][None, :]
        lower[~others] = -np.inf
        cut = np.partition(lower, n - k, axis=0)[n - k] if n > k else np.full(len(active), -np.inf)
        can = (upper >= cut) & others
        done = (can.sum(axis=0) <= FEW * k) | (depth == n)
        for j in np.flatnonzero(done):
            rows, q = np.flatnonzero(can[:, j]), queries[active[j]]
            scores = vectors[rows] @ q if exact else vectors[rows].astype(np.int64) @ q.astype(np.int64)
            best = np.lexsort((ids[rows], -scores))[:k]
            found.append((int(active[j]), rows[best], scores[best].astype(np.int64)))
        active, depth = active[~done], depth * 2
    return found


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The k highest integer inner products of each query with all vectors but those that carry its own id.

    Both inputs have the columns ``id`` (long) and ``vector`` (array<long>).
    Returns ``query_id``, ``rank`` from 1, ``id`` and ``score``; ties go to the
    smaller id.  Rows with a null id, a null or empty vector or a null component take
    no part, and only vectors of the same length are compared.  Repeated queries
    count once, repeated vectors each time.  Every query meets every block of
    vectors, so the work grows with the product of the two inputs.
    """
    whole = F.col("id").isNotNull() & F.col("vector").isNotNull() & (F.size("vector") > 0) & ~F.exists("vector", lambda x: x.isNull())
    # Checkpointed, since both the count and the blocks read them.
    vectors = cut_lineage(vectors.where(whole).select("id", "vector"))
    queries = queries.where(whole).dropDuplicates(["id"]).select("id", "vector")
    blocks = max(1, math.ceil(vectors.count() / BLOCK_ROWS))
    groups = max(1, math.ceil(queries.count() / QUERY_ROWS))
    size = F.size("vector").alias("size")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = queries.select("id", "vector", size, F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int").alias("group"), every(blocks).alias("block"))
    right = vectors.select("id", "vector", size, every(groups).alias("group"), F.pmod(F.xxhash64("id", F.lit(1)), F.lit(blocks)).cast("int").alias("block"))

    def matrix(t: pa.Table) -> np.ndarray:
        flat = t.column("vector").combine_chunks()
        flat = flat if isinstance(flat, pa.Array) else flat.chunk(0)
        return flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(t), -1)

    def run(q: pa.Table, v: pa.Table) -> pa.Table:
        out: list[list[np.ndarray]] = [[], [], []]
        if len(q) and len(v):
            own, ids = q.column("id").to_numpy(), v.column("id").to_numpy()
            for row, rows, scores in best_in_block(matrix(v), ids, matrix(q), own, k):
                for to, x in zip(out, (np.full(len(rows), own[row]), ids[rows], scores)):
                    to.append(x)
        return pa.table({n: pa.array(np.concatenate(x) if x else [], pa.int64()) for n, x in zip(("query_id", "id", "score"), out)})

    key = ["size", "group", "block"]
    near = left.groupBy(*key).cogroup(right.groupBy(*key)).applyInArrow(run, "query_id long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
