"""Exact top-k search by inner product with the threshold algorithm over sorted per-dimension lists."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Results of a query.
NEIGHBOURS = 10
#: A component x counts as floor(SCALE * x).
SCALE = 1024
#: The largest score that a result can hold.
MOST = (1 << 63) - 1
#: Candidates and queries that meet in one task at a time.
CANDIDATES, QUERIES = 4096, 1024
#: List entries read before the bound is first compared.
FIRST_DEPTH = 32


def integer_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and its integer components; vectors without an id, and those that are null or hold null or non-finite values, are left out."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    return vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite).select(F.col("vec_id").cast("long"), whole.alias("parts"))


def _matrix(rows: list[np.ndarray], width: int) -> np.ndarray:
    out = np.zeros((len(rows), width), np.int64)
    for k, row in enumerate(rows):
        out[k, : len(row)] = row
    return out


def best_of_block(query: np.ndarray, own: int, block: np.ndarray, ids: np.ndarray, lists: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the block's ``k`` best rows for ``query``, ties to smaller ids, by the threshold algorithm.

    ``lists`` has, for each dimension, the rows in rising order of that
    component.  A list is read from the end where its contributions are largest.
    After some depth no unread row can score more than the sum of the
    contributions read last; once the kth score is above that, reading stops.
    """
    dims = np.flatnonzero(query)
    weights, up = query[dims], (query[dims] > 0)
    best_ids, best_scores = np.empty(0, np.int64), np.empty(0, block.dtype)
    unread, depth, done = ids != own, 0, not len(dims)
    if done:
        rest = np.sort(ids[unread])[:k]
        return rest, np.zeros(len(rest), np.int64)
    step = FIRST_DEPTH
    while depth < len(ids):
        to = min(len(ids), depth + step)
        read = np.concatenate([lists[dims[~up], depth:to].ravel(), lists[dims[up], len(ids) - to : len(ids) - depth].ravel()])
        new = np.zeros(len(ids), bool)
        new[read] = True
        new &= unread
        unread &= ~new
        best_ids = np.concatenate([best_ids, ids[new]])
        best_scores = np.concatenate([best_scores, block[new] @ query])
        order = np.lexsort((best_ids, -best_scores))[:k]
        best_ids, best_scores = best_ids[order], best_scores[order]
        last = np.where(up, lists[dims, len(ids) - to], lists[dims, to - 1])
        if len(best_ids) == k and best_scores[-1] > (block[last, dims] * weights).sum():
            break
        depth, step = to, step * 2
    return best_ids, best_scores


def _search(k: int):
    def run(_: tuple, queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        found: list[tuple] = []
        if len(queries) and len(candidates):
            width = max(map(len, [*queries["parts"], *candidates["parts"]]))
            block, ids = _matrix(candidates["parts"], width), candidates["vec_id"].to_numpy()
            lists = np.argsort(block, axis=0, kind="stable").T.copy()
            asked = _matrix(queries["parts"], width)
            if float(np.abs(block).max(initial=0)) * float(np.abs(asked).max(initial=0)) * width >= 1 << 62:
                # sums that might not fit into 64 bits are taken with Python's own integers
                block, asked = block.astype(object), asked.astype(object)
            for own, query in zip(queries["vec_id"], asked, strict=True):
                best = zip(*best_of_block(query, own, block, ids, lists, k), strict=True)
                found += [(own, i, min(max(s, -MOST), MOST)) for i, s in best]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"]).astype("int64")

    return run


def top_neighbours(queries: DataFrame, vectors: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each query the ``k`` vectors with the largest inner product.

    Both tables have ``vec_id`` and ``embedding``.  A query does not find rows of
    its own id; with fewer candidates it gets them all; ties go to the smaller
    id.  Vectors of unequal length count as filled up with zeros.

    Queries and vectors are dealt into blocks of bounded expected size, and each
    query block meets each vector block in a task of its own, which returns the
    ``k`` best of the block; only those are ranked together.
    """
    blocks = []
    for rows, size in ((integer_vectors(queries), QUERIES), (integer_vectors(vectors), CANDIDATES)):
        count = max(1, -(-rows.count() // size))
        blocks.append((rows.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(count))), count))
    (asked, asked_blocks), (stock, stock_blocks) = blocks
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = asked.withColumnRenamed("block", "q").withColumn("v", every(stock_blocks))
    right = stock.withColumnRenamed("block", "v").withColumn("q", every(asked_blocks))
    found = (
        left.withColumn("q", F.col("q").cast("int"))
        .groupBy("q", "v")
        .cogroup(right.withColumn("v", F.col("v").cast("int")).groupBy("q", "v"))
        .applyInPandas(_search(k), "query_id long, vec_id long, score long")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def neighbours_job(spark: SparkSession, folder: str) -> DataFrame:
    """The neighbours of every hundredth vector among all vectors."""
    vectors = spark.read.parquet(os.path.join(folder, "embeddings.parquet"))
    return top_neighbours(vectors.where("vec_id % 100 = 0"), vectors)
