"""Exact top-k inner products by Fagin's threshold algorithm.

Each dimension has a list of the vectors in order of their component. The lists are read from the end
that favours the query, in step; every vector met is scored in full. The components last read bound the
score of any vector not yet met, and reading stops once the k-th best score is above that bound.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.llm.common import read
from granary.llm.vectors import search_blocks, usable_vectors

FIRST_DEPTH = 16  # list entries read before the first stop test; each later step reads twice as far


def top_products(points: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, k: int):
    """Each query's k points with another id and the largest integer product, ties to the smaller id."""
    whole = int(np.abs(points).max()) * int(np.abs(queries).max()) * points.shape[1]
    # Floating-point numbers hold products below these sizes exactly, and multiply faster.
    kind = np.float32 if whole < 2**24 else np.float64 if whole < 2**53 else np.int64
    points, queries = points.astype(kind), queries.astype(kind)
    rising = np.argsort(points, axis=0, kind="stable").T.astype(np.int32)  # vector numbers, smallest component first
    lists = np.stack([rising[:, ::-1], rising])  # a negative weight favours small components
    found = []
    for number, query in enumerate(queries):
        used = np.flatnonzero(query)
        side = (query[used] < 0).astype(int)
        met = ids == query_ids[number]
        chosen, scores = np.zeros(0, np.int64), np.zeros(0, kind)
        read_to, depth = 0, FIRST_DEPTH
        while not met.all():
            entries = lists[side, used, read_to:depth]
            before = met.copy()
            met[entries if len(used) else slice(None)] = True  # without weights, all products are zero
            fresh = np.flatnonzero(met != before)
            products = points[fresh] @ query
            if len(scores) == k:
                rivals = products >= scores[-1]
                fresh, products = fresh[rivals], products[rivals]
            chosen, scores = np.append(chosen, fresh), np.append(scores, products)
            order = np.lexsort((ids[chosen], -scores))[:k]
            chosen, scores = chosen[order], scores[order]
            if len(used) and len(scores) == k and scores[-1] > points[entries[:, -1], used] @ query[used]:
                break
            read_to, depth = depth, 2 * depth
        found.append((np.full(len(chosen), number), ids[chosen], scores.astype(np.int64)))
    return tuple(map(np.concatenate, zip(*found)))


def largest_products(vectors: DataFrame, queries, k: int = 5, scale: int = 256) -> DataFrame:
    """(query_id, rank, vec_id, score) over components ``floor(scale * x)``, for the rows that ``queries`` selects.

    Null and non-finite vectors take no part; scores must fit in 64 bits. A query with fewer than ``k``
    candidates gets them all.
    """
    whole = usable_vectors(vectors).withColumn("embedding", F.transform("embedding", lambda x: F.floor(x * scale)))
    return search_blocks(whole, queries, k, top_products, "long", F.desc("score"))


def products_of_every_fiftieth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 largest inner products of each vector whose id is divisible by 50."""
    return largest_products(read(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)
