"""Nearest neighbours by vantage-point trees, one tree per shard of the vectors.

Each node splits its points by their distance to one of them. The triangle inequality bounds how near
a side can come to a query; a side is skipped if that bound, multiplied by ``relaxation``, exceeds the
query's k-th distance so far. A relaxation of 1 is exact; larger ones skip more and may miss some.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.llm.common import read
from granary.llm.vectors import search_blocks, usable_vectors

LEAF = 256


def distances(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Euclidean distances in double precision, from the differences themselves."""
    return np.sqrt(np.stack([np.square(points - q).sum(1) for q in queries]))


def build(points: np.ndarray, members: np.ndarray):
    """A leaf is an array of point numbers; a node is (vantage point, near side, far side, their ranges)."""
    if len(members) <= LEAF:
        return members
    away = distances(points[members[:1]], points[members])[0]
    order = np.argsort(away, kind="stable")
    sides = order[:len(order) // 2], order[len(order) // 2:]
    return points[members[0]], *(build(points, members[s]) for s in sides), [(away[s[0]], away[s[-1]]) for s in sides]


def nearest(points: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, k: int, relaxation: float):
    """Each query's k nearest points with another id, ties to the smaller id."""
    best = np.full((len(queries), k), np.inf)
    best_ids = np.full((len(queries), k), np.iinfo(np.int64).max)

    def visit(node, asked: np.ndarray) -> None:
        if not len(asked):
            return
        if isinstance(node, np.ndarray):
            away = distances(queries[asked], points[node])
            away[ids[node][None, :] == query_ids[asked][:, None]] = np.inf
            away = np.concatenate([best[asked], away], axis=1)
            names = np.concatenate([best_ids[asked], np.broadcast_to(ids[node], (len(asked), len(node)))], axis=1)
            order = np.lexsort((names, away), axis=-1)[:, :k]
            best[asked], best_ids[asked] = np.take_along_axis(away, order, 1), np.take_along_axis(names, order, 1)
            return
        vantage, near, far, ranges = node
        away = np.sqrt(np.square(queries[asked] - vantage).sum(1))
        bounds = [np.maximum(0, np.maximum(low - away, away - high)) * relaxation for low, high in ranges]
        near_first = bounds[0] <= bounds[1]
        for side, turn in ((0, near_first), (1, ~near_first), (1, near_first), (0, ~near_first)):
            # The small allowance keeps rounding in the bound from hiding an exact tie.
            visit((near, far)[side], asked[turn & (bounds[side] <= best[asked, -1] * (1 + 1e-9) + 1e-12)])

    visit(build(points, np.arange(len(points))), np.arange(len(queries)))
    number, place = np.nonzero(best < np.inf)
    return number, best_ids[number, place], best[number, place]


def nearest_neighbours(vectors: DataFrame, queries, k: int = 10, relaxation: float = 1.1) -> DataFrame:
    """(query_id, rank, vec_id, score): the nearest found for each row of ``vectors`` that ``queries`` selects.

    ``score`` is the Euclidean distance. Null, zero and non-finite vectors take no part; a query with
    fewer than ``k`` candidates gets them all.
    """
    usable = usable_vectors(vectors).filter(F.exists("embedding", lambda x: x != 0))
    return search_blocks(usable, queries, k, partial(nearest, relaxation=relaxation), "double", F.asc("score"))


def neighbours_of_every_hundredth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 nearest neighbours of each vector whose id is divisible by 100."""
    return nearest_neighbours(read(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)
