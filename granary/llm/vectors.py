"""Blocks of vectors and queries: the shared frame of the exact and approximate searches."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from granary.session import ship_to_executors

SHARD_ROWS = 8192  # vectors searched together; 64 components of 8 bytes each make 4 MB
BLOCK_ROWS = 4096  # queries searched together

#: (vectors, their ids, queries, their ids, k) -> (query number, id, score) of each query's best k
Search = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray, int], tuple[np.ndarray, np.ndarray, np.ndarray]]


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding as doubles), without vectors that are null or have null or non-finite parts.

    Rows without an id are left out; of several rows with one id, the smallest vector counts.
    """
    parts = F.col("embedding").cast("array<double>")
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))  # NaN is above infinity
    return (vectors.select("vec_id", parts.alias("embedding")).filter("vec_id IS NOT NULL AND embedding IS NOT NULL")
            .filter(finite & (F.size("embedding") > 0)).groupBy("vec_id").agg(F.min("embedding").alias("embedding")))


def search_blocks(vectors: DataFrame, is_query: Column, k: int, search: Search, score_type: str, order: Column) -> DataFrame:
    """(query_id, rank, vec_id, score): the best ``k`` other vectors for each query among ``vectors``.

    Vectors are dealt into shards by a hash of their id and queries into blocks; each shard meets each
    block in one task of bounded size, and the shards' best are merged. Only vectors with the same
    number of components are compared.
    """
    ship_to_executors(vectors.sparkSession)
    vectors = vectors.withColumn("parts", F.size("embedding"))
    queries = vectors.filter(is_query)
    shards, blocks = max(1, -(-vectors.count() // SHARD_ROWS)), max(1, -(-queries.count() // BLOCK_ROWS))
    part = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    keys = ["parts", "shard", "block"]

    def best(rows: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if rows.empty or asked.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        ids, query_ids = rows["vec_id"].to_numpy(), asked["vec_id"].to_numpy()
        number, found, score = search(np.stack(rows["embedding"]), ids, np.stack(asked["embedding"]), query_ids, k)
        return pd.DataFrame({"query_id": query_ids[number], "vec_id": found, "score": score})

    found = (vectors.withColumn("shard", part(shards)).withColumn("block", every(blocks)).groupBy(*keys)
             .cogroup(queries.withColumn("block", part(blocks)).withColumn("shard", every(shards)).groupBy(*keys))
             .applyInPandas(best, f"query_id long, vec_id long, score {score_type}"))
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(order, "vec_id"))
    return found.withColumn("rank", place).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
