"""The vector searches against brute force, with ties, copies and unusable vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from granary.llm.threshold import largest_products
from granary.llm.vantage import nearest, nearest_neighbours


@pytest.fixture(scope="module")
def rows():
    """Made-up vectors, a third of them alike, and some that take no part."""
    rng = np.random.default_rng(1)
    same = [0.5, -0.25, 1.0, 0.0]
    good = [(i, same if i % 3 == 0 else [float(x) for x in rng.normal(size=4).round(1)]) for i in range(900)]
    return good, [(1001, None), (1002, [1.0, None, 0.0, 0.0]), (1003, [float("nan")] * 4), (1004, [float("inf")] * 4), (1005, [])]


def _frame(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>")


def test_neighbours_and_products_match_brute_force(spark, rows):
    good, unusable = rows
    ids = np.array([i for i, _ in good])
    points = np.array([v for _, v in good], np.float32).astype(float)
    frame = _frame(spark, good + unusable)
    asked = F.col("vec_id") % 90 == 0
    close = nearest_neighbours(frame, asked, relaxation=1.0).toPandas()
    large = largest_products(frame, asked).toPandas()
    whole = np.floor(256 * points)
    for query in range(0, 900, 90):
        others = ids != query
        for found, order, score, k in (
                (close, 1, np.sqrt(((points - points[query]) ** 2).sum(1)), 10), (large, -1, whole @ whole[query], 5)):
            best = np.lexsort((ids[others], order * score[others]))[:k]
            got = found[found["query_id"] == query].sort_values("rank")
            assert got["vec_id"].tolist() == ids[others][best].tolist()
            assert got["score"].tolist() == pytest.approx(score[others][best].tolist(), abs=1e-12)


def test_relaxed_search_keeps_most_neighbours():
    points = np.random.default_rng(2).normal(size=(3000, 8))
    ids, asked = np.arange(3000), np.arange(0, 3000, 50)
    exact, relaxed = (set(zip(*nearest(points, ids, points[asked], asked, 10, r)[:2])) for r in (1.0, 1.1))
    assert len(exact & relaxed) >= 0.9 * len(exact)


def test_few_or_no_vectors(spark, rows):
    assert nearest_neighbours(_frame(spark, []), F.lit(True)).count() == 0
    assert largest_products(_frame(spark, rows[1]), F.lit(True)).count() == 0
    assert largest_products(_frame(spark, [(1, [1.0]), (2, [2.0]), (3, [0.0])]), F.lit(True)).count() == 6
