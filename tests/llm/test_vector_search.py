"""Exact inner-product search against scoring every pair."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridmix.llm.top_products import NONE, search_cell, top_products


def _expected(rows, every, k):
    vectors = {}
    for i, v in rows:
        if i is not None and v is not None and all(c is not None and math.isfinite(c) for c in v) and sum(c * c for c in v) < 2**45:
            vectors[i] = min(vectors.get(i, v), v)
    whole = {i: [math.floor(256 * c) for c in v] for i, v in vectors.items()}
    out = []
    for i in (i for i in whole if i % every == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[i], v)), j) for j, v in whole.items() if j != i)
        out += [(i, rank, j, -s) for rank, (s, j) in enumerate(scores[:k], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(3)
    vectors = [(i, [draw.gauss(0, 0.3) for _ in range(37)]) for i in range(300)]
    same = vectors[40][1]
    odd = [(300, None), (301, []), (302, [1.0, None]), (303, [math.nan] * 37), (304, [math.inf]), (305, [0.5]), (None, same),
           (306, [3e5] * 37), (307, [-3e5] * 37), (308, [0.0] * 37), (309, [1e12])]
    return vectors + odd + [(i, same) for i in range(310, 400)] + [(7, vectors[7][1]), (7, [9.0] * 37)]


@pytest.mark.parametrize("cell_rows,block_queries", [(8192, 1024), (60, 8)])
def test_search_equals_all_pairs(spark, rows, cell_rows, block_queries):
    table = spark.createDataFrame([(i, v, "x", 1, 2) for i, v in rows], "vec_id long, embedding array<double>, id string, part int, score int")
    got = top_products(table, F.col("id") % 10 == 0, 5, cell_rows=cell_rows, block_queries=block_queries)
    assert got.columns == ["query_id", "rank", "vec_id", "score"]
    assert sorted(map(tuple, got.collect())) == _expected(rows, 10, 5)


def test_few_or_no_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    assert top_products(spark.createDataFrame([], schema), F.col("id") % 2 == 0, 5).count() == 0
    two = spark.createDataFrame([(0, [1.0]), (1, [2.0])], schema)
    assert [tuple(r) for r in top_products(two, F.col("id") % 2 == 0, 5).collect()] == [(0, 1, 1, 256 * 512)]
    assert top_products(two, F.col("id") > 5, 5).count() == 0


def test_cell_search_keeps_the_smaller_of_equal_ids():
    ids, x = np.arange(3000), np.ones((20, 3000), np.int64)
    score, found = search_cell((ids[:2], x[:, :2]), (ids, x), 3)
    assert found.tolist() == [[1, 2, 3], [0, 2, 3]] and (score == 20).all()
    assert search_cell((ids[:1], x[:, :1]), (ids[:1], x[:, :1]), 2)[0].tolist() == [[NONE, NONE]]
