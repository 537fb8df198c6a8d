"""Top-k search against scoring every pair."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lamina.llm import impact_search as search


def best(ids, vectors, query, k, skip):
    scores = vectors @ query
    order = sorted((-int(s), int(i)) for s, i in zip(scores, ids) if i != skip)[:k]
    return [(i, -s) for s, i in order]


@pytest.mark.parametrize("size,dimensions,spread", [(3000, 16, 60), (3000, 64, 60), (500, 5, 1), (40, 3, 4000), (2000, 64, 0)])
def test_index_equals_all_pairs(size, dimensions, spread):
    rng = np.random.default_rng(size + spread)
    vectors = rng.normal(0, spread, (size, dimensions)).astype(np.int64) + rng.integers(-20, 20, dimensions)
    vectors[size // 2:size // 2 + size // 3] = vectors[0]  # many equal vectors
    ids = rng.permutation(size * 3)[:size]
    index = search.ImpactIndex(ids, vectors)
    for i in range(0, size, max(1, size // 25)):
        for query in (vectors[i], -vectors[i], np.zeros(dimensions, np.int64)):
            found, scores = index.search(query, 5, int(ids[i]))
            assert list(zip(found.tolist(), scores.tolist())) == best(ids, vectors, query, 5, ids[i])


def test_table_with_odd_vectors(spark, monkeypatch):
    monkeypatch.setattr(search, "BLOCK_VECTORS", 70)
    rng = random.Random(4)
    rows = [(i, [rng.gauss(0, 0.1) for _ in range(8)]) for i in range(400)]
    odd = [(1000, None), (1050, [0.1, None] * 4), (1100, [math.nan] * 8), (1150, [math.inf] + [0.0] * 7), (None, [0.1] * 8)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").selectExpr("*", "vec_id AS score")
    got = search.top_matches(table.select("*", search.quantised().alias("vector")), F.col("vec_id") % 50 == 0).collect()
    ids = np.arange(400)
    vectors = np.array([[math.floor(256 * float(np.float32(x))) for x in row] for _, row in rows])
    want = {(q, n + 1, i, s) for q in range(0, 400, 50) for n, (i, s) in enumerate(best(ids, vectors, vectors[q], 5, q))}
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_few_and_no_vectors(spark):
    table = spark.createDataFrame([(0, [1, 2]), (50, [3, 4]), (7, [5])], "vec_id long, vector array<long>")
    query = F.col("vec_id") % 50 == 0
    assert [tuple(r) for r in search.top_matches(table, query).orderBy("query_id", "rank").collect()] == [
        (0, 1, 50, 11), (0, 2, 7, 5), (50, 1, 7, 15), (50, 2, 0, 11)]
    assert search.top_matches(table.where("false"), query).count() == 0
