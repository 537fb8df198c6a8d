"""Vector codes against plain rounds over all vectors and entries (vectors are made up for the tests)."""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pyarrow.parquet as pq
import pytest

from lamina.llm import vector_codes
from lamina.llm.metric_trees import MetricTree


def plain_codes(ids, vectors, parts=8, entries=16, rounds=6):
    """Codes, errors and codebooks, comparing every part with every entry."""
    cut = vectors.reshape(len(vectors), parts, -1)
    books = [cut[np.argsort(ids, kind="stable")[:entries], p] for p in range(parts)]
    for step in range(rounds + 1):
        squares = [((cut[:, p, None] - books[p][None]) ** 2).sum(axis=2) for p in range(parts)]
        codes = np.stack([s.argmin(axis=1) for s in squares], axis=1)
        if step == rounds:
            return codes, sum(s.min(axis=1) for s in squares), books
        for p in range(parts):
            for e in set(codes[:, p]):
                books[p][e] = cut[codes[:, p] == e, p].sum(axis=0) // (codes[:, p] == e).sum()


@pytest.mark.parametrize("kind", ["spread", "clusters", "copies", "grid"])
def test_trees_divide_points_like_a_full_search(kind):
    draw = np.random.default_rng(7)
    points = {"spread": draw.normal(0, 900, (700, 4)), "clusters": draw.normal(0, 9, (900, 4)) + draw.integers(0, 5, (900, 1)) * 500,
              "copies": np.repeat(draw.normal(0, 50, (3, 4)), 200, axis=0), "grid": draw.integers(0, 3, (800, 4))}[kind].astype(np.int64)
    tree = MetricTree.from_bytes(MetricTree.build(points).to_bytes())
    entries = np.concatenate((points[:9], points[:3], points[-4:] + 1))
    squares = ((points[:, None] - entries[None]) ** 2).sum(axis=2)
    codes, errors = tree.assign(entries)
    assert (codes == squares.argmin(axis=1)).all() and (errors == squares.min(axis=1)).all()
    counts, sums = tree.totals(entries)
    assert (counts == np.bincount(codes, minlength=len(entries))).all()
    assert all((sums[e] == points[codes == e].sum(axis=0)).all() for e in range(len(entries)))


def test_far_clusters_are_owned_whole():
    draw = np.random.default_rng(3)
    points = np.concatenate([draw.integers(0, 20, (500, 4)) + 10_000 * i for i in range(4)])
    stretches = [len(first) for _, first, _, _ in MetricTree.build(points).owned(points[::500])]
    assert sum(stretches) < 40


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_embedding_codes_equal_plain_rounds(spark, table):
    root = os.path.join(os.environ["TEST_DATA_DIR"], table)
    kept = [r for r in pq.read_table(f"{root}/embeddings.parquet").to_pylist()
            if r["embedding"] is not None and all(x is not None and np.isfinite(x) for x in r["embedding"])]
    vectors = np.floor(np.array([r["embedding"] for r in kept], np.float64) * 4096).astype(np.int64)
    codes, errors, books = plain_codes(np.array([r["vec_id"] for r in kept]), vectors)
    by_label = {}
    for r, e in zip(kept, errors):
        by_label[r["label"]] = by_label.get(r["label"], 0) + int(e)
    digest = hashlib.sha256(",".join(str(x) for b in books for x in b.ravel()).encode()).hexdigest()
    want = sorted((r["vec_id"], "".join(f"{c:02x}" for c in row), int(e), by_label[r["label"]], digest)
                  for r, row, e in zip(kept, codes, errors))
    assert sorted(map(tuple, vector_codes.embedding_codes(spark, root).collect())) == want


def test_few_repeated_and_missing_vectors(spark):
    rows = [(2, 1, [5, 5]), (2, 1, [5, 5]), (1, None, [0, 9]), (None, None, [-7, 3]), (4, 3, None)]
    table = spark.createDataFrame(rows, "vec_id long, label int, vector array<long>").repartition(2)
    coded, books = vector_codes.compress(table, parts=2, entries=4)
    assert books.shape == (2, 4, 1)
    assert sorted((r.code, r.error) for r in coded.collect()) == sorted([("0101", 0), ("0101", 0), ("0000", 0), ("0303", 0)])
    assert vector_codes.compress(table.limit(0), parts=2)[0].count() == 0
    with pytest.raises(ValueError):
        vector_codes.compress(table, parts=3)
