"""Exact top-k search by inner product over an impact-ordered index.

The index of a block of vectors holds, for every dimension, the vectors in segments of
equal quantised value, in order. A query turns each segment into an impact: what it can add
to a score beyond the least that its dimension gives. Segments are processed score at a
time, the highest impacts of all dimensions first, into one running score per
vector. What is still open bounds every score from above. Processing stops when this
proves that only a few vectors can belong to the top k; those are scored exactly.

Queries and vectors meet in blocks: each block of queries visits each block of vectors
once and leaves k rows per query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

#: Vectors in a block of the index, and queries that visit it together.
BLOCK_VECTORS = 32_768
BLOCK_QUERIES = 1_024
#: Quantised values per dimension.
LEVELS = 64
#: Shares of all postings after which the search looks for proof.
STEPS = (0.3, 0.5, 0.7, 0.85)


class ImpactIndex:
    """Segments of equal quantised value by dimension, for one block of integer vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        low, high = self.vectors.min(axis=0), self.vectors.max(axis=0)
        self.width = (high - low) // LEVELS + 1
        levels = (self.vectors - low) // self.width
        self.postings = np.argsort(levels.T, axis=1, kind="stable").astype(np.int32)
        self.values = np.take_along_axis(levels.T, self.postings, axis=1).astype(np.int32)
        dimensions = np.arange(vectors.shape[1])[:, None]
        counts = np.bincount((levels + dimensions.T * LEVELS).ravel(), minlength=LEVELS * vectors.shape[1])
        self.ends = np.cumsum(counts.reshape(-1, LEVELS), axis=1)
        self.low, self.top = low, levels.max(axis=0)

    def search(self, query: np.ndarray, k: int, skip: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Ids and exact scores of the k best vectors, ties by smaller id; ``skip`` takes no part."""
        size, step = len(self.ids), np.abs(query) * self.width
        falling = query < 0  # here small values have high impacts
        # An impact is a number of steps above the least level times the step. All segments
        # above a common impact form one stretch at the end (or start) of each dimension.
        least = (query * (self.low + np.where(falling, self.top * self.width, 0))).sum()
        running = np.full(size, float(least))
        error = float((np.abs(query) * (self.width - 1)).sum())
        # A falling dimension's least level is counted from its upper end.
        running -= float((np.abs(query) * (self.width - 1))[falling].sum())
        done = np.zeros(len(query), np.int64)
        ceiling = float((step * self.top).max(initial=0))
        impacts = np.where(falling[:, None], self.top[:, None] - np.arange(LEVELS), np.arange(LEVELS)) * step[:, None]
        counts = np.diff(self.ends, axis=1, prepend=0)
        by_impact = np.argsort(-impacts, axis=None, kind="stable")
        reached = np.cumsum(counts.ravel()[by_impact])
        members = np.arange(size) if skip is None else np.flatnonzero(self.ids != skip)
        few = max(8 * k, size // 100)
        for share in (*STEPS, 1.0):
            if ceiling <= 0 or len(members) <= few:
                break
            cut = by_impact[min(np.searchsorted(reached, share * reached[-1]), len(by_impact) - 1)]
            floor = impacts.ravel()[cut] if share < 1 else 0.0
            with np.errstate(divide="ignore", invalid="ignore"):
                levels = np.where(step > 0, np.ceil(floor / step), LEVELS).astype(np.int64)  # from this height on
            levels = np.clip(levels, 0, self.top + 1)
            upto = np.where(falling, self._count(self.top - levels), size - self._count(levels - 1))
            slices = [slice(a, b) if f else slice(size - b, size - a) for a, b, f in zip(done, upto, falling)]
            places = np.concatenate([p[s] for p, s in zip(self.postings, slices)])
            added = np.concatenate([(t - v[s] if f else v[s]) * w for v, s, f, t, w in
                                    zip(self.values, slices, falling, self.top, step.astype(float))])
            running += np.bincount(places, added, minlength=size)
            done = upto
            open_impacts = np.where(upto < size, step * np.maximum(levels - 1, 0), 0)
            if len(members) > k:
                sure = np.partition(running[members], -k)[-k]
                members = members[running[members] + float(open_impacts.sum()) + error >= sure]
        scores = self.vectors[members] @ query
        best = np.lexsort((self.ids[members], -scores))[:k]
        return self.ids[members][best], scores[best]

    def _count(self, level: np.ndarray) -> np.ndarray:
        """By dimension, how many vectors lie at or below a level."""
        held = np.take_along_axis(self.ends, np.clip(level, 0, LEVELS - 1)[:, None], axis=1)[:, 0]
        return np.where(level < 0, 0, held)


def _packed(size: int):
    """Pack rows of id and integer vector into blocks of at most ``size``."""
    def block(ids: list, rows: list) -> pa.RecordBatch:
        longest = max(map(len, rows))
        table = np.zeros((len(rows), longest), np.int64)
        for i, row in enumerate(rows):
            table[i, :len(row)] = row
        return pa.RecordBatch.from_arrays(
            [pa.array([np.array(ids, np.int64).tobytes()], pa.binary()), pa.array([table.tobytes()], pa.binary())],
            ["ids", "vectors"])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, rows = [], []
        for batch in batches:
            for i, row in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids.append(i)
                rows.append(row.values.to_numpy())
                if len(rows) == size:
                    yield block(ids, rows)
                    ids, rows = [], []
        if rows:
            yield block(ids, rows)
    return blocks


def _unpacked(ids: pa.Scalar, vectors: pa.Scalar) -> tuple[np.ndarray, np.ndarray]:
    numbers = np.frombuffer(ids.as_buffer(), np.int64)
    return numbers, np.frombuffer(vectors.as_buffer(), np.int64).reshape(len(numbers), -1)


def _search_rows(k: int):
    def rows(batches):
        seen, index = None, None
        for batch in batches:
            for q_ids, q_vectors, ids, vectors in zip(*(batch.column(i) for i in range(4))):
                if index is None or ids.as_buffer() != seen:  # a block's rows follow each other
                    seen = ids.as_buffer()
                    index = ImpactIndex(*_unpacked(ids, vectors))
                out = []
                for query_id, query in zip(*_unpacked(q_ids, q_vectors)):
                    both = np.zeros(index.vectors.shape[1], np.int64)
                    both[:len(query)] = query[:len(both)]
                    found, scores = index.search(both, k, int(query_id))
                    out.append((np.full(len(found), query_id), found, scores))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*out)], ["query_id", "vec_id", "score"])
    return rows


def top_matches(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The k best partners of every query vector among all others.

    ``vectors`` has vec_id and ``vector`` (whole numbers; missing trailing components count as zero, null vectors and
    ids take no part). Returns query_id, rank (from 1), vec_id and score; ties go to the smaller vec_id.
    """
    spark = vectors.sparkSession
    rows = vectors.where("vec_id IS NOT NULL AND vector IS NOT NULL").select("vec_id", "vector")
    queries = rows.where(is_query)
    total, asked = rows.agg(F.count("*"), F.count_if(is_query)).first()
    packed = "ids binary, vectors binary"
    tasks = max(spark.sparkContext.defaultParallelism, -(-total // BLOCK_VECTORS))
    index = rows.repartition(tasks).mapInArrow(_packed(BLOCK_VECTORS), packed)
    asking = (queries.repartition(max(1, -(-asked // BLOCK_QUERIES))).mapInArrow(_packed(BLOCK_QUERIES), packed)
              .withColumnsRenamed({"ids": "q_ids", "vectors": "q_vectors"}))
    # Rows are whole blocks here: every block of queries visits every block of the index.
    found = (index.crossJoin(asking).select("q_ids", "q_vectors", "ids", "vectors")
             .mapInArrow(_search_rows(k), "query_id long, vec_id long, score long"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def quantised(embedding: str = "embedding", scale: int = 256) -> Column:
    """floor(scale * x) of every component; null if the vector or a component is null or not finite."""
    def bad(x: Column) -> Column:
        return x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    column = F.col(embedding)
    return F.when(~F.exists(column, bad), F.transform(column, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five best partners of every fiftieth embedding among all embeddings."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet").select("vec_id", quantised().alias("vector"))
    return top_matches(vectors, F.col("vec_id") % 50 == 0)
