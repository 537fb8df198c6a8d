"""Compress vectors to a few bytes: one code per part, from codebooks learned over all vectors.

Vectors of whole numbers are cut into equal parts. Every part position has its own codebook,
improved in rounds: assign each part to the nearest entry, then move each entry to the mean of
its parts. The rounds run over metric trees (:mod:`lamina.llm.metric_trees`), which are
built once per batch of vectors and part, and stored in the shared folder. A round gives the
codebooks to all tasks; each task answers with one count and sum per entry, whatever the number
of its vectors. Sums are exact, so the result doesn't depend on how the rows are distributed.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from lamina.llm.impact_search import quantised
from lamina.llm.metric_trees import MetricTree
from lamina.llm.work import stored

PARTS = 8
ENTRIES = 16
ROUNDS = 6
#: Components are multiplied by this and rounded down.
SCALE = 4096


def _plant(parts: int):
    """One row per batch: the rows' other columns, and a tree for each part of their vectors."""
    def rows(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, parts, -1)
            trees = [MetricTree.build(vectors[:, part]).to_bytes() for part in range(parts)]
            whole = pa.array([0, batch.num_rows], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(whole, batch.column(0)), pa.array([trees], pa.list_(pa.binary()))], ["rows", "trees"])
    return rows


def _count(codebooks: np.ndarray):
    """Per task, part and entry: the number of parts that are nearest to it (place -1) and their summed components."""
    parts, entries, width = codebooks.shape

    def rows(batches):
        totals = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            for trees in batch.column(0):
                for part, tree in enumerate(trees):
                    counts, sums = MetricTree.from_bytes(tree.as_py()).totals(codebooks[part])
                    totals[part, :, 0] += counts
                    totals[part, :, 1:] += sums
        part, entry, place = (pa.array(axis.ravel(), pa.int32()) for axis in np.indices(totals.shape))
        yield pa.RecordBatch.from_arrays([part, entry, place, pa.array(totals.ravel())], ["part", "entry", "place", "total"])
    return rows


def _encode(codebooks: np.ndarray):
    def rows(batches):
        for batch in batches:
            for held, trees in zip(batch.column(0), batch.column(1)):
                found = [MetricTree.from_bytes(tree.as_py()).assign(codebooks[part]) for part, tree in enumerate(trees)]
                codes = np.stack([codes for codes, _ in found], axis=1).astype(np.uint8)
                yield pa.RecordBatch.from_arrays(
                    [held.values, pa.array([row.tobytes().hex() for row in codes]), pa.array(sum(errors for _, errors in found))],
                    ["row", "code", "error"])
    return rows


def first_codebooks(vectors: DataFrame, parts: int, entries: int) -> np.ndarray:
    """The parts of the vectors with the smallest ids, as an array by part, entry and place."""
    first = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).select("vector").collect()
    width = len(first[0].vector) // parts if first else 0
    return np.array([r.vector for r in first], np.int64).reshape(len(first), parts, width).transpose(1, 0, 2)


def improved(codebooks: np.ndarray, forest: DataFrame) -> np.ndarray:
    """Codebooks after one more round; entries without parts stay."""
    totals = np.zeros((*codebooks.shape[:2], codebooks.shape[2] + 1), np.int64)
    found = forest.select("trees").mapInArrow(_count(codebooks), "part int, entry int, place int, total long")
    for r in found.groupBy("part", "entry", "place").agg(F.sum("total").alias("total")).collect():
        totals[r.part, r.entry, r.place] = r.total
    counts, sums = totals[:, :, :1], totals[:, :, 1:]
    return np.where(counts > 0, sums // np.maximum(counts, 1), codebooks)


def codebook_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components in decimal, by part, entry and place, with commas between them."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def compress(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Codes for every vector, and the codebooks (by part, entry and place).

    ``vectors`` has vec_id, label and ``vector`` (whole numbers below 2**28 in size). The rows have
    vec_id, label, code (two hexadecimal digits per part) and error (squared distance to the decoded
    vector). Rows with a null vector take no part; repeated rows count each time; null ids come last when the
    codebooks are started. With fewer vectors than entries the codebooks are shorter. All vectors must have the
    same length, a multiple of ``parts``.
    """
    if not 0 < entries <= 256:
        raise ValueError("a code of two digits tells 1 to 256 entries apart")
    kept = vectors.where("vector IS NOT NULL").select("vec_id", "label", "vector")
    least, most = kept.agg(F.min(F.size("vector")), F.max(F.size("vector"))).first()
    if least != most or (least or 0) % parts:
        raise ValueError(f"vectors of {least} to {most} components can't be cut into {parts} equal parts")
    row_type = f"struct<vec_id: {kept.schema['vec_id'].dataType.simpleString()}, label: {kept.schema['label'].dataType.simpleString()}>"
    forest = stored(kept.select(F.struct("vec_id", "label").alias("row"), "vector")
                    .mapInArrow(_plant(parts), f"rows array<{row_type}>, trees array<binary>"), "vector-trees")
    codebooks = first_codebooks(kept, parts, entries)
    for _ in range(rounds if codebooks.size else 0):
        codebooks = improved(codebooks, forest)
    coded = forest.mapInArrow(_encode(codebooks), f"row {row_type}, code string, error long")
    return coded.select("row.vec_id", "row.label", "code", "error"), codebooks


def embedding_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Codes of all embeddings, with the summed error of each label and a digest of the codebooks."""
    table = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    coded, codebooks = compress(table.select("vec_id", "label", quantised(scale=SCALE).alias("vector")))
    coded = stored(coded, "vector-codes")
    by_label = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(codebook_digest(codebooks)).alias("codebooks_sha256"))
