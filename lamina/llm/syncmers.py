"""Document fingerprints from closed syncmers.

A substring of 24 bytes is an anchor if the smallest hash among its 8-byte inner
substrings lies at its start or its end. Whether it is one depends on its own bytes
alone, so an edit only changes the anchors that it touches. The fingerprint keeps
the 64 anchors with the smallest hashes of the whole text, in the order of their
places. Two fingerprints are compared by the anchors that they share in the same
order, which estimates how much of the two texts is equal and runs in parallel.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from lamina.llm.hashing import STRETCH, U64, mix, sliding_min

ANCHOR_BYTES = 24
INNER_BYTES = 8
KEPT_ANCHORS = 64


def anchors(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and places of all closed syncmers of a text."""
    hashes, places = [], []
    inner_count = ANCHOR_BYTES - INNER_BYTES + 1
    for base in range(0, len(data) - ANCHOR_BYTES + 1, STRETCH):
        part = data[base:base + STRETCH + ANCHOR_BYTES - 1]
        word = np.empty(len(part) - INNER_BYTES + 1, U64)
        for i in range(INNER_BYTES):
            view = np.frombuffer(part[i:i + (len(part) - i) // 8 * 8], "<u8")
            word[i::8] = view
        inner = mix(word)
        least = sliding_min(inner, inner_count)
        at = np.flatnonzero((inner[:len(least)] == least) | (inner[inner_count - 1:] == least))
        hashes.append(mix(mix(inner[at] + inner[at + 8]) ^ inner[at + 16]))
        places.append(at + base)
    if not hashes:
        return np.zeros(0, U64), np.zeros(0, np.int64)
    return np.concatenate(hashes), np.concatenate(places)


def fingerprint(raw: bytes) -> np.ndarray:
    """The kept anchors' 32-bit hashes in text order; a text without any is one anchor, an empty one none."""
    hashes, places = anchors(np.frombuffer(raw, np.uint8))
    if not len(hashes):
        whole = hashlib.blake2b(raw, digest_size=4).digest() if raw else b""
        return np.frombuffer(whole, "<u4")
    short, first = np.unique((hashes >> U64(32)).astype(np.uint32), return_index=True)
    kept = slice(0, KEPT_ANCHORS)
    return short[kept][np.argsort(places[first[kept]])]


def likeness(one: np.ndarray, two: np.ndarray) -> float:
    """Estimated share of equal text, from 0 to 1; two empty fingerprints are equal.

    Of the smallest anchors of both, those count that both hold in the same order.
    """
    if not len(one) or not len(two):
        return float(len(one) == len(two))
    union = np.union1d(one, two)
    if max(len(one), len(two)) == KEPT_ANCHORS:
        union = union[:KEPT_ANCHORS]
    place = {h: i for i, h in enumerate(two.tolist())}
    limit = int(union[-1])
    tails: list[int] = []  # longest run of shared anchors that both texts hold in this order
    for h in one.tolist():
        at = place.get(h) if h <= limit else None
        if at is not None:
            k = bisect_left(tails, at)
            tails[k:k + 1] = [at]
    share = len(tails) / len(union)
    return 2 * share / (1 + share)


def _sliced(docs: DataFrame, slices: int) -> DataFrame:
    """Deal documents to slices of adjacent ids and repeat each slice's successor at its end.

    Adds ``slice`` and ``guest``. Slices are numbered by falling id. A slice's successor
    is the first document of the next slice that has any, after the last the first.
    Only one number per slice reaches the driver.
    """
    steps = [i / slices for i in range(1, slices)]
    bounds = np.array(sorted(set(docs.select("doc_id").where("doc_id IS NOT NULL")
                                 .approxQuantile("doc_id", steps, 0.1 / slices)), reverse=True)) if steps else np.zeros(0)
    lower = -bounds

    def number(ids: pd.Series) -> np.ndarray:
        return np.searchsorted(lower, -ids.astype("float64").fillna(-np.inf).to_numpy(), side="left")

    @F.pandas_udf(T.IntegerType())
    def slice_of(ids: pd.Series) -> pd.Series:
        return pd.Series(number(ids).astype("int32"))

    heads = sorted(docs.select("doc_id", slice_of("doc_id").alias("slice")).groupBy("slice")
                   .agg(F.max("doc_id").alias("head")).collect())
    hosts = {head: heads[i - 1][0] for i, (_, head) in enumerate(heads)}

    @F.pandas_udf(T.ArrayType(T.IntegerType()))
    def slices_of(ids: pd.Series) -> pd.Series:
        own = number(ids)
        keys = ids.astype(object).where(ids.notna(), None)
        return pd.Series([[int(n), hosts[k]] if k in hosts else [int(n)] for n, k in zip(own, keys)], dtype=object)

    return docs.select("*", F.posexplode(slices_of("doc_id")).alias("guest", "slice"))


_EDITED = T.StructType().add("doc_id", "long").add("n_chars", "long").add("edited_sha256", "string") \
    .add("fingerprint", "string").add("edited_fingerprint", "string").add("near_edited", "double").add("near_next", "double")


def _compare(batches):
    """Pair every text with the row behind it; rows come by slice, falling id, the guest last."""
    def pair(doc_id, text, own, following, next_own):
        kept = len(text) - len(text) // 2
        edited = (text[:kept] + following[:len(text) // 2]).encode("utf-8", "surrogatepass")
        changed = fingerprint(edited)
        return (doc_id, len(text), hashlib.sha256(edited).hexdigest(), own.astype(">u4").tobytes().hex(),
                changed.astype(">u4").tobytes().hex(), likeness(own, changed), likeness(own, next_own))

    def batch_of(rows):
        return pa.RecordBatch.from_arrays(
            [pa.array(column, kind) for column, kind in zip(
                zip(*rows), [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()])],
            _EDITED.names)

    before = None
    for batch in batches:
        out = []
        for number, guest, doc_id, value in zip(*(batch.column(i) for i in range(4))):
            number, guest, text = number.as_py(), guest.as_py(), value.as_py() or ""
            own = fingerprint(text.encode("utf-8", "surrogatepass"))
            if before and before[0] == number:
                out.append(pair(*before[1:], text, own))
            before = None if guest else (number, doc_id.as_py(), text, own)
        if out:
            yield batch_of(out)


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprint every text, an edited version of it, and compare both and the next document.

    The edited text replaces the last half of the characters (rounded down) by as many first
    characters of the document with the next smaller id; the smallest id is followed by
    the largest. Null texts count as empty and null ids as smallest. Of rows with equal ids
    each follows another. A single document follows itself.
    """
    spark = docs.sparkSession
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    dealt = _sliced(docs.select("doc_id", "text"), 4 * tasks)  # several slices a task even out
    return (dealt.select("slice", "guest", "doc_id", "text").repartition(tasks, "slice")
            .sortWithinPartitions("slice", "guest", F.desc("doc_id"), F.xxhash64("text"))
            .mapInArrow(_compare, _EDITED))


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of all documents and their likeness to an edited and to the next text."""
    return compare_with_next(spark.read.parquet(f"{sf_dir}/documents.parquet"))
