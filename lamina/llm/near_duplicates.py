"""Near duplicates by consistent weighted sampling of TF-IDF word shingles.

Two texts are near duplicates if the weighted Jaccard similarity of their
five-word shingles is at least 0.8. A shingle weighs its count in the text times
its smoothed inverse document frequency over the whole corpus, so boilerplate counts less.

* Texts with the same words are one text from the start, however many copies exist.
* Improved consistent weighted sampling draws samples that two texts share with a
  probability equal to their weighted Jaccard similarity. Bands of three samples
  are bucket keys: a pair at 0.8 meets in at least one of ten bands with a
  probability above 0.999.
* In a bucket every text is compared with three others: the smallest id, the largest id
  and the text that meets most others over all its buckets. Edited copies may be alike only through
  their original, which shares more buckets than any copy. A bucket of n texts costs
  at most 3n comparisons and is never gathered anywhere.
* Each pair is verified on the full weighted shingle sets, and the verified links
  are closed to classes with joins.
* Texts of a bucket that were not compared and are still in different classes, such as
  pages made from one template, are searched for links by their rarest shingles: the
  first that two near duplicates share, rarest first, has enough weight from there on
  in both texts to make them 0.8 alike. A template's own wording is
  common, so it brings few pairs together. No link between texts that met is left out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from lamina.llm.components import connected_components
from lamina.llm.hashing import U64, mix, shingle_hashes, word_bytes
from lamina.llm.work import stored

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS = 10
BAND_SAMPLES = 3
#: Document frequencies are kept for this many hash classes of shingles. The table has
#: one size for any corpus, as usual with hashed TF-IDF features; it is the only thing
#: that is collected and sent to all tasks (1 MB).
FREQUENCY_CLASSES = 1 << 18
#: Smoothing of the inverse document frequency: a shingle weighs 1 plus this share of
#: ln(texts / texts with it). The copies in a very large group make their own wording
#: common; with the plain logarithm their few differences would outweigh it.
RARITY_SHARE = 0.1
#: Shingles that are sampled at a time within a task.
CHUNK = 200_000


def _gamma_table() -> np.ndarray:
    """65,536 quantiles of the Gamma(2, 1) distribution."""
    x = np.concatenate((np.geomspace(1e-6, 1, 20000, endpoint=False), np.linspace(1, 40, 40000)))
    below = -np.expm1(-x) - x * np.exp(-x)
    return np.interp((np.arange(65536) + 0.5) / 65536, below, x).astype(np.float32)


GAMMA = _gamma_table()
LOG_GAMMA = np.log(GAMMA)


def frequency_class(shingles: np.ndarray) -> np.ndarray:
    return (shingles & U64(FREQUENCY_CLASSES - 1)).astype(np.int64)


def weighted_shingles(words: bytes, rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of a text in order, and their weights."""
    shingles, counts = np.unique(shingle_hashes(words, SHINGLE_WORDS), return_counts=True)
    return shingles, counts.astype(np.float32) * rarity[frequency_class(shingles)]


def weighted_samples(shingles: np.ndarray, weights: np.ndarray, firsts: np.ndarray, count: int) -> np.ndarray:
    """``count`` consistent samples of each of several weighted sets laid end to end.

    ``firsts`` holds each set's first position; no set is empty. For every sample a
    shingle draws r and c from Gamma(2, 1) and b from [0, 1), all from its hash. Its
    weight is rounded down to a power of exp(r) shifted by b, and the shingle with the
    smallest c over the rounded weight wins together with the power.
    """
    logs = np.log(weights)
    place = np.arange(len(shingles), dtype=np.int64)
    out = np.empty((len(firsts), count), U64)
    for k in range(count):
        drawn = mix(shingles + U64((k * 2 + 1) * 0x9E3779B97F4A7C15 % 2**64))
        r = GAMMA[(drawn & U64(0xFFFF)).astype(np.int64)]
        shift = ((drawn >> U64(32)) & U64(0xFFFFFF)).astype(np.float32) * np.float32(2.0**-24)
        power = np.floor(logs / r + shift)
        rank = LOG_GAMMA[((drawn >> U64(16)) & U64(0xFFFF)).astype(np.int64)] - r * (power - shift + 1)
        bits = rank.view(np.int32)
        ordered = (bits ^ ((bits >> 31) & 0x7FFFFFFF)).astype(np.int64)
        best = np.minimum.reduceat((ordered << 32) | place, firsts) & 0xFFFFFFFF
        out[:, k] = mix(shingles[best] + power[best].astype(np.int64).view(U64))
    return out


def band_keys(samples: np.ndarray) -> np.ndarray:
    """Fold each band's samples into one key that also names the band."""
    grouped = samples.reshape(len(samples), BANDS, BAND_SAMPLES)
    keys = np.broadcast_to(np.arange(BANDS, dtype=U64), grouped.shape[:2]).copy()
    for k in range(BAND_SAMPLES):
        keys = mix(keys * U64(0x9E3779B97F4A7C15) + grouped[:, :, k])
    return keys.view(np.int64)


def _text_shingles(text: str | None) -> np.ndarray:
    return np.unique(shingle_hashes(word_bytes(text), SHINGLE_WORDS))


def _stored_shingles(shingles: bytes) -> np.ndarray:
    return np.frombuffer(shingles, U64)


def _frequency_rows(shingles_of: Callable[..., np.ndarray]):
    """How many texts of this task hold a shingle of each class; null stands for the number of texts."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, texts = np.zeros(FREQUENCY_CLASSES, np.int64), 0
        for batch in batches:
            for value in batch.column(0).to_pylist():
                found = shingles_of(value)
                if len(found):
                    texts += 1
                    counts += np.bincount(frequency_class(found), minlength=FREQUENCY_CLASSES)
        held = np.flatnonzero(counts)
        if texts:
            yield pa.RecordBatch.from_arrays(
                [pa.array([None, *held.tolist()], pa.int32()), pa.array([texts, *counts[held].tolist()], pa.int64())],
                ["class", "texts"])
    return rows


def _class_counts(values: DataFrame, shingles_of: Callable[..., np.ndarray]) -> tuple[np.ndarray, int]:
    """The number of texts by shingle class, at least 1, and of all texts; ``values`` has one column."""
    rows = values.mapInArrow(_frequency_rows(shingles_of), "class int, texts long")
    table = rows.groupBy("class").agg(F.sum("texts").alias("texts")).toPandas()
    total = int(table.loc[table["class"].isna(), "texts"].sum())
    counts = np.ones(FREQUENCY_CLASSES)
    known = table[table["class"].notna()]
    counts[known["class"].astype(int)] = known["texts"]
    return counts, total


def shingle_rarity(docs: DataFrame) -> np.ndarray:
    """Smoothed inverse document frequency by shingle class, over all texts."""
    counts, total = _class_counts(docs.select("text"), _text_shingles)
    return (1 + RARITY_SHARE * np.log(np.maximum(max(total, 1) / counts, 1))).astype(np.float32)


def _signature_rows(rarity):
    def flush(held: list[tuple]) -> pa.RecordBatch:
        sets = [weighted_shingles(words, rarity.value) for _, _, words in held]
        firsts = np.cumsum([0, *(len(s[0]) for s in sets[:-1])])
        keys = band_keys(weighted_samples(
            np.concatenate([s[0] for s in sets]), np.concatenate([s[1] for s in sets]), firsts, BANDS * BAND_SAMPLES))
        return pa.RecordBatch.from_arrays(
            [pa.array([h[0] for h in held], pa.int64()), pa.array([h[1] for h in held], pa.binary()),
             pa.ListArray.from_arrays(np.arange(len(keys) + 1, dtype=np.int32) * BANDS, pa.array(keys.ravel()))],
            ["doc_id", "content", "bands"])

    def rows(batches):
        held, size = [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = word_bytes(text.as_py())
                if words:
                    held.append((doc_id, hashlib.blake2b(words, digest_size=16).digest(), words))
                    size += len(words)
                if size > CHUNK * 6:
                    yield flush(held)
                    held, size = [], 0
        if held:
            yield flush(held)
    return rows


def _weighted_rows(rarity):
    """The weighted shingle set of each text as two binary columns."""
    def rows(batches):
        for batch in batches:
            sets = [weighted_shingles(word_bytes(t.as_py()), rarity.value) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([s[0].tobytes() for s in sets], pa.binary()),
                 pa.array([s[1].tobytes() for s in sets], pa.binary())], ["doc_id", "shingles", "weights"])
    return rows


def weighted_jaccard(one: tuple[np.ndarray, np.ndarray], two: tuple[np.ndarray, np.ndarray]) -> float:
    """Sum of the smaller weights over the sum of the larger ones."""
    _, i, j = np.intersect1d(one[0], two[0], assume_unique=True, return_indices=True)
    shared = float(np.minimum(one[1][i], two[1][j]).sum(dtype=np.float64))
    total = float(one[1].sum(dtype=np.float64) + two[1].sum(dtype=np.float64))
    return shared / (total - shared) if total > shared else 1.0


@F.pandas_udf(T.DoubleType())
def _similarity(s1: pd.Series, w1: pd.Series, s2: pd.Series, w2: pd.Series) -> pd.Series:
    ids, weights = (lambda b: np.frombuffer(b, U64)), (lambda b: np.frombuffer(b, np.float32))
    return pd.Series([weighted_jaccard((ids(a), weights(b)), (ids(c), weights(d)))
                      for a, b, c, d in zip(s1, w1, s2, w2)], dtype=float)


def _links(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs that are near duplicates by their full weighted shingle sets."""
    one, two = (sets.select(F.col("doc_id").alias(k), F.struct("shingles", "weights").alias(f"set_{k}")) for k in "ab")
    return (pairs.join(one, "a").join(two, "b")
            .where(_similarity("set_a.shingles", "set_a.weights", "set_b.shingles", "set_b.weights") >= similarity)
            .select("a", "b"))


def rarest_shingles(shingles: np.ndarray, weights: np.ndarray, counts: np.ndarray,
                    similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """The shingles by which a text finds its near duplicates, and the text's weight from each of them on.

    In an order that is the same for all texts, rarest first, everything that two texts share
    lies from their first shared shingle on. Near duplicates share at least ``similarity`` of
    either one's weight, so with less than that left a shingle cannot be their first.
    """
    order = np.lexsort((shingles, counts[frequency_class(shingles)]))
    onward = np.cumsum(weights[order][::-1], dtype=np.float64)[::-1]
    kept = onward >= onward[0] * (similarity - 1e-6)
    return shingles[order][kept], onward[kept]


def _rare_rows(counts, similarity: float):
    def rows(batches):
        for batch in batches:
            for doc_id, shingles, weights in zip(*(batch.column(i).to_pylist() for i in range(3))):
                rare, onward = rarest_shingles(
                    _stored_shingles(shingles), np.frombuffer(weights, np.float32), counts.value, similarity)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(rare.view(np.int64)), pa.array(np.full(len(rare), doc_id, np.int64)),
                     pa.array(np.full(len(rare), onward[0])), pa.array(onward)],
                    ["shingle", "first_id", "weight", "onward"])
    return rows


def _uncompared_pairs(open_texts: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Pairs of texts in different components that may be near duplicates by their rarest shingles.

    ``open_texts`` has first_id and component. The texts of a shingle's largest component are
    only paired with the others, so a large group of copies costs no pairs of its own.
    """
    held = stored(sets.join(open_texts.select(F.col("first_id").alias("doc_id")).hint("merge"), "doc_id"), "near-open-sets")
    counts = sets.sparkSession.sparkContext.broadcast(_class_counts(held.select("shingles"), _stored_shingles)[0])
    rare = stored(held.select("doc_id", "shingles", "weights")
                  .mapInArrow(_rare_rows(counts, similarity), "shingle long, first_id long, weight double, onward double")
                  .join(open_texts.hint("merge"), "first_id"), "near-rare")
    largest = (rare.groupBy("shingle", "component").agg(F.count("*").alias("texts"))
               .groupBy("shingle").agg(F.count("*").alias("components"), F.max(F.struct("texts", "component")).alias("most"))
               .where("components > 1").select("shingle", F.col("most.component").alias("largest")))
    others = rare.join(largest.hint("merge"), "shingle").where("component <> largest")
    return (others.alias("x").join(rare.hint("merge").alias("y"), "shingle")
            .where("x.component <> y.component AND (x.first_id < y.first_id OR y.component = x.largest)")
            .where(F.least("x.onward", "y.onward") >= (F.col("x.weight") + F.col("y.weight")) * (similarity / (1 + similarity) - 1e-6))
            .select(F.least("x.first_id", "y.first_id").alias("a"), F.greatest("x.first_id", "y.first_id").alias("b"))
            .distinct())


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Class of near duplicates per text: doc_id and class_id, the smallest doc_id of its class.

    One row per distinct doc_id with words. Null, empty and blank texts have no words
    and get no row: they are nobody's duplicate. Texts of fewer than five words are one
    shingle, so only the same words match. Rows that share a doc_id share a class.
    """
    spark = docs.sparkSession
    rarity = spark.sparkContext.broadcast(shingle_rarity(docs))
    texts = docs.select("doc_id", "text")
    signed = stored(texts.mapInArrow(_signature_rows(rarity), "doc_id long, content binary, bands array<long>"),
                    "near-signatures")
    # Texts with the same words have the same bands; any one's will do.
    distinct = stored(signed.groupBy("content").agg(F.min("doc_id").alias("first_id"), F.min("bands").alias("bands")),
                      "near-distinct")
    placed = distinct.select("first_id", F.explode("bands").alias("band"))
    sizes = placed.groupBy("band").agg(F.count("*").alias("texts")).where("texts > 1")
    shared = stored(placed.join(sizes.hint("merge"), "band"), "near-shared")
    company = shared.groupBy("first_id").agg(F.sum("texts").alias("company"))
    centres = (shared.join(company.hint("merge"), "first_id").groupBy("band")
               .agg(F.min("first_id").alias("low"), F.max("first_id").alias("high"),
                    F.max(F.struct("company", "first_id")).alias("centre")))
    pairs = stored(shared.join(centres.hint("merge"), "band")
                   .select("first_id", F.explode(F.array("low", "high", "centre.first_id")).alias("other"))
                   .where("first_id <> other")
                   .select(F.least("first_id", "other").alias("a"), F.greatest("first_id", "other").alias("b"))
                   .distinct(), "near-pairs")
    # Tables of ids grow with the corpus: joined to texts by sorting, never by broadcast.
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct().hint("merge")
    sets = stored(texts.join(wanted, "doc_id").dropDuplicates(["doc_id"])
                  .select("doc_id", "text").mapInArrow(_weighted_rows(rarity), "doc_id long, shingles binary, weights binary"),
                  "near-sets")
    classes = stored(connected_components(_links(pairs, sets, similarity)).withColumnRenamed("node", "first_id"), "near-classes")
    # Only a bucket's centres were compared with all of its texts. The others are open if they have several components.
    rest = (shared.join(centres.hint("merge"), "band").where("first_id NOT IN (low, high, centre.first_id)")
            .join(classes.hint("merge"), "first_id", "left")
            .select("band", "first_id", F.coalesce("component", "first_id").alias("component")))
    several = rest.groupBy("band").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least < most")
    open_texts = stored(rest.join(several.hint("merge"), "band").select("first_id", "component").distinct(), "near-open")
    more = _uncompared_pairs(open_texts, sets, similarity).join(pairs.hint("merge"), ["a", "b"], "left_anti")
    label_a, label_b = (open_texts.select(F.col("first_id").alias(k), F.col("component").alias(f"component_{k}")) for k in "ab")
    joined = connected_components(_links(stored(more, "near-more-pairs"), sets, similarity)
                                  .join(label_a.hint("merge"), "a").join(label_b.hint("merge"), "b")
                                  .select(F.col("component_a").alias("a"), F.col("component_b").alias("b")))
    joined = joined.select(F.col("node").alias("part"), F.col("component").alias("whole"))
    return (signed.select("doc_id", "content")
            .join(distinct.select("content", "first_id"), "content").join(classes, "first_id", "left")
            .withColumn("part", F.coalesce("component", "first_id")).join(joined.hint("merge"), "part", "left")
            .groupBy("doc_id").agg(F.min(F.coalesce("whole", "part")).alias("class_id")))


def first_of_each_class(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Keep one document of every near-duplicate class, the one with the smallest doc_id.

    Texts without words stay. Of rows that repeat the kept doc_id all stay.
    """
    surplus = near_duplicate_classes(docs, similarity).where("doc_id <> class_id").select("doc_id")
    return docs.join(surplus.hint("merge"), "doc_id", "left_anti").select(*[docs[c] for c in docs.columns])


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its near-duplicate class and whether it is the one to keep."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return (docs.select("doc_id").join(near_duplicate_classes(docs), "doc_id", "left")
            .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))
            .withColumn("kept", F.col("doc_id") == F.col("class_id")))
