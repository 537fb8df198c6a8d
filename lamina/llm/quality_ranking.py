"""Text quality by Bradley-Terry pairwise ranking.

Labelled texts of good and poor quality form preference pairs. The probability
that one text is preferred is the logistic function of the difference of their
scores, and a score is linear in features of the text alone: how often each byte
and each pair of character kinds occurs, and how much of the text repeats itself.
Training minimises the mean logistic loss over all pairs of a good and a poor text. The
pairs are never built: a text's share of the slope depends only on its own score and on
how the scores of the other kind are distributed, so two sums over the texts give
the slope. A quantile of the training scores, the share of poor texts among the labels,
becomes the threshold.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from lamina.llm.work import stored

#: Training scores are counted in this many bins of this width; the mean score is 0 and lies in the middle.
BINS, BIN_WIDTH = 4096, 1 / 32
#: Score from which a text counts as good.
ACCEPTED = 0.3

_KINDS = np.full(256, 7, np.uint8)  # other bytes: parts of letters beyond ASCII
_KINDS[:128] = 6  # ASCII punctuation and control characters
for _kind, _members in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789",
                                  b" \t", b"\n\r", b".,;:'\"?-")):
    _KINDS[np.frombuffer(_members, np.uint8)] = _kind
FEATURES = 256 + 64 + 4


def text_features(text: str | None) -> np.ndarray:
    """Features of one whole text; a null or empty text has only zeros."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    out = np.zeros(FEATURES, np.float32)
    if not raw:
        return out
    data = np.frombuffer(raw, np.uint8)
    out[:256] = np.sqrt(np.bincount(data, minlength=256) / len(data))
    kinds = _KINDS[data]
    out[256:320] = np.sqrt(np.bincount(kinds[:-1] * np.uint8(8) + kinds[1:], minlength=64)[:64] / len(data))
    words, lines = raw.split(), raw.split(b"\n")
    out[320] = len(set(words)) / max(1, len(words))
    out[321] = len(set(lines)) / len(lines)
    out[322] = np.log1p(len(words)) / 10
    out[323] = len(raw) / max(1, len(words)) / 20
    return out


@dataclass(frozen=True)
class QualityModel:
    """A linear score, its threshold and its spread among the training texts."""

    weights: np.ndarray
    threshold: float
    spread: float

    def score(self, features: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1; the threshold lies at ``ACCEPTED``."""
        above = (features @ self.weights - self.threshold) / self.spread + np.log(ACCEPTED / (1 - ACCEPTED))
        return 1 / (1 + np.exp(-np.clip(above, -30, 30)))


def _total(features: DataFrame, part: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of ``part(features, good)`` over all texts; every task returns one short vector."""
    def add(batches):
        total = None
        for batch in batches:
            rows = np.frombuffer(b"".join(batch.column("features").to_pylist()), np.float32).reshape(-1, FEATURES)
            if len(rows):
                found = part(rows.astype(np.float64), batch.column("label").to_numpy() == 1)
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_pydict({"total": pa.array([total.tobytes()], pa.binary())})
    return sum(np.frombuffer(bytes(r["total"])) for r in features.mapInArrow(add, "total binary").collect())


def _bins(scores: np.ndarray) -> np.ndarray:
    return np.clip(np.floor(scores / BIN_WIDTH) + BINS // 2, 0, BINS - 1).astype(np.int64)


def _quantile(counts: np.ndarray, share: float) -> float:
    """The score below which ``share`` of the counted texts lie."""
    upto = np.concatenate([[0], np.cumsum(counts)]) / counts.sum()
    held = np.flatnonzero(counts)
    at = held[min(np.searchsorted(upto[held + 1], share), len(held) - 1)]
    return (at - BINS // 2 + (share - upto[at]) / (upto[at + 1] - upto[at])) * BIN_WIDTH


def _descent(slope: np.ndarray, past: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Direction of the next step, from the slope and how it changed over the last steps (L-BFGS)."""
    out, factors = -slope, []
    for step, change in reversed(past):
        factors.append(step @ out / (step @ change))
        out = out - factors[-1] * change
    if past:
        step, change = past[-1]
        out = out * (step @ change / (change @ change))
    for (step, change), factor in zip(past, reversed(factors)):
        out = out + step * (factor - change @ out / (step @ change))
    return out


def fit_preferences(features: DataFrame, steps: int = 20, decay: float = 1e-4, least_gain: float = 1e-5) -> QualityModel:
    """Learn from all pairs of a good and a poor text; without both kinds all scores are equal.

    ``features`` has a row per text: ``label`` (1 good, 0 poor) and ``features``. It is read twice a step.
    """
    def moments(rows, good):
        return np.concatenate([[good.sum(), (~good).sum()], rows.sum(axis=0), (rows**2).sum(axis=0)])

    sums = _total(features, moments)
    if np.ndim(sums) == 0 or not sums[:2].all():
        return QualityModel(np.zeros(FEATURES), 0.0, 1.0)
    n_good, n_poor = sums[:2]
    mean, squares = np.split(sums[2:] / (n_good + n_poor), 2)
    scale = np.sqrt(np.maximum(squares - mean**2, 0)) + 1e-3

    def counts(weights):
        def count(rows, good):
            return np.bincount(_bins((rows - mean) @ (weights / scale)) + BINS * good, minlength=2 * BINS).astype(np.float64)
        return np.split(_total(features, count), 2)

    ahead = np.arange(1 - BINS, BINS) * BIN_WIDTH  # by how much a good text's score exceeds a poor one's
    surprise = np.logaddexp(0, -ahead)
    wrong = np.exp(-np.logaddexp(0, ahead))

    def loss(weights, poor, good):
        return good @ np.convolve(surprise, poor, "valid") / (n_good * n_poor) + decay / 2 * weights @ weights

    def slope(weights, poor, good):
        pull = np.concatenate([np.convolve(wrong[::-1], good, "valid"), -np.convolve(wrong, poor, "valid")]) / (n_good * n_poor)

        def pulled(rows, is_good):
            rows = (rows - mean) / scale
            return pull[_bins(rows @ weights) + BINS * is_good] @ rows
        return _total(features, pulled) + decay * weights

    weights = np.zeros(FEATURES)
    held = counts(weights)
    now, down = loss(weights, *held), slope(weights, *held)
    past: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(steps):
        step = _descent(down, past)
        for _ in range(12):
            tried = counts(weights + step)
            then = loss(weights + step, *tried)
            if then < now:
                break
            step = step / 2
        else:
            break
        gain, weights, held, now = now - then, weights + step, tried, then
        if gain < least_gain:
            break
        before, down = down, slope(weights, *held)
        if step @ (down - before) > 1e-12:
            past = [*past, (step, down - before)][-10:]
    poor, good = held
    weights = weights / scale
    threshold = _quantile(poor + good, n_poor / (n_good + n_poor)) + mean @ weights
    return QualityModel(weights, float(threshold), float(max(_quantile(good, 0.5) - _quantile(poor, 0.5), 1e-6) / 8))


_SCORES = T.DoubleType()


def _scorer(model: QualityModel):
    @F.pandas_udf(_SCORES)
    def score(text: pd.Series) -> pd.Series:
        out = np.empty(len(text))
        for at in range(0, len(text), 1000):
            out[at:at + 1000] = model.score(np.stack([text_features(t) for t in text[at:at + 1000]]))
        return pd.Series(out)
    return score


@F.pandas_udf(T.BinaryType())
def _features(text: pd.Series) -> pd.Series:
    return pd.Series([text_features(t).tobytes() for t in text], dtype=object)


def train(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on all labelled texts.

    ``labels`` has doc_id and quality (1 good, 0 poor). Rows with other values or
    without a text do not take part.
    """
    chosen = labels.where("quality IN (0, 1)").select("doc_id", F.col("quality").cast("int").alias("label"))
    # Features are shorter than most texts, so they are made before rows move to their labels.
    rows = docs.where("text IS NOT NULL").select("doc_id", _features("text").alias("features")).join(chosen, "doc_id")
    return fit_preferences(stored(rows.select("label", "features"), "quality-features"))


def scored(docs: DataFrame, model: QualityModel, name: str = "score") -> DataFrame:
    """``docs`` with the quality score of every whole text; a null text scores as an empty one."""
    return docs.withColumn(name, _scorer(model)("text"))


def held_out() -> F.Column:
    """Rows that no training may see: a fifth of all ids, by checksum."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Keep the documents that the classifier accepts; columns and kept rows do not change."""
    score = _scorer(train(docs, labels.where(~held_out())))
    return docs.where(score("text") >= ACCEPTED)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score and decision for every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", "quality")
    return (scored(docs, train(docs, labels.where(~held_out())))
            .select("doc_id", held_out().alias("held_out"), "score",
                    (F.col("score") >= ACCEPTED).cast("int").alias("predicted")))
