"""Text quality by positive-unlabelled learning: trusted good texts against unlabelled web text."""

from __future__ import annotations

from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamkeel.llm.sampling import hash_fraction

PAIR_BINS = 256
# one class per byte value: control or space, digit, capital, small letter, other ASCII, start and rest of other characters
_BYTE_CLASS = np.array(
    [0 if b <= 32 else 1 if chr(b).isdigit() else 2 if chr(b).isupper() else 3 if chr(b).islower() else 4
     for b in range(128)] + [5 if b >= 192 else 6 for b in range(128, 256)], np.uint8,
)


def features(text: bytes) -> np.ndarray:
    """A text as shares of byte classes and hashed byte pairs, and how varied its words are."""
    words = text.split()
    raw = np.frombuffer(text, np.uint8)
    n = max(1, len(raw))
    classes = np.bincount(_BYTE_CLASS[raw], minlength=7) / n
    pairs = (raw[:-1].astype(np.uint32) * 40503 + raw[1:] * np.uint32(30011)) >> 4 & (PAIR_BINS - 1)
    distinct = len(set(words))
    shape = [
        np.log1p(len(words)) / 10,
        distinct / max(1, len(words)),
        np.log1p(distinct) / np.log1p(max(1, len(words))),
        min(len(raw) / max(1, len(words)), 50) / 10,
        float(not words),
        sum(map(eq, words, words[1:])) / max(1, len(words)),
    ]
    return np.concatenate([shape, classes, np.sqrt(np.bincount(pairs, minlength=PAIR_BINS) / n)])


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -50, 50)))


def fit_positive_unlabelled(
    positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 600, rate: float = 0.05, l2: float = 1e-5
) -> np.ndarray:
    """A logistic model that minimises the non-negative unbiased risk.

    The risk of the unseen negatives is that of the unlabelled texts less
    ``prior`` times that of the positives.  Where this estimate falls below
    zero, the model has begun to fit single texts, and the step is taken back
    on that part alone.  Returns the weights of the features, the bias last.
    """
    every = np.concatenate([positive, unlabelled])
    mean, spread = every.mean(axis=0), every.std(axis=0) + 1e-3
    p, u = ((np.c_[(x - mean) / spread, np.ones(len(x))]) for x in (positive, unlabelled))
    w = np.zeros(p.shape[1])
    speed, past = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        zp, zu = p @ w, u @ w
        negative_risk = np.logaddexp(0, zu).mean() - prior * np.logaddexp(0, zp).mean()
        negative_slope = sigmoid(zu) @ u / len(u) - prior * (sigmoid(zp) @ p) / len(p)
        if negative_risk >= 0:
            slope = negative_slope - prior * (sigmoid(-zp) @ p) / len(p) + l2 * w
        else:
            slope = -negative_slope
        speed, past = 0.9 * speed + 0.1 * slope, 0.99 * past + 0.01 * slope**2
        w -= rate * (speed / (1 - 0.9**step)) / (np.sqrt(past / (1 - 0.99**step)) + 1e-8)
    return np.append(w[:-1] / spread, w[-1] - (mean / spread) @ w[:-1])


def _sampled(ids: DataFrame, rows: int) -> DataFrame:
    """About ``rows`` of the ids, picked by hash; never more than twice as many."""
    share = min(1.0, rows / max(1, ids.count()))
    return ids.where(hash_fraction("id", F.lit(7)) < share).limit(2 * rows)


def quality_score(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    max_sample: int = 10_000,
) -> Column:
    """Train on ``docs`` and return the column that scores ``text_col``, from 0 to 1 (good).

    ``labels`` marks some documents 1 (good) or 0.  Those marked 1 are the
    trusted positives; documents without a label are the unlabelled text, or
    all documents if each has one.  The share of 1 among the labels estimates
    the class prior.  At most about ``max_sample`` texts of either kind are used
    for training; their features, not their texts, reach the driver.  Without
    positives or unlabelled text every score is the prior (0.5 without labels).
    Null texts are scored as empty ones.
    """
    spark = docs.sparkSession
    marks = labels.where(F.col(label_col).isNotNull()).groupBy(F.col(id_col).alias("id")).agg(
        F.max(label_col).alias("good")
    )
    prior = marks.agg(F.avg("good")).first()[0]
    prior = 0.5 if prior is None else float(prior)
    ids = docs.select(F.col(id_col).alias("id")).where("id is not null")
    positive = _sampled(ids.join(marks.where("good = 1"), "id", "left_semi"), max_sample)
    unlabelled = _sampled(ids.join(marks, "id", "left_anti"), max_sample)
    if unlabelled.isEmpty():
        unlabelled = _sampled(ids, max_sample)
    chosen = positive.select("id", F.lit(True).alias("positive")).union(unlabelled.select("id", F.lit(False)))

    @F.arrow_udf("array<float>")
    def described(text: pa.Array) -> pa.Array:
        return pa.array([features(t.as_py() or b"").astype(np.float32) for t in text], pa.list_(pa.float32()))

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    # the ids are at most 4 * max_sample rows, a bound that doesn't grow with the corpus
    rows = texts.join(F.broadcast(chosen), "id").select("positive", described("text").alias("x")).toArrow()
    x = rows["x"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1) if len(rows) else np.zeros((0, 1))
    is_positive = np.array(rows["positive"].to_pylist(), bool)
    if is_positive.all() or not is_positive.any():
        return F.lit(prior)
    sent = spark.sparkContext.broadcast(
        fit_positive_unlabelled(x[is_positive].astype(float), x[~is_positive].astype(float), prior)
    )

    @F.arrow_udf("double")
    def score(text: pa.Array) -> pa.Array:
        w = sent.value
        return pa.array([float(sigmoid(features(t.as_py() or b"") @ w[:-1] + w[-1])) for t in text], pa.float64())

    return score(F.col(text_col).cast("binary"))
