"""Text quality scores learned from trusted positives and unlabelled text.

A linear model over byte pairs and two measures of repetition is fitted by non-negative positive-unlabelled learning: the risk
on negatives is estimated as the unlabelled risk minus the positives' share of it, and is kept
from falling below zero. The share of good text among the unlabelled rows (the class prior) is
estimated first, from how a positive-against-unlabelled ranking separates the two samples.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.llm.common import id_fold, read
from granary.session import ship_to_executors

BUCKETS = 2048
# The bucket of each of the 65,536 byte pairs, by multiplicative hashing.
PAIR_BUCKET = ((np.arange(65536, dtype=np.uint64) * np.uint64(2654435761) % np.uint64(2**32)) >> np.uint64(21)).astype(np.int64)


@dataclass(frozen=True)
class QualityModel:
    """Weights of the byte pairs and repetition measures, the intercept and the share of good text."""

    pair_weights: np.ndarray
    repetition_weights: np.ndarray
    intercept: float
    prior: float

    def score(self, text: str | None) -> float:
        """Probability that ``text`` is good; a null or one-byte text gets the intercept's."""
        margin = self.intercept + float(repetition(text) @ self.repetition_weights)
        pairs = byte_pairs(text)
        if pairs:
            margin += sum(float(self.pair_weights[p].sum()) for p in pairs) / sum(len(p) for p in pairs)
        return float(sigmoid(np.float64(margin)))


def sigmoid(x):
    return 0.5 * (1.0 + np.tanh(0.5 * x))


def byte_pairs(text: str | None) -> list[np.ndarray]:
    """All overlapping byte pairs of the UTF-8 text, as 16-bit numbers in two arrays."""
    data = (text or "").encode("utf-8", "replace")
    return [np.frombuffer(data, "<u2", (len(data) - start) // 2, start)
            for start in (0, 1) if len(data) - start >= 2]


def repetition(text: str | None) -> np.ndarray:
    """Shares of words equal to the word before them and of lines that occurred before."""
    words, lines = (text or "").split(), (text or "").split("\n")
    return np.array([sum(map(operator.eq, words, words[1:])) / max(1, len(words)),
                     1 - len(set(lines)) / len(lines)])


def _features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for text in batch["text"]:
            counts = np.zeros(BUCKETS)
            for pairs in byte_pairs(text):
                counts += np.bincount(PAIR_BUCKET[pairs], minlength=BUCKETS)
            shares = counts / max(1.0, counts.sum())
            rows.append(np.append(shares, repetition(text)).astype("<f4").tobytes())
        yield pd.DataFrame({"features": rows})


def _sampled_features(documents: DataFrame, rows: int, total: int) -> np.ndarray:
    """Features of about ``rows`` documents, chosen by a hash of their id."""
    per_million = int(min(1_000_000, 1_000_000 * rows / max(1, total)))
    chosen = documents.filter(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000)) < per_million)
    found = chosen.select("text").mapInPandas(_features, "features binary").limit(2 * rows).collect()
    return np.array([np.frombuffer(r.features, "<f4") for r in found]).reshape(len(found), BUCKETS + 2)


def _descend(positive: np.ndarray, unlabelled: np.ndarray, prior: float | None, steps: int) -> tuple[np.ndarray, float]:
    """Fit weights by Adam. Without a prior, unlabelled rows simply count as negatives.

    Rows and what they are multiplied by are 32-bit floats, so that no step copies them to wider ones.
    """
    weights = np.zeros(positive.shape[1] + 1)
    first, second = np.zeros_like(weights), np.zeros_like(weights)

    def gradient(rows, slope):
        return np.append(slope.astype(rows.dtype) @ rows, slope.sum()) / len(rows)

    for step in range(1, steps + 1):
        good, mixed = (sigmoid((x @ weights[:-1].astype(x.dtype)).astype(float) + weights[-1]) for x in (positive, unlabelled))
        if prior is None:
            grad = gradient(positive, good - 1) + gradient(unlabelled, mixed)
        else:
            loss_mixed = -np.log(np.maximum(1 - mixed, 1e-12)).mean()
            loss_good = -np.log(np.maximum(1 - good, 1e-12)).mean()
            negative = gradient(unlabelled, mixed) - prior * gradient(positive, good)
            if loss_mixed < prior * loss_good:  # the estimated negative risk is below zero: step back from it
                grad = -negative
            else:
                grad = prior * gradient(positive, good - 1) + negative
        grad = grad + 1e-4 * np.append(weights[:-1], 0.0)
        first, second = 0.9 * first + 0.1 * grad, 0.999 * second + 0.001 * grad**2
        weights -= 0.03 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return weights[:-1], float(weights[-1])


def estimate_prior(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """The share of positives among unlabelled rows, from scores of rows not used in fitting.

    Above any threshold, at least ``prior * P(score above | positive)`` of the unlabelled rows
    must lie, so the smallest ratio of the two tail shares bounds the prior from above; the
    lower end of its 95 % interval is taken. A margin keeps tails with few positives, whose
    ratios are unstable, from being the smallest.
    """
    positive, unlabelled = np.sort(positive), np.sort(unlabelled)
    above = np.arange(len(positive), 0, -1) / len(positive)
    mixed = 1 - np.searchsorted(unlabelled, positive, side="left") / len(unlabelled)
    margin = np.sqrt(1 / len(positive)) + np.sqrt(1 / len(unlabelled))
    best = np.argmin((mixed + margin) / above)
    error = 1.96 * np.sqrt(mixed[best] * (1 - mixed[best]) / len(unlabelled))
    return float(np.clip((mixed[best] - error) / above[best], 0.01, 0.99))


def fit_quality(documents: DataFrame, positives: DataFrame, sample_rows: int = 4000, steps: int = 250,
                prior: float | None = None) -> QualityModel:
    """Learn a quality model from ``documents`` (doc_id, text) and the ids of trusted good ones.

    About ``sample_rows`` positives and as many unlabelled documents are used; this bounds what
    reaches the session's driver (8 KB a row) whatever the size of the corpus. Without any positive
    or any document every text scores the prior, or 0.5 when none is given.
    """
    ship_to_executors(documents.sparkSession)
    texts = documents.select("doc_id", "text")
    ids = positives.select("doc_id").filter(F.col("doc_id").isNotNull()).distinct()
    n_ids = ids.count()
    per_million = int(min(1_000_000, 1_000_000 * sample_rows / max(1, n_ids)))
    ids = ids.filter(F.pmod(F.xxhash64("doc_id", F.lit("positive")), F.lit(1_000_000)) < per_million)
    good = _sampled_features(texts.join(ids, "doc_id", "left_semi"), sample_rows, 0)
    mixed = _sampled_features(texts, sample_rows, texts.count())
    if not len(good) or not len(mixed):
        known = 0.5 if prior is None else prior
        return QualityModel(np.zeros(65536), np.zeros(2), float(np.log(known / (1 - known))), known)
    share = len(good) / (len(good) + len(mixed))
    centre = share * good.mean(0) + (1 - share) * mixed.mean(0)
    for rows in (good, mixed):
        rows -= centre
    square = lambda rows: np.einsum("ij,ij->j", rows, rows) / len(rows)
    spread = np.sqrt(share * square(good) + (1 - share) * square(mixed)) + np.float32(0.03)  # the constant damps rare byte pairs
    for rows in (good, mixed):
        rows /= spread
    if prior is None:
        weights, _ = _descend(good[::2], mixed[::2], None, steps // 2)
        held_good, held_mixed = (x[1::2] if len(x) > 1 else x for x in (good, mixed))
        prior = estimate_prior(held_good @ weights, held_mixed @ weights)
    weights, intercept = _descend(good, mixed, prior, steps)
    weights = weights / spread
    return QualityModel(weights[:BUCKETS][PAIR_BUCKET], weights[BUCKETS:], intercept - float(centre @ weights), prior)


def score_quality(documents: DataFrame, model: QualityModel, column: str = "quality_score") -> DataFrame:
    """``documents`` with the probability that each whole text is good; null texts count as empty."""
    ship_to_executors(documents.sparkSession)
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(t) for t in texts], dtype="float64")

    return documents.withColumn(column, score("text"))


def labelled_model(documents: DataFrame, labels: DataFrame) -> QualityModel:
    """A model from the labelled-good rows outside the held-out fifth of the ids."""
    learn = id_fold("doc_id", 5) != 0
    return fit_quality(documents.filter(learn), labels.filter(learn & (F.col("quality") == 1)))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document, with the held-out fifth marked."""
    documents = read(spark, tables_dir, "documents").select("doc_id", "text")
    model = labelled_model(documents, read(spark, tables_dir, "labels"))
    return (score_quality(documents, model, "score")
            .select("doc_id", (id_fold("doc_id", 5) == 0).alias("held_out"), "score",
                    (F.col("score") >= 0.3).cast("int").alias("predicted")))
