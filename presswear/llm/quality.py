"""Document quality by Bradley-Terry ranking.

A linear score of a few measures of the text is learned from pairs of a preferred and a rejected
document: the logistic loss of the difference between their measures. Documents below the score
that parts the labels best are of low quality.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presswear.llm.text import fold, labelled_sample, read, slices, text_bytes

CUT = 0.3  # the score that the cut between rejected and kept documents is moved to

KIND = np.full(256, 5)  # other symbols
KIND[list(b"abcdefghijklmnopqrstuvwxyz") + list(range(0x80, 256))] = 0
KIND[list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")] = 1
KIND[list(b"0123456789")] = 2
KIND[list(b" \t\r\n")] = 3
KIND[list(b".,;:'\"-()?")] = 4
KINDS = 6


def measures(text: bytes) -> list[float]:
    """Shares of kinds of characters and repetition among words and lines; all 0 without any word."""
    found = text.split()
    if not found:
        return [0.0] * (KINDS + 6)
    kinds = np.bincount(KIND[np.frombuffer(text, np.uint8)], minlength=KINDS) / len(text)
    lines = [x for x in text.split(b"\n") if x]
    n = len(found)
    lone = sum(1 for w in found if not w.isalnum() and len(w) == 1) / n
    stutter = sum(map(bytes.__eq__, found, found[1:])) / n
    return [*kinds.tolist(), lone, stutter, 1 - len(set(found)) / n ** 0.9 if n > 20 else 0.0,
            1 - len(set(lines)) / len(lines), min(len(text) / n, 30) / 10, min(n, 100) / 100]


@dataclass
class QualityModel:
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cut: float  # rank below which documents are rejected
    slope: float

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """0 to 1 for each text, higher for better; the cut for rejection is at ``CUT``."""
        found = np.array([measures(t) for t in texts]).reshape(-1, len(self.mean))
        ranks = standard(found, self.mean, self.scale) @ self.weights
        return 1 / (1 + np.exp(np.clip(-self.slope * (ranks - self.cut), -500, 500) - np.log(CUT / (1 - CUT))))


def standard(found: np.ndarray, mean: np.ndarray, scale: np.ndarray) -> np.ndarray:
    return np.clip((found - mean) / scale, -6, 6)


def fit_quality(rows: list[tuple[str, int]], rounds: int = 400, pairs: int = 20_000, seed: int = 2) -> QualityModel:
    """Learn from (text, 0 or 1) rows, with ``pairs`` random pairs of a good and a bad text."""
    x = np.array([measures(t.encode()) for t, _ in rows]).reshape(-1, KINDS + 6)
    good = np.array([bool(label) for _, label in rows], bool)
    size = x.shape[1]
    if good.all() or not good.any():
        return QualityModel(np.zeros(size), np.ones(size), np.zeros(size), 0.0, 1.0)
    mean, scale = x.mean(axis=0), x.std(axis=0) + 1e-3
    x = standard(x, mean, scale)
    draw = np.random.default_rng(seed)
    ahead = x[draw.choice(np.flatnonzero(good), pairs)] - x[draw.choice(np.flatnonzero(~good), pairs)]
    weights = np.zeros(size)
    for _ in range(rounds):
        lost = 1 / (1 + np.exp(ahead @ weights))  # probability that the pair is ranked the wrong way
        weights += 0.5 * (ahead.T @ lost / pairs - 1e-3 * weights)
    ranks = x @ weights
    # The cut that separates the labels best, each label weighing alike.
    order = np.sort(ranks)
    cuts = (order[1:] + order[:-1]) / 2
    below = np.searchsorted(np.sort(ranks[~good]), cuts) / (~good).sum() - np.searchsorted(np.sort(ranks[good]), cuts) / good.sum()
    best = np.flatnonzero(below >= below.max() - 1e-12)
    return QualityModel(mean, scale, weights, float(np.median(cuts[best])), 1.0)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id and score of every row; null and empty texts get the score of a text without measures."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "score": pa.array(shared.value.scores(text_bytes(batch["text"])), pa.float64())})

    return docs.select("doc_id", "text").mapInArrow(scored, f"doc_id {dict(docs.dtypes)['doc_id']}, score double")


def rate_quality(spark: SparkSession, data_dir: str, per_label: int = 2000) -> DataFrame:
    """A quality score for every document, learned from about ``per_label`` labelled documents of each kind.

    Every fifth document by the checksum of its id is held out from learning.
    """
    docs, labels = read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    held_out = fold(F.col("doc_id"), 5) == 0
    model = fit_quality(labelled_sample(docs, labels.where(~held_out), "quality", per_label, seed=2))
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= CUT).cast("int").alias("predicted"))
