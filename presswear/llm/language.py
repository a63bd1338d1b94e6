"""Language identification with string kernels.

Two texts are as similar as the share of character n-grams (a blended spectrum of lengths 1 to 4) that
occur in both. Nyström landmarks turn this kernel into a short feature vector and kernel ridge
regression learns one language against the rest. As the kernel is a product of presence vectors, the
landmarks, the Nyström map and the weights fold into one matrix, and a batch of texts is scored by
multiplying its presence vectors with that matrix.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presswear.llm.text import fold, labelled_sample, read, slices, text_bytes

DIMENSIONS = 1 << 13  # n-grams are hashed into as many places
LENGTHS = (1, 2, 3, 4)
LETTER = re.compile(r"[^\W\d_]")
# Upper-case A-Z count as lower case; digits, punctuation and white space as one kind of gap.
LETTER_BYTES = bytes(b + 32 if 0x41 <= b <= 0x5A else b if 0x61 <= b <= 0x7A or b >= 0x80 else 0x20 for b in range(256))


def presence(texts: list[bytes]) -> np.ndarray:
    """One row per text: which n-grams of its UTF-8 bytes occur, scaled to length 1."""
    out = np.zeros((len(texts), DIMENSIONS), np.float32)
    for row, text in zip(out, texts):
        codes = np.frombuffer((b" " + text + b"  ").translate(LETTER_BYTES), np.uint8).astype(np.uint32)
        gram = np.zeros(len(codes), np.uint32)
        for n in LENGTHS:
            gram = gram[:len(codes) - n + 1] * np.uint32(0x01000193) + codes[n - 1:] + np.uint32(n)
            row[(gram * np.uint32(0x9E3779B1)) >> np.uint32(19)] = 1
    return out / np.sqrt(out.sum(axis=1, keepdims=True))


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # DIMENSIONS x languages

    def scores(self, texts: list[bytes], rows: int = 128) -> np.ndarray:
        """One row per text: 0 to 1 for each language, adding up to 1."""
        parts = [presence(texts[i:i + rows]) @ self.weights for i in range(0, len(texts), rows)]
        margins = np.concatenate([np.zeros((0, len(self.languages)), np.float32), *parts])
        odds = np.exp(8 * (margins - margins.max(axis=1, keepdims=True)))
        return odds / odds.sum(axis=1, keepdims=True)


def fit_languages(rows: list[tuple[str, str]], landmarks: int = 200, ridge: float = 1e-2) -> LanguageModel:
    """Learn from (text, language) rows; every ``len(rows) / landmarks``-th text is a landmark."""
    rows = [r for r in rows if LETTER.search(r[0])]
    languages = sorted({r[1] for r in rows})
    if not languages:
        return LanguageModel(["und"], np.zeros((DIMENSIONS, 1), np.float32))
    seen = presence([r[0].encode() for r in rows])
    at = seen[np.linspace(0, len(rows) - 1, min(landmarks, len(rows))).astype(int)]
    values, vectors = np.linalg.eigh((at @ at.T).astype(float))
    keep = values > 1e-6 * values[-1]
    nystrom = at.T @ (vectors[:, keep] / np.sqrt(values[keep]))
    features = seen @ nystrom
    targets = np.array([[1.0 if r[1] == name else -1.0 for name in languages] for r in rows])
    count = np.maximum((targets > 0).sum(axis=0), 1)
    balance = (1 / count)[np.argmax(targets, axis=1)][:, None]  # a rare language weighs as much as a common one
    gram = features.T @ (features * balance) + ridge * np.eye(features.shape[1])
    return LanguageModel(languages, (nystrom @ np.linalg.solve(gram, features.T @ (targets * balance))).astype(np.float32))


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred and score (0 to 1) per row; ``und`` with score 0 if a text is null or has no letter."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            texts = text_bytes(batch["text"])
            scores = shared.value.scores(texts)
            best = scores.argmax(axis=1)
            known = [bool(LETTER.search(t.decode("utf-8", "replace"))) for t in texts]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"],
                "lang_pred": pa.array([shared.value.languages[b] if k else "und" for b, k in zip(best, known)], pa.string()),
                "score": pa.array(np.where(known, scores.max(axis=1), 0.0).astype(float))})

    return docs.select("doc_id", "text").mapInArrow(
        predicted, f"doc_id {dict(docs.dtypes)['doc_id']}, lang_pred string, score double")


def identify_languages(spark: SparkSession, data_dir: str, per_language: int = 400) -> DataFrame:
    """The language of every document, learned from about ``per_language`` documents of each.

    Every fourth document by the checksum of its id is held out from learning.
    """
    docs = read(spark, data_dir, "documents")
    known = docs.where(fold(F.col("doc_id"), 4) != 2)
    model = fit_languages(labelled_sample(docs, known, "lang", per_language, seed=9))
    return predict_languages(docs, model).select(
        "doc_id", (fold(F.col("doc_id"), 4) == 2).alias("held_out"), "lang_pred", "score")
