"""Toxicity by a convolutional text classifier, trained in numpy.

A word's embedding is the mean of trained vectors for hashes of the word and its beginnings. Filters of
several widths slide over the words, the largest response of each filter in the whole text counts, and
a logistic unit weighs them. The threshold is calibrated for each language, as told from the text, on a fifth
of all documents, and scores are shifted so that it lies at 0.5.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from presswear.llm.language import LanguageModel, fit_languages
from presswear.llm.text import fold, labelled_sample, read, slices, text_bytes, uniform, words

BUCKETS = 1 << 18
SIZE = 8
WIDTHS = (1, 2, 3)
FILTERS = 8
BEGINNINGS = (4, 5, 6, 7, None)  # bytes of a word that are hashed together
KNOWN_WORDS = 100_000  # words whose filter responses a task remembers
STEPS, FARTHEST = 16, 64  # logits are counted in steps of 1/16 from -64 to 64 to find thresholds
APART = 0.2  # share of the documents that set thresholds and are not learned from


def pieces(word: bytes) -> list[int]:
    """Buckets of a word's beginnings and of the whole word."""
    return [zlib.crc32(word[:n], n or 0) % BUCKETS for n in BEGINNINGS]


def laid_out(texts: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers of all texts in a row, each after one and before three of the empty word 0; where windows start."""
    sizes = np.array([len(t) for t in texts]) + 4
    starts = np.cumsum(sizes) - sizes
    row = np.zeros(sizes.sum(), np.int64)
    for start, text in zip(starts, texts):
        row[start + 1:start + 1 + len(text)] = text
    return row, np.stack([starts, starts + sizes - 3], axis=1)


@dataclass
class ToxicityModel:
    embedding: np.ndarray  # BUCKETS x SIZE
    filters: list[np.ndarray]  # by width: width x SIZE x FILTERS
    bias: np.ndarray  # widths x FILTERS
    weights: np.ndarray  # widths x FILTERS
    offset: float
    languages: LanguageModel
    thresholds: dict[str, float] = field(default_factory=dict)  # by language, "" for any other
    known: dict[bytes, int] = field(default_factory=dict)
    responses: np.ndarray | None = None  # by known word: that of every place in every filter

    def number(self, texts: list[list[bytes]]) -> list[list[int]]:
        """Replace words by numbers and compute the filter responses of new ones."""
        if len(self.known) > KNOWN_WORDS or self.responses is None:
            self.known, self.responses = {}, np.zeros((1, sum(WIDTHS) * FILTERS), np.float32)
        before = len(self.known)
        out = [[self.known.setdefault(w, len(self.known) + 1) for w in text] for text in texts]
        if new := list(self.known)[before:]:
            vectors = self.embedding[np.array([pieces(w) for w in new])].mean(axis=1)
            every = np.concatenate([part for one in self.filters for part in one], axis=1)
            self.responses = np.concatenate([self.responses, (vectors @ every).astype(np.float32)])
        return out

    def logits(self, texts: list[bytes]) -> np.ndarray:
        row, spans = laid_out(self.number([words(t) for t in texts]))
        total, column = np.full(len(texts), self.offset), 0
        for width, bias, weights in zip(WIDTHS, self.bias, self.weights):
            response = np.zeros((len(row) - width + 1, FILTERS), np.float32)
            for k in range(width):
                response += self.responses[:, column:column + FILTERS][row[k:len(row) - width + 1 + k]]
                column += FILTERS
            largest = np.maximum.reduceat(response, spans.ravel(), axis=0)[::2]
            total += np.maximum(largest + bias, 0) @ weights
        return total

    def told(self, texts: list[bytes]) -> list[str]:
        return [self.languages.languages[i] for i in self.languages.scores(texts).argmax(axis=1)]

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """0 to 1 for each text, 0.5 at the threshold of its language."""
        if not texts:
            return np.zeros(0)
        cuts = np.array([self.thresholds.get(name, self.thresholds.get("", 0.0)) for name in self.told(texts)])
        return 1 / (1 + np.exp(-np.clip(self.logits(texts) - cuts, -500, 500)))


def fit_toxicity(rows: list[tuple[str, int]], languages: LanguageModel, rounds: int = 8, batch: int = 64,
                 rate: float = 0.15, seed: int = 10) -> ToxicityModel:
    """Learn from (text, 0 or 1) rows by gradient descent (Adagrad). The threshold is a logit of 0 everywhere."""
    draw = np.random.default_rng(seed)
    model = ToxicityModel(
        draw.normal(0, 0.01, (BUCKETS, SIZE)), [draw.normal(0, 0.5, (w, SIZE, FILTERS)) for w in WIDTHS],
        np.zeros((len(WIDTHS), FILTERS)), draw.uniform(0.2, 0.6, (len(WIDTHS), FILTERS)), -1.0, languages)
    toxic = np.array([float(y) for _, y in rows])
    if len(set(toxic.tolist())) < 2:
        return model
    numbers: dict[bytes, int] = {}
    numbered = [[numbers.setdefault(w, len(numbers) + 1) for w in words(t.encode())] for t, _ in rows]
    buckets = np.array([[0] * len(BEGINNINGS)] + [pieces(w) for w in numbers])
    # A piece of a word that few texts have would only be learned by heart; it keeps a vector of 0.
    seen = np.zeros(BUCKETS, int)
    for text in numbered:
        seen[np.unique(buckets[list(set(text))])] += 1
    usable = (seen >= 3)[:, None]
    model.embedding *= usable
    balance = np.where(toxic > 0, 0.5 / toxic.mean(), 0.5 / (1 - toxic.mean()))

    state = [model.embedding, *model.filters, model.bias, model.weights]
    past = [np.full(x.shape, 1e-3) for x in state]
    for _ in range(rounds):
        order = draw.permutation(len(rows))
        for at in (order[i:i + batch] for i in range(0, len(order), batch)):
            row, spans = laid_out([numbered[i] for i in at])
            used, row = np.unique(np.concatenate([[0], row]), return_inverse=True)
            row = row[1:]
            vectors = model.embedding[buckets[used]].mean(axis=1)
            vectors[0] = 0
            peaks, pooled = [], np.zeros((len(at), len(WIDTHS), FILTERS))
            for n, (width, one) in enumerate(zip(WIDTHS, model.filters)):
                response = sum((vectors @ one[k])[row[k:len(row) - width + 1 + k]] for k in range(width))
                peaks.append(np.array([a + response[a:b].argmax(axis=0) for a, b in spans]))
                pooled[:, n] = np.maximum(np.take_along_axis(response, peaks[-1], 0) + model.bias[n], 0)
            logit = np.einsum("dnf,nf->d", pooled, model.weights) + model.offset
            error = (1 / (1 + np.exp(-np.clip(logit, -50, 50))) - toxic[at]) * balance[at] / len(at)
            back = error[:, None, None] * model.weights * (pooled > 0)
            steps = [np.zeros_like(x) for x in state[1:]]
            steps[-1] = np.einsum("d,dnf->nf", error, pooled)
            steps[-2] = back.sum(axis=0)
            to_words = np.zeros_like(vectors)
            for n, (width, one) in enumerate(zip(WIDTHS, model.filters)):
                for k in range(width):
                    hit = row[peaks[n] + k]
                    steps[n][k] = np.einsum("df,dfs->sf", back[:, n], vectors[hit])
                    np.add.at(to_words, hit, back[:, n][..., None] * one[k].T)
            to_words[0] = 0
            touched, where = np.unique(buckets[used], return_inverse=True)
            step = np.zeros((len(touched), SIZE))
            np.add.at(step, where.reshape(len(used), -1), to_words[:, None, :] / len(BEGINNINGS))
            step *= usable[touched]
            past[0][touched] += step ** 2
            model.embedding[touched] -= rate * step / np.sqrt(past[0][touched])
            for value, gone, step in zip(state[1:], past[1:], steps):
                gone += step ** 2
                value -= rate * step / np.sqrt(gone)
            model.offset -= rate * error.sum()
    model.embedding = model.embedding.astype(np.float32)
    return model


def judge(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id, the language told from the text and the logit, before any threshold, of every row."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 20):
            texts = text_bytes(batch["text"])
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "language": pa.array(shared.value.told(texts), pa.string()),
                "logit": pa.array(shared.value.logits(texts), pa.float64())})

    return docs.select("doc_id", "text").mapInArrow(judged, f"doc_id {dict(docs.dtypes)['doc_id']}, language string, logit double")


def calibrate(docs: DataFrame, labels: DataFrame, model: ToxicityModel, least: int = 50) -> dict[str, float]:
    """The logit that parts toxic from clean documents best, overall ("") and by language.

    That is where the share of toxic ones above it exceeds the share of clean ones most; of several such
    places the middle one counts. A language with fewer than ``least`` documents of either label has none.
    Only counts by language and step leave Spark, however many documents there are.
    """
    step = F.floor(F.greatest(F.lit(-FARTHEST), F.least(F.lit(FARTHEST), "logit")) * STEPS) + FARTHEST * STEPS
    counts = judge(docs, model).join(labels.where("toxic IS NOT NULL").select("doc_id", "toxic"), "doc_id").groupBy(
        "language", step.cast("int").alias("step")).agg(F.count_if(F.col("toxic") > 0), F.count_if(F.col("toxic") <= 0)).collect()
    found: dict[str, np.ndarray] = defaultdict(lambda: np.zeros((2, 2 * FARTHEST * STEPS + 1)))
    for language, at, bad, good in counts:
        for name in ("", language):
            found[name][:, at] += bad, good
    out = {}
    for name, both in found.items():
        if both.sum(axis=1).min() < (least if name else 1):
            continue
        bad, good = both.cumsum(axis=1) / both.sum(axis=1, keepdims=True)
        best = np.flatnonzero(good - bad >= (good - bad).max() - 1e-12) + 1
        out[name] = float(np.median(best)) / STEPS - FARTHEST
    return out


def score_toxicity(docs: DataFrame, model: ToxicityModel, into: str = "_toxicity") -> DataFrame:
    """The columns of ``docs`` and a new column ``into`` (0 to 1); null counts as the empty text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 20):
            scores = shared.value.scores(text_bytes(batch["text"]))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())],
                                             [*batch.schema.names, into])

    return docs.mapInArrow(scored, StructType([*docs.schema, StructField(into, DoubleType())]))


def learn_toxicity(docs: DataFrame, labels: DataFrame, per_label: int = 1000, per_language: int = 200) -> ToxicityModel:
    """Fit on about ``per_label`` labelled documents of each kind and calibrate on all those set apart.

    Every fifth document by the checksum of its id is held out from both.
    """
    known, apart = fold(F.col("doc_id"), 5) != 0, uniform(12, F.col("doc_id")) < APART
    languages = fit_languages(labelled_sample(docs, docs.where(known), "lang", per_language, seed=11))
    model = fit_toxicity(labelled_sample(docs, labels.where(known & ~apart), "toxic", per_label, seed=10), languages)
    model.thresholds = calibrate(docs.where(known & apart), labels, model)
    return model


def rate_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document; every fifth by the checksum of its id is held out from learning."""
    docs = read(spark, data_dir, "documents")
    scored = score_toxicity(docs.select("doc_id", "text"), learn_toxicity(docs, read(spark, data_dir, "labels")))
    return scored.select("doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), F.col("_toxicity").alias("score"),
                         (F.col("_toxicity") >= 0.5).cast("int").alias("predicted"))
