"""Near duplicates: texts whose sets of five-word shingles have a Jaccard similarity of 0.8 or more.

MinHash bands put texts that may be similar into common buckets, and texts connected by buckets are
compared with each other. A comparison reads the MinHash values a few at a time and gives a pair up as
soon as the probability that its similarity reaches the threshold, given the matches so far, falls
below a tolerance. The pairs that remain are verified on the whole shingle sets.

Texts with the same shingle set are compared once. Large groups are cut into blocks and compared block
by block in many tasks, and only sums and one link per text leave a task, never all pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presswear.llm.components import connected_components
from presswear.llm.text import read, sift, slices, store, text_bytes, words

SHINGLE = 5
THRESHOLD = 0.8
BANDS, ROWS = 25, 5  # a pair of similarity 0.8 shares no bucket with a probability of 0.00005
HASHES = 128
STEP = 16  # MinHash values that are compared at once
TOLERANCE = 1e-6
BLOCK = 1 << 18  # shingles of a block; a task compares two blocks

_draw = np.random.default_rng(8)
FACTORS = _draw.integers(0, 1 << 31, HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
SHIFTS = _draw.integers(0, 1 << 32, HASHES, dtype=np.uint32)
PLACES = _draw.integers(0, 1 << 63, SHINGLE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class WordHashes(dict):
    """64-bit hashes of words, remembered while there are not too many."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 100_000:
            self.clear()
        value = self[word] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
        return value


def shingles(text: bytes, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of the text's five-word runs; a shorter text is one run, one without words none."""
    found = words(text)
    if not found:
        return np.zeros(0, np.uint64)
    found += [b""] * (SHINGLE - len(found))
    row = np.fromiter(map(hashes.__getitem__, found), np.uint64, len(found))
    size = len(row) - SHINGLE + 1
    mixed = sum(row[k:k + size] * PLACES[k] for k in range(SHINGLE))
    return np.unique((mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9))


def minhashes(sets: list[np.ndarray]) -> np.ndarray:
    """One row of ``HASHES`` values for each set; the sets are not empty."""
    if not sets:
        return np.zeros((0, HASHES), np.uint32)
    high = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    return np.stack([np.minimum.reduceat(high * a + b, starts) for a, b in zip(FACTORS, SHIFTS)], axis=1)


def signatures(docs: DataFrame) -> DataFrame:
    """id, digest of the shingle set, its size and its MinHash values; the latter are null without any word."""

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in slices(batches, "text", 1 << 20):
            sets = [shingles(t, hashes) for t in text_bytes(batch["text"])]
            values = iter(minhashes([s for s in sets if len(s)]))
            yield pa.RecordBatch.from_pydict({
                "id": batch["id"],
                "digest": pa.array([hashlib.blake2b(s, digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                "size": pa.array([len(s) for s in sets], pa.int64()),
                "minhash": pa.array([next(values).tobytes() if len(s) else None for s in sets], pa.binary())})

    return docs.mapInArrow(signed, f"id {dict(docs.dtypes)['id']}, digest binary, size long, minhash binary")


def shingle_sets(docs: DataFrame) -> DataFrame:
    """digest and shingles of each text that has words."""

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in slices(batches, "text", 4 << 20):
            sets = [s for t in text_bytes(batch["text"]) if len(s := shingles(t, hashes))]
            yield pa.RecordBatch.from_pydict({
                "digest": pa.array([hashlib.blake2b(s, digest_size=16).digest() for s in sets], pa.binary()),
                "shingles": pa.array([s.tobytes() for s in sets], pa.binary())})

    return docs.mapInArrow(listed, "digest binary, shingles binary")


def least_matches(threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> list[int]:
    """Matches needed after each step for the posterior of reaching the threshold to stay above the tolerance.

    With all similarities equally likely beforehand, the posterior after m matches of n is the
    probability of at most m successes in n + 1 draws that succeed with the threshold's probability.
    """
    out = []
    for n in range(STEP, HASHES + 1, STEP):
        below, m = 0.0, -1
        while below < tolerance:
            m += 1
            below += comb(n + 1, m) * threshold ** m * (1 - threshold) ** (n + 1 - m)
        out.append(m)
    return out


def compare(values: np.ndarray, sets: list[np.ndarray], copies: np.ndarray, sides: np.ndarray | None = None,
            threshold: float = THRESHOLD) -> tuple[np.ndarray, np.ndarray]:
    """Copies of similar texts for each text, and the first text that it is linked to through any others.

    Texts of side 1 are compared with those of side 0 only, or all with each other without sides.
    """
    n, need = len(sets), least_matches(threshold)
    links, first = np.zeros(n, np.int64), np.arange(n)
    sizes = np.array([len(s) for s in sets])
    _, flat = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.cumsum(sizes) - sizes
    own = np.zeros(flat.max() + 1, bool)
    for i in range(n) if sides is None else np.flatnonzero(sides == 0):
        rest = np.arange(i + 1, n) if sides is None else np.flatnonzero(sides == 1)
        matches = np.zeros(len(rest), int)
        for step, least in enumerate(need):
            part = slice(step * STEP, (step + 1) * STEP)
            matches += (values[rest, part] == values[i, part]).sum(axis=1)
            rest, matches = rest[matches >= least], matches[matches >= least]
            if not len(rest):
                break
        if not len(rest):
            continue
        mine = flat[starts[i]:starts[i] + sizes[i]]
        own[mine] = True
        if len(rest) * 4 > n:
            common = np.add.reduceat(own[flat], starts, dtype=np.int64)[rest]
        else:
            common = np.array([np.count_nonzero(own[flat[starts[j]:starts[j] + sizes[j]]]) for j in rest])
        own[mine] = False
        rest = rest[common >= threshold * (sizes[i] + sizes[rest] - common) - 1e-9]
        if len(rest):
            links[i] += copies[rest].sum()
            links[rest] += copies[i]
            joined = np.unique(np.append(first[rest], first[i]))
            if len(joined) > 1:
                first[np.isin(first, joined)] = joined[0]
    return links, first


def compare_unit(unit: pa.Table) -> pa.Table:
    """Compare the texts of each component in one work unit: digest, hub and links of every text."""
    unit = unit.sort_by([("component", "ascending"), ("digest", "ascending")])
    names = unit["component"].to_numpy()
    digests = unit["digest"].to_pylist()
    values = np.frombuffer(b"".join(unit["minhash"].to_pylist()), np.uint32).reshape(-1, HASHES)
    sets = [np.frombuffer(s, np.uint64) for s in unit["shingles"].to_pylist()]
    sides, copies = unit["side"].to_numpy(), unit["copies"].to_numpy()
    across = unit["low"][0] != unit["high"][0]
    hubs, links = [], []
    edges = [0, *(np.flatnonzero(names[1:] != names[:-1]) + 1).tolist(), len(names)]
    for a, b in zip(edges, edges[1:]):
        found, first = compare(values[a:b], sets[a:b], copies[a:b], sides[a:b] if across else None)
        links += found.tolist()
        hubs += [digests[a + i] for i in first]
    return pa.table({"digest": pa.array(digests, pa.binary()), "hub": pa.array(hubs, pa.binary()), "links": pa.array(links, pa.int64())})


def near_duplicates(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """One row per row of ``docs``: id, class_id, class_size and links.

    A class holds the texts connected by links, and its id is the smallest of theirs. ``links`` counts the
    other rows whose text is similar. A text without words, null included, is alone in its class.
    """
    docs = docs.select(F.col(id_column).alias("id"), "text")
    prints = store(signatures(docs), "signatures")
    sets = prints.where("digest IS NOT NULL").groupBy("digest").agg(
        F.min("id").alias("id"), F.count("*").alias("copies"), F.first("size").alias("size"), F.first("minhash").alias("minhash"))
    sets = store(sets.withColumn("node", F.xxhash64("digest")), "shingle-sets")

    # Texts in a common bucket are connected through the bucket's smallest node.
    band = F.expr(f"transform(sequence(0, {BANDS - 1}), i -> xxhash64(i, substring(minhash, i * {4 * ROWS} + 1, {4 * ROWS})))")
    placed = sets.select("node", F.explode(band).alias("bucket"))
    shared = store(placed.groupBy("bucket").agg(F.min("node").alias("b"), F.max("node").alias("last")).where("b != last"), "buckets")
    groups = store(connected_components(placed.join(shared, "bucket").select(F.col("node").alias("a"), "b").distinct()), "candidates")

    # Fetch the shingles of the candidates, then deal them out to work units.
    members = sets.join(groups, "node").drop("node")
    wanted = store(members.select(F.col("id").alias("wanted"), F.xxhash64("id").alias("hash")).distinct(), "wanted-texts")
    _, texts = sift(docs.withColumn("hash", F.xxhash64("id")), wanted.select("hash"), "hash")
    texts = texts.join(wanted, F.col("id").eqNullSafe(F.col("wanted")), "left_semi")
    members = store(members.join(shingle_sets(texts).dropDuplicates(["digest"]), "digest"), "members")
    sums = store(members.groupBy("component").agg(F.ceil(F.sum("size") / BLOCK).cast("int").alias("blocks")), "component-sizes")
    small = 1 + (members.agg(F.sum("size")).first()[0] or 0) // BLOCK
    block, other = F.pmod(F.hash("digest"), F.col("blocks")), F.col("other")
    units = members.join(sums, "component").withColumn("block", block).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        F.when(F.col("blocks") == 1, F.pmod("component", F.lit(small))).otherwise(F.col("component")).alias("unit"),
        F.least("block", other).alias("low"), F.greatest("block", other).alias("high"), (F.col("blocks") == 1).alias("whole"),
        (F.col("block") > other).cast("int").alias("side"), "component", "digest", "copies", "minhash", "shingles")
    compared = store(units.groupBy("unit", "low", "high", "whole").applyInArrow(
        compare_unit, "digest binary, hub binary, links long"), "compared")

    # Put the classes together and hand them to all rows.
    classes = connected_components(compared.where("links > 0").select(F.col("digest").alias("a"), F.col("hub").alias("b")))
    linked = compared.groupBy("digest").agg(F.sum("links").alias("links"))
    sets = sets.select("digest", "id", "copies").join(classes.withColumnRenamed("node", "digest"), "digest", "left").join(
        linked, "digest", "left").withColumn("component", F.coalesce("component", "digest"))
    sets = store(sets.where("copies > 1 OR links > 0"), "linked-sets")
    whole = store(sets.groupBy("component").agg(F.min("id").alias("class_id"), F.sum("copies").alias("class_size")), "classes")
    found = store(sets.join(whole, "component").select(
        "digest", "class_id", "class_size", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")), "memberships")
    return prints.select("id", "digest").join(found, "digest", "left").select(
        F.col("id").alias(id_column), F.coalesce("class_id", "id").alias("class_id"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"), F.coalesce("links", F.lit(0)).alias("links"))


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near duplicates and the number of similar documents for every document."""
    return near_duplicates(read(spark, data_dir, "documents"))
