"""Phrases whose words stand together far more often than chance would have them.

Frequent phrases are found level by level. A phrase of k words can only be frequent if its first and its
last k - 1 words are. The frequent phrases of a level go to all tasks as double-array tries. There numpy
moves all positions of the text through the tries at once, word by word, and counts the candidates that
start between two accepted positions. Spark sums the counts of all tasks.

Each trie holds a bounded number of phrases: all that start with certain words. More phrases make more tries,
which a task takes up one after the other.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from presswear.llm.text import read, slices, store, text_bytes

LONGEST = 5
LEAST = 100
TOP = 2000
BLOCK = 1 << 19  # words or phrases of a broadcast part
REMEMBERED = 1 << 18  # different words or candidates that a task counts before it passes them on
PORTION = 2 << 20  # bytes of text, or of word numbers, that are worked on at the same time
END = b"."  # stands for every character that ends a piece, and so is never a word
BYTES = bytes(0x20 if b == 0x09 else b + 32 if 0x41 <= b <= 0x5A else END[0] if 0x0A <= b <= 0x0D or b in b".,;:!?" else b
              for b in range(256))


def words(text: bytes) -> list[bytes]:
    """Words lower-cased in A-Z, with ``END`` between pieces."""
    return text.translate(BYTES).replace(END, b" . ").split()


def count_words(docs: DataFrame) -> DataFrame:
    """lang, word and number of occurrences ``a``; the word ``END`` counts nothing but ends of pieces."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, Counter] = {}

        def emptied() -> Iterator[pa.RecordBatch]:
            for lang, counts in found.items():
                yield pa.RecordBatch.from_pydict({
                    "lang": pa.array([lang] * len(counts), pa.string()), "word": pa.array(list(counts), pa.binary()),
                    "a": pa.array(counts.values(), pa.int64())})
            found.clear()

        for batch in slices(batches, "text", PORTION):
            for lang, text in zip(batch["lang"].to_pylist(), text_bytes(batch["text"])):
                found.setdefault(lang, Counter()).update(words(text))
            if sum(map(len, found.values())) > REMEMBERED:
                yield from emptied()
        yield from emptied()

    parts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").mapInArrow(counted, "lang string, word binary, a long")
    return parts.groupBy("lang", "word").agg(F.sum("a").alias("a"))


def numbered(phrases: DataFrame) -> DataFrame:
    """The phrases stored with a ``block`` of about ``BLOCK`` phrases and a number ``id`` that tells the block."""
    phrases = store(phrases, "frequent-phrases")
    block = F.pmod(F.hash("lang", "phrase"), F.lit(1 + phrases.count() // BLOCK))
    place = F.row_number().over(Window.partitionBy("block").orderBy("lang", "phrase"))
    return store(phrases.withColumn("block", block).withColumn("id", F.shiftleft(F.col("block").cast("long"), 21) + place), "numbered-phrases")


def blocks(phrases: DataFrame, *columns: str) -> Iterator[list]:
    """The rows of ``numbered`` phrases, one block at a time."""
    for (block,) in sorted(phrases.select("block").distinct().collect()):
        yield phrases.where(F.col("block") == block).select(*columns).collect()


def encode(docs: DataFrame, vocabulary: list[Broadcast]) -> DataFrame:
    """Each text as an array ``codes`` of word numbers, 0 for rare words and after each piece.

    Spark reads and passes on thousands of rows at a time, so a row holds one text and no more.
    """

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", PORTION):
            langs, texts = batch["lang"].to_pylist(), [words(t) for t in text_bytes(batch["text"])]
            codes = np.zeros(sum(map(len, texts)) + len(texts), np.int64)
            for part in vocabulary:
                known, at = part.value, 0
                for lang, found in zip(langs, texts):
                    codes[at:at + len(found)] += np.fromiter(map(known.get(lang, {}).get, found, repeat(0)), np.int64, len(found))
                    at += len(found) + 1
            ends = np.cumsum([len(found) + 1 for found in texts])
            rows = [row.tobytes() for row in np.split(codes.astype(np.int32), ends[:-1])]
            yield pa.RecordBatch.from_pydict({"codes": pa.array(rows, pa.binary())})

    return docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").mapInArrow(encoded, "codes binary")


class Trie:
    """A double-array trie of phrases of one length, each a row of word numbers with an id.

    From ``state`` a word leads to the place ``base[state] + symbol`` if ``check`` names the state there.
    """

    def __init__(self, paths: np.ndarray, ids: np.ndarray):
        # The most frequent words get the smallest symbols, which keeps the children of a state close together.
        numbers, symbols, counts = np.unique(paths, return_inverse=True, return_counts=True)
        rank = np.empty(len(numbers), np.int64)
        rank[np.argsort(-counts, kind="stable")] = np.arange(1, len(numbers) + 1)
        self.symbols = np.zeros(numbers[-1] + 2, np.int32)  # 0 for words that no phrase has; the last one for all beyond
        self.symbols[numbers] = rank
        self.length, self.width = paths.shape[1], len(numbers) + 1
        paths = rank[symbols].reshape(paths.shape)
        order = np.lexsort(paths.T[::-1])
        paths, ids = paths[order], ids[order]
        self.base, self.check = np.zeros(0, np.int32), np.zeros(0, np.int32)
        self.last = 1
        self.grow(self.last)  # 0 is no state, 1 the root
        self.check[:2] = 0
        state = np.ones(len(paths), np.int64)
        for k in range(self.length):
            new = np.append(True, (state[1:] != state[:-1]) | (paths[1:, k] != paths[:-1, k]))
            parents, children = state[new], paths[new, k]
            begins = np.append(np.flatnonzero(np.append(True, parents[1:] != parents[:-1])), len(parents))
            sizes = np.diff(begins)
            for i in np.argsort(-sizes, kind="stable")[:np.count_nonzero(sizes > 1)]:  # states with the most children first
                parent, own = parents[begins[i]], children[begins[i]:begins[i + 1]]
                self.base[parent] = base = self.fit(own)
                self.check[base + own] = parent
            single = begins[:-1][sizes == 1]  # an only child takes any free place
            self.grow(len(self.check) + len(single))
            places = self.width + np.flatnonzero(self.check[self.width:len(self.check) - self.width] < 0)[:len(single)]
            self.base[parents[single]] = places - children[single]
            self.check[places] = parents[single]
            state = (self.base[parents] + children)[np.cumsum(new) - 1]
        self.ids = np.zeros(len(self.base), np.int32)
        self.ids[state] = ids

    def grow(self, end: int) -> None:
        """Make room for every symbol after a base of ``end``."""
        more = end + 1024 + self.width - len(self.base)
        if more > 0:
            more += len(self.base) // 4
            self.base = np.append(self.base, np.zeros(more, np.int32))
            self.check = np.append(self.check, np.full(more, -1, np.int32))

    def fit(self, children: np.ndarray) -> int:
        """The next base, from the last one on, at which all children have a free place."""
        tried = 16
        while True:
            self.grow(self.last + tried)
            fits = (self.check[self.last + np.arange(tried)[:, None] + children] < 0).all(axis=1)
            if fits.any():
                self.last += int(fits.argmax())
                return self.last
            self.last += tried

    def find(self, codes: np.ndarray) -> np.ndarray:
        """The id of the phrase that starts at each position, or 0: all positions take a step at the same time."""
        symbols = np.append(self.symbols[np.minimum(codes, len(self.symbols) - 1)], np.zeros(self.length, np.int32))
        at = np.arange(len(codes))
        state = np.ones(len(codes), np.int32)
        for k in range(self.length):
            symbol = symbols[at + k]
            to = self.base[state] + symbol
            on = (symbol > 0) & (self.check[to] == state)
            at, state = at[on], to[on]
        found = np.zeros(len(codes), np.int64)
        found[at] = self.ids[state]
        return found


def count_candidates(codes: DataFrame, tries: list[Broadcast]) -> DataFrame:
    """Occurrences ``a`` of each pair of accepted phrases that start one word apart, given by their ids.

    Such a pair is a phrase with one more word. Without tries, the word numbers themselves are the ids.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[np.ndarray] = []

        def summed() -> Iterator[pa.RecordBatch]:
            pairs, counts = np.unique(np.concatenate(parts), return_counts=True)
            yield pa.RecordBatch.from_pydict({"left": pairs >> 32, "right": pairs & 0xFFFFFFFF, "a": counts})
            parts.clear()

        for batch in slices(batches, "codes", PORTION):
            numbers = np.frombuffer(b"".join(batch["codes"].to_pylist()), np.int32)
            found = sum(t.value.find(numbers) for t in tries) if tries else numbers.astype(np.int64)
            start = np.flatnonzero((found[:-1] > 0) & (found[1:] > 0))
            parts.append(found[start] << 32 | found[start + 1])
            if sum(map(len, parts)) > 2 * REMEMBERED:
                yield from summed()
        if parts:
            yield from summed()

    return codes.mapInArrow(counted, "left long, right long, a long").groupBy("left", "right").agg(F.sum("a").alias("a"))


def frequent_phrases(docs: DataFrame, least: int = LEAST, longest: int = LONGEST) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to ``longest`` words with ``least`` or more occurrences, and the words ``n`` of each language.

    Phrases have lang, phrase (words joined by a space), size in words and occurrences ``a``; overlapping
    occurrences count, those across pieces don't. Null texts are empty, a null language is ``und``.
    """
    share = docs.sparkSession.sparkContext.broadcast
    counts = store(count_words(docs), "word-counts").where(F.col("word") != END)
    level = numbered(counts.where(F.col("a") >= least).select("lang", F.col("word").cast("string").alias("phrase"), "a"))
    level = level.withColumn("path", F.array("id"))
    vocabulary = []
    for rows in blocks(level, "lang", "phrase", "id"):
        known: dict[str, dict[bytes, int]] = {}
        for lang, word, number in rows:
            known.setdefault(lang, {})[word.encode()] = number
        vocabulary.append(share(known))
    codes = store(encode(docs, vocabulary), "word-numbers")
    found, tries = level.select("lang", "phrase", F.lit(1).alias("size"), "a"), []
    for size in range(2, longest + 1):
        pairs = count_candidates(codes, tries).where(F.col("a") >= least)
        left = level.select(F.col("id").alias("left"), "lang", "phrase", "path")
        right = level.select(F.col("id").alias("right"), F.substring_index("phrase", " ", -1).alias("word"), F.element_at("path", -1).alias("last"))
        level = numbered(pairs.join(left, "left").join(right, "right").select(
            "lang", F.concat_ws(" ", "phrase", "word").alias("phrase"), "a", F.concat("path", F.array("last")).alias("path")))
        found = found.union(level.select("lang", "phrase", F.lit(size), "a"))
        tries = [share(Trie(np.array([p for p, _ in rows], np.int64), np.array([i for _, i in rows])))
                 for rows in blocks(level, "path", "id")]
        if not tries:
            break
    return found, counts.groupBy("lang").agg(F.sum("a").alias("n"))


def collocations(docs: DataFrame, least: int = LEAST, longest: int = LONGEST, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n, score.

    A phrase is as strong as its weakest cut in two: floor(1000 * a * n / (l * r)), where the parts occur
    ``l`` and ``r`` times. A phrase that only occurs inside one longer phrase is left out.
    """
    phrases, totals = frequent_phrases(docs, least, longest)
    longer = phrases.where("size > 2")
    inside = longer.select("lang", F.explode(F.array(
        F.expr("substring_index(phrase, ' ', size - 1)"), F.expr("substring_index(phrase, ' ', 1 - size)"))).alias("phrase"), "a").distinct()
    cuts = phrases.where("size > 1").join(inside, ["lang", "phrase", "a"], "left_anti").withColumn(
        "k", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).select(
        "lang", "phrase", "a", "k", F.expr("substring_index(phrase, ' ', k)").alias("before"),
        F.expr("substring_index(phrase, ' ', k - size)").alias("after"))
    of = phrases.select("lang", "phrase", "a")
    cuts = cuts.join(of.toDF("lang", "before", "l"), ["lang", "before"]).join(of.toDF("lang", "after", "r"), ["lang", "after"])
    exact = "cast(cast(1000 * a AS decimal(19,0)) * cast(n AS decimal(18,0)) AS decimal(38,0)) div (cast(l AS decimal(18,0)) * cast(r AS decimal(18,0)))"
    scored = cuts.join(F.broadcast(totals), "lang").withColumn("score", F.expr(exact)).groupBy("lang", "phrase", "a", "n").agg(
        F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    # The best of each share first, so that no task sorts all phrases of a language.
    best = [F.desc("score"), F.desc("a"), "phrase"]
    dealt = scored.withColumn("share", F.pmod(F.hash("phrase"), F.lit(64)))
    dealt = dealt.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "share").orderBy(*best))).where(F.col("rank") <= top)
    ranked = dealt.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best))).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def mine_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of two to five words in the documents of each language."""
    return collocations(read(spark, data_dir, "documents"))
