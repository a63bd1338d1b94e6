"""Find passages of test items in documents with a positional inverted index.

The index is split by document: each shard covers a few megabytes of text and lists, for every term,
the positions where it stands. A test item is searched as its windows of consecutive words. In each
shard a window starts from the posting list of its rarest term there; the lists of the other terms,
shifted by their place in the window, are intersected with it and leave the exact occurrences. The
same lists tell where all words of a window stand close together in any order.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presswear.llm.text import read, slices, store, text_bytes, words

WINDOW = 10
REACH = 20  # words on either side of a window's rarest term in which the others count as near
GAP = REACH + 1  # positions left free after each document
ITEM_BYTES = 4 << 20  # text of the test items looked up at once; further items are looked up in further blocks
CANDIDATES = 1 << 18  # positions compared at once
SHARD_BYTES = 3 << 19  # text of the documents in an index shard; more takes a task more memory

INDEX = "shard string, doc_ids array<long>, n_words array<int>, terms binary, list_starts binary, positions binary"
FOUND = "shard string, at int, spans array<struct<first: int, last: int>>, items array<string>, near array<string>"
SPANS = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))


def build_index(docs: DataFrame) -> DataFrame:
    """One row per index shard: its documents in order, its terms and their posting lists.

    Null and empty texts are documents of no words. Ids are integers or null and may repeat.
    """

    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SHARD_BYTES):
            numbers: dict[bytes, int] = {}
            terms: list[int] = []
            counts = []
            for text in text_bytes(batch["text"]):
                found = words(text)
                terms += [numbers.setdefault(w, len(numbers)) for w in found]
                counts.append(len(found))
            places = np.arange(len(terms)) + np.repeat(np.arange(len(counts)) * GAP, counts)
            order = np.argsort(np.array(terms, np.int32), kind="stable")
            sizes = np.bincount(terms, minlength=len(numbers)) if terms else np.zeros(0, int)
            yield pa.RecordBatch.from_pydict({
                "shard": pa.array([uuid.uuid4().hex]),
                "doc_ids": pa.array([batch["doc_id"].to_pylist()], pa.list_(pa.int64())),
                "n_words": pa.array([counts], pa.list_(pa.int32())),
                "terms": pa.array([b"\n".join(numbers)], pa.binary()),
                "list_starts": pa.array([np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64).tobytes()], pa.binary()),
                "positions": pa.array([places[order].astype(np.int32).tobytes()], pa.binary())})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(indexed, INDEX)


class Windows:
    """The distinct windows of some test items as rows of term numbers, -1 where an item is shorter."""

    def __init__(self, items: list[tuple[str | None, bytes]], length: int = WINDOW):
        numbers: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set] = defaultdict(set)
        for item, text in items:
            found = [numbers.setdefault(w, len(numbers)) for w in words(text)]
            for i in range(max(len(found) - length + 1, min(len(found), 1))):
                owners[tuple(found[i:i + length])].add(item)
        self.terms = list(numbers)
        self.owners = [sorted(x for x in names if x is not None) for names in owners.values()]
        self.rows = np.array([w + (-1,) * (length - len(w)) for w in owners], np.int64).reshape(-1, length)

    def search(self, terms: list[bytes], starts: np.ndarray, positions: np.ndarray) -> Iterator[tuple]:
        """Arrays (window, position of its rarest term, first position if exact or else -1) of near occurrences."""
        known = {t: i for i, t in enumerate(terms)}
        here = np.array([known.get(t, -1) for t in self.terms] + [-2], np.int64)[self.rows]
        present = np.flatnonzero((here != -1).all(axis=1))
        if not len(present):
            return
        here = here[present]
        sizes = np.where(here >= 0, (starts[1:] - starts[:-1])[here], np.iinfo(np.int64).max)
        rarest_first = np.argsort(sizes, axis=1, kind="stable")
        sizes = np.take_along_axis(sizes, rarest_first[:, :1], 1)[:, 0]
        span = int(positions.max()) + 4 * GAP
        keys = np.repeat(np.arange(len(terms)), starts[1:] - starts[:-1]) * span + positions + GAP  # ascending

        def listed(term: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
            at = np.searchsorted(keys, term * span + low + GAP)
            return keys[np.minimum(at, len(keys) - 1)] == np.clip(
                keys[np.minimum(at, len(keys) - 1)], term * span + low + GAP, term * span + high + GAP)

        part = np.cumsum(sizes) // CANDIDATES
        for chunk in np.split(np.arange(len(present)), np.flatnonzero(np.diff(part)) + 1):
            window = np.repeat(chunk, sizes[chunk])
            slot = rarest_first[window, 0]
            offset = np.arange(len(window)) - np.repeat(np.cumsum(sizes[chunk]) - sizes[chunk], sizes[chunk])
            place = positions[starts[here[window, slot]] + offset].astype(np.int64)
            exact = np.ones(len(window), bool)
            for k in range(1, self.rows.shape[1]):
                other = rarest_first[window, k]
                term = here[window, other]
                shifted = place - slot + other
                near = (term < 0) | listed(term, place - REACH, place + REACH)
                exact &= (term < 0) | listed(term, shifted, shifted)
                window, slot, place, exact = window[near], slot[near], place[near], exact[near]
            yield present[window], place, np.where(exact, place - slot, -1)


def item_blocks(items: DataFrame, most: int = ITEM_BYTES) -> Iterator[list[tuple[str | None, bytes]]]:
    """The test items in blocks of about ``most`` bytes, so that a block always fits into a task."""
    block, size = [], 0
    for item, text in items.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        block.append((item, (text or "").encode()))
        size += len(block[-1][1])
        if size >= most:
            yield block
            block, size = [], 0
    if block:
        yield block


def search_index(index: DataFrame, items: DataFrame, window: int = WINDOW, item_bytes: int = ITEM_BYTES) -> DataFrame:
    """One row per indexed document: doc_id, n_words, spans, items, near.

    ``spans`` are the ranges of words (first, last + 1) inside exact occurrences of a window of an item,
    ``items`` the items with such windows and ``near`` the items of which all words of a window stand
    close together. An item of fewer words is one window, one without words none. An occurrence of an
    item without an id has spans only. ``index`` should be stored, as each block of items reads it.
    """
    spark = index.sparkSession
    found = spark.createDataFrame([], FOUND)
    for block in item_blocks(items, item_bytes):
        lookup = look_up(spark.sparkContext.broadcast(Windows(block, window)))
        found = found.union(index.select("shard", "n_words", "terms", "list_starts", "positions")
                            .mapInArrow(lookup, FOUND))
    found = found.groupBy("shard", "at").agg(  # a document may have occurrences from several blocks of items
        F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("near")))).alias("near"))
    documents = index.select("shard", F.posexplode(F.arrays_zip("doc_ids", "n_words")).alias("at", "doc"))
    return documents.join(found, ["shard", "at"], "left").select(
        F.col("doc.doc_ids").alias("doc_id"), F.col("doc.n_words").cast("long").alias("n_words"),
        *[F.coalesce(c, F.array().cast(found.schema[c].dataType)).alias(c) for c in ("spans", "items", "near")])


def look_up(shared: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Search index shards for the windows of one block of test items."""

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = shared.value
        lengths = (windows.rows >= 0).sum(axis=1)
        for row in (batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(batch.num_rows)):
            positions = np.frombuffer(row["positions"], np.int32)
            first = np.concatenate([[0], np.cumsum(np.array(row["n_words"]) + GAP)])
            spans, items, near = (defaultdict(set) for _ in range(3))
            for which, place, start in windows.search(
                    row["terms"].split(b"\n"), np.frombuffer(row["list_starts"], np.int64), positions):
                docs = np.searchsorted(first, place, side="right") - 1
                for w, d in set(zip(which.tolist(), docs.tolist())):
                    near[d].update(windows.owners[w])
                exact = start >= 0
                for w, d, s in zip(which[exact].tolist(), docs[exact].tolist(), (start - first[docs])[exact].tolist()):
                    spans[d].add((s, s + int(lengths[w])))
                    items[d].update(windows.owners[w])
            at = sorted(near.keys() | spans.keys())
            yield pa.RecordBatch.from_pydict({
                "shard": pa.array([row["shard"]] * len(at), pa.string()), "at": pa.array(at, pa.int32()),
                "spans": pa.array([[{"first": a, "last": b} for a, b in merged(spans[d])] for d in at], SPANS),
                "items": pa.array([sorted(items[d]) for d in at], pa.list_(pa.string())),
                "near": pa.array([sorted(near[d]) for d in at], pa.list_(pa.string()))})

    return searched


def merged(spans: set[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping or touching ranges joined."""
    out: list[tuple[int, int]] = []
    for first, last in sorted(spans):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], last))
        else:
            out.append((first, last))
    return out


def find_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document the words inside windows of benchmark items and a digest of those items."""
    index = store(build_index(read(spark, data_dir, "documents")), "postings")
    covered = F.expr("""aggregate(spans, named_struct('n', 0L, 'end', 0),
        (a, s) -> named_struct('n', a.n + greatest(s.last - greatest(a.end, s.first), 0), 'end', greatest(a.end, s.last)),
        a -> a.n)""")
    return search_index(index, read(spark, data_dir, "benchmark")).select(
        "doc_id", "n_words", covered.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (covered > 0).alias("contaminated"),
        F.size("near").cast("long").alias("n_near_items"))
