"""Repeated passages: every byte inside a string of 200 bytes that also starts somewhere else.

Each 200-byte window has an anchor, the 32-byte string in it with the smallest hash. Equal windows have
equal anchors at equal places, so a document is cut into segments, runs of windows with one anchor, and
only segments with a common anchor can share a window. Segments that occur twice as a whole are repeated
throughout. The rest are laid under each other at their anchors and sorted column by column, from right
to left: each round puts one more byte in front of every segment's suffix, which moves the suffixes as in
a Burrows-Wheeler transform of the collection, and updates the common prefix of neighbours. Where it
reaches 200 bytes, the window that starts in the column is repeated.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from presswear.llm.text import read, slices, store, text_bytes

WINDOW = 200
ANCHOR = 32
REACH = WINDOW - ANCHOR  # how far the anchor may lie behind the start of a window
SLICE = 1 << 18  # bytes of text that are hashed at once; places among them take 24 bits
UNIT = 50_000  # segments that are sorted at once
WIDE = 200_000  # an anchor with more distinct segments is handled by hashes of its windows
SPANS = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))
END = 0xFF  # no byte of a UTF-8 text
FACTOR = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


@cache
def powers(base: np.uint64) -> np.ndarray:
    """As many powers as a group of texts may need."""
    row = np.full(3 * SLICE, base)
    row[0] = 1
    return np.multiply.accumulate(row)


def anchors(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The anchor's place for the window starting at each byte, and the hash of the anchor at each byte."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((text.astype(np.uint64) + np.uint64(1)) * powers(FACTOR)[:len(text)])])
    hashes = (sums[ANCHOR:] - sums[:-ANCHOR]) * powers(INVERSE)[:len(text) - ANCHOR + 1]
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    # Smallest of REACH + 1 places in a row, the leftmost if equal, from minima towards both ends of blocks.
    width, places = REACH + 1, np.arange(len(hashes), dtype=np.uint64)
    keys = np.full(-(-len(hashes) // width) * width, np.iinfo(np.uint64).max)
    keys[:len(hashes)] = (hashes >> np.uint64(24) << np.uint64(24)) | places
    blocks = keys.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(blocks, axis=1).ravel()
    smallest = np.minimum(ahead[:len(text) - WINDOW + 1], behind[REACH:len(text) - WINDOW + 1 + REACH])
    return (smallest & np.uint64((1 << 24) - 1)).astype(np.int64), hashes


def parts(texts: list[bytes]) -> Iterator[list[tuple[int, int, bytes]]]:
    """Groups of (text number, start, bytes) of limited size in which every window lies exactly once."""
    group, size = [], 0
    for i, text in enumerate(texts):
        for start in range(0, len(text) - WINDOW + 1, SLICE):
            group.append((i, start, text[start:start + SLICE + WINDOW - 1]))
            size += len(group[-1][2])
            if size >= SLICE:
                yield group
                group, size = [], 0
    if group:
        yield group


def text_print(text: Column | str) -> Column:
    """The first 128 bits of the text's SHA-256, which tell rows apart whose ids repeat or are missing."""
    return F.unhex(F.substring(F.sha2(F.col(text) if isinstance(text, str) else text, 256), 1, 32))


def segments(docs: DataFrame) -> DataFrame:
    """Runs of windows with one anchor: doc_id, print (of the text), first, windows, back, anchor, whole.

    ``first`` is the start of the run, ``back`` the distance from there to the anchor and ``whole`` a hash
    of all its bytes. Texts shorter than a window have none.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            texts = text_bytes(batch["text"])
            prints = pa.array([hashlib.sha256(t).digest()[:16] for t in texts], pa.binary())
            for group in parts(texts):
                sizes = np.array([len(x[2]) for x in group])
                ends, joined = np.cumsum(sizes), b"".join(x[2] for x in group)
                place, hashes = anchors(np.frombuffer(joined, np.uint8))
                owner = np.repeat(np.arange(len(group)), sizes)[:len(place)]
                inside = np.arange(len(place)) + WINDOW <= ends[owner]
                change = np.ones(len(place), bool)
                change[1:] = (place[1:] != place[:-1]) | (owner[1:] != owner[:-1]) | (inside[1:] != inside[:-1])
                first = np.flatnonzero(change)
                count = np.diff(np.append(first, len(place)))
                first, count = first[inside[first]], count[inside[first]]
                whole = [xxhash.xxh3_64_intdigest(joined[a:b])
                         for a, b in zip(first.tolist(), (first + count + WINDOW - 1).tolist())]
                moved = np.array([x[1] for x in group]) - (ends - sizes)  # from places in the group to those in the text
                doc = np.array([x[0] for x in group])[owner[first]]
                yield pa.RecordBatch.from_arrays([
                    batch["doc_id"].take(pa.array(doc)), prints.take(pa.array(doc)), pa.array(first + moved[owner[first]]),
                    pa.array(count), pa.array(place[first] - first), pa.array(hashes[place[first]].view(np.int64)),
                    pa.array(np.array(whole, np.uint64).view(np.int64))],
                    ["doc_id", "print", "first", "windows", "back", "anchor", "whole"])

    return docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {dict(docs.dtypes)['doc_id']}, print binary, first long, windows long, back long, anchor long, whole long")


def shared_columns(texts: list[bytes], back: list[int]) -> np.ndarray:
    """For each segment (row) and distance from a window's start to the anchor: does another one have the window?

    The segments are laid under each other at their anchors. From the last column to the first, ``order``
    is the order of the suffixes that start in the column and ``common`` how much each shares with the one
    before it, up to a window's length.
    """
    count = len(texts)
    rows = np.full((count, REACH + WINDOW), END, np.uint8)
    for row, text, b in zip(rows, texts, back):
        row[REACH - b:REACH - b + len(text)] = np.frombuffer(text, np.uint8)
    columns = np.ascontiguousarray(rows.T)
    found = np.zeros((REACH + 1, count), bool)
    order, common = np.arange(count), np.zeros(count, np.uint8)
    levels = count.bit_length()
    log = np.zeros(count + 1, np.int8)
    for k in range(1, levels):
        log[1 << k:] = k
    lowest = np.empty((levels, count), np.uint8)  # of the 2**k values from each place on
    for at in range(REACH + WINDOW - 1, -1, -1):
        symbols = columns[at][order]
        by = np.argsort(symbols, kind="stable")
        lowest[0] = common
        for k in range(1, levels):
            half = 1 << (k - 1)
            lowest[k] = lowest[k - 1]
            np.minimum(lowest[k - 1][:-half], lowest[k - 1][half:], out=lowest[k][:-half])
        symbols = symbols[by]
        same = np.flatnonzero((symbols[1:] == symbols[:-1]) & (symbols[1:] != END)) + 1
        since, until = by[same - 1] + 1, by[same]
        level = log[until - since + 1]
        least = np.minimum(lowest[level, since], lowest[level, until + 1 - (1 << level.astype(int))])
        common = np.zeros(count, np.uint8)
        common[same] = np.minimum(least, WINDOW - 1) + 1
        order = order[by]
        if at <= REACH:
            full = common == WINDOW
            full[:-1] |= full[1:]
            found[REACH - at, order] = full
    return found.T


def sorted_unit(unit: pa.Table) -> pa.Table:
    """Runs of repeated windows in the segments of one work unit that occur once as a whole."""
    back, windows = unit["back"].to_numpy(), unit["windows"].to_numpy()
    found = shared_columns(unit["body"].to_pylist(), back.tolist())
    # Along a segment the distance to the anchor falls from ``back``.
    along = np.zeros((len(back), REACH + 3), np.int8)
    along[:, 1:-1] = found[:, ::-1]
    change = np.diff(along, axis=1)
    row, first = np.nonzero(change > 0)
    last = np.nonzero(change < 0)[1]
    alone = unit["alone"].to_numpy(zero_copy_only=False)[row]
    row, first, last = row[alone], first[alone], last[alone]
    start = unit["first"].to_numpy()[row] + first - (REACH - back[row])
    return pa.table({"doc_id": unit["doc_id"].take(pa.array(row)), "print": unit["print"].take(pa.array(row)),
                     "first": pa.array(start), "last": pa.array(start + last - first - 1 + WINDOW)})


def repeated_spans(docs: DataFrame, wide: int = WIDE, unit: int = UNIT) -> tuple[DataFrame, DataFrame]:
    """The texts with anchors that occur twice (doc_id, print, text), and ranges of repeated bytes in them.

    The ranges (doc_id, print, first, last + 1) may overlap. Rows with equal doc_id and text are one key here,
    but count as different places.
    """
    kind = dict(docs.dtypes)["doc_id"]
    key = ["doc_id", "print"]
    found = segments(docs)
    twice = store(found.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor"), "repeated-anchors")
    found = store(found.join(twice, "anchor"), "segments")
    wholes = found.groupBy("anchor", "whole").agg(F.count("*").alias("n"), F.min(F.struct(
        F.col("doc_id").isNull().alias("none"), "doc_id", "print", "first", "windows", "back")).alias("at"))
    wholes = store(wholes, "distinct-segments")
    several = store(wholes.groupBy("anchor").agg(F.count("*").alias("kinds"), F.min("n").alias("least"))
                    .where("kinds > 1 AND least = 1"), "anchors-to-sort")
    sure = found.join(wholes.where("n > 1").select("anchor", "whole"), ["anchor", "whole"]).select(
        *key, "first", (F.col("first") + F.col("windows") + WINDOW - 1).alias("last"))

    # Fetch the texts once, and cut the segments to be sorted out of them.
    wanted = wholes.join(several, "anchor").groupBy("at.doc_id", "at.print").agg(F.collect_list(F.struct(
        "at.first", "at.windows", "at.back", "anchor", (F.col("n") == 1).alias("alone"), (F.col("kinds") > wide).alias("wide"))).alias("cuts"))
    wanted = found.select(*key).distinct().join(
        wanted.select(F.col("doc_id").alias("_id"), F.col("print").alias("_print"), "cuts"),
        F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("print") == F.col("_print")), "left").select(
        F.col("doc_id").alias("_id"), F.col("print").alias("_print"), "cuts")
    texts = docs.select("doc_id", "text", text_print("text").alias("print")).where("text IS NOT NULL")
    texts = store(texts.join(wanted, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("print") == F.col("_print"))).drop("_id", "_print"),
                  "texts-with-repeats")

    cuts = store(cut_out(texts.where("cuts IS NOT NULL")), "segments-to-sort")
    units = 1 + cuts.count() // unit
    spans = f"doc_id {kind}, print binary, first long, last long"
    narrow = cuts.where("NOT wide").groupBy(F.pmod("anchor", F.lit(units))).applyInArrow(sorted_unit, spans)
    windows = hash_windows(cuts.where("wide"))
    repeats = windows.groupBy("digest").agg(F.count("*").alias("n")).where("n > 1")
    by_hash = windows.where("alone").join(repeats, "digest").select(*key, "first", (F.col("first") + WINDOW).alias("last"))
    return texts.drop("cuts"), sure.union(narrow).union(by_hash)


def cut_out(texts: DataFrame) -> DataFrame:
    """One row per entry of ``cuts``, with the bytes of the segment as ``body``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE):
            cuts = batch["cuts"].flatten()
            row = np.repeat(np.arange(len(batch)), batch["cuts"].value_lengths().to_numpy())
            fields = {f.name: cuts.field(f.name) for f in cuts.type}
            first = fields["first"].to_numpy()
            last = first + fields["windows"].to_numpy() + WINDOW - 1
            content = text_bytes(batch["text"])
            body = [content[i][a:b] for i, a, b in zip(row.tolist(), first.tolist(), last.tolist())]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"].take(pa.array(row)), "print": batch["print"].take(pa.array(row)),
                **fields, "body": pa.array(body, pa.binary())})

    kind = dict(texts.dtypes)["doc_id"]
    return texts.select("doc_id", "print", "text", "cuts").mapInArrow(
        cut, f"doc_id {kind}, print binary, first long, windows long, back long, anchor long, alone boolean, wide boolean, body binary")


def hash_windows(cuts: DataFrame) -> DataFrame:
    """One row per window of the segments: doc_id, print, first, alone, digest."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            count = batch["windows"].to_numpy()
            row = np.repeat(np.arange(len(count)), count)
            within = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
            bodies = batch["body"].to_pylist()
            digests = [xxhash.xxh3_128_digest(bodies[i][k:k + WINDOW]) for i, k in zip(row.tolist(), within.tolist())]
            yield pa.RecordBatch.from_pydict({
                **{name: batch[name].take(pa.array(row)) for name in ("doc_id", "print", "alone")},
                "first": pa.array(batch["first"].to_numpy()[row] + within), "digest": pa.array(digests, pa.binary())})

    kind = dict(cuts.dtypes)["doc_id"]
    return cuts.mapInArrow(hashed, f"doc_id {kind}, print binary, alone boolean, first long, digest binary")


def remove_repeats(docs: DataFrame, wide: int = WIDE, unit: int = UNIT) -> DataFrame:
    """Per row of ``docs``: doc_id, n_bytes, n_removed, spans (first, last + 1) and the sha256 of what is left.

    Places are judged on the input, not on what is left. Null counts as the empty text. All copies of a
    repeated string are removed, the first one too.
    """
    texts, found = repeated_spans(docs, wide, unit)
    kind = dict(docs.dtypes)["doc_id"]
    found = found.groupBy("doc_id", "print").agg(F.collect_set(F.struct("first", "last")).alias("ranges")).select(
        F.col("doc_id").alias("_id"), F.col("print").alias("_print"), "ranges")

    def removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            spans, digests = [], []
            for text, ranges in zip(text_bytes(batch["text"]), batch["ranges"].to_pylist()):
                merged: list[list[int]] = []
                for a, b in sorted((r["first"], r["last"]) for r in ranges):
                    if merged and a <= merged[-1][1]:
                        merged[-1][1] = max(merged[-1][1], b)
                    else:
                        merged.append([a, b])
                ends = [0, *(x for span in merged for x in span), len(text)]
                digests.append(hashlib.sha256(b"".join(text[a:b] for a, b in zip(ends[::2], ends[1::2]))).hexdigest())
                spans.append([{"first": a, "last": b} for a, b in merged])
            yield pa.RecordBatch.from_pydict({
                "_id": batch["doc_id"], "_print": batch["print"], "spans": pa.array(spans, SPANS), "left": pa.array(digests, pa.string())})

    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("print") == F.col("_print"))
    cleaned = store(
        texts.join(found, same).select("doc_id", "print", "text", "ranges")
        .mapInArrow(removed, f"_id {kind}, _print binary, spans array<struct<first: long, last: long>>, left string")
        .dropDuplicates(["_id", "_print"]), "cleaned")
    body = F.coalesce("text", F.lit("")).cast("binary")
    return docs.select("doc_id", text_print(F.coalesce("text", F.lit(""))).alias("print"), F.octet_length(body).cast("long").alias("n_bytes"),
                       F.sha2(body, 256).alias("whole")).join(cleaned, same, "left").select(
        "doc_id", "n_bytes",
        F.aggregate(F.coalesce("spans", F.array().cast(cleaned.schema["spans"].dataType)), F.lit(0).cast("long"),
                    lambda n, s: n + s["last"] - s["first"]).alias("n_removed"),
        "spans", F.coalesce("left", "whole").alias("kept_sha256"))


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document how many bytes repeated passages take, in how many spans, and a digest of the rest."""
    return remove_repeats(read(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", F.coalesce(F.size("spans"), F.lit(0)).cast("long").alias("n_spans"), "kept_sha256")
