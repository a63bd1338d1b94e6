"""Exact duplicates by composable polynomial fingerprints, confirmed by comparing the texts.

A text is read as a number in base 256 and its fingerprint is that number modulo a large prime.
The fingerprint of two pieces in a row is the first one's, shifted by the length of the second,
plus the second one's. So a long text is hashed piece by piece. Texts with equal length and
fingerprint are then compared piece by piece with the text that stays.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presswear.llm.text import read, store, text_bytes

PRIME = 2**127 - 25  # not the Mersenne number below 2**127: powers of 256 would repeat early there
PIECE = 1 << 16


def piece_fingerprint(piece: bytes, prime: int = PRIME) -> tuple[int, int]:
    """Length and fingerprint of one piece."""
    return len(piece), int.from_bytes(piece, "big") % prime


def combine(first: tuple[int, int], second: tuple[int, int], prime: int = PRIME) -> tuple[int, int]:
    """Length and fingerprint of two pieces in a row; pieces may be combined in any grouping."""
    return first[0] + second[0], (first[1] * pow(256, second[0], prime) + second[1]) % prime


def fingerprint(text: bytes, prime: int = PRIME, piece: int = PIECE) -> tuple[int, int]:
    whole = (0, 0)
    for start in range(0, len(text), piece):
        whole = combine(whole, piece_fingerprint(text[start:start + piece], prime), prime)
    return whole


def fingerprints(docs: DataFrame, prime: int = PRIME, wanted: Broadcast | None = None) -> DataFrame:
    """Per row: doc_id, n_bytes, print and sha256 of the text lower-cased in A-Z.

    With a bitmap of ``wanted`` prints, only rows that may have one of them, and with their text as ``body``.
    """
    schema = f"doc_id {dict(docs.dtypes)['doc_id']}, n_bytes long, print binary, sha256 string"

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.lower() for t in text_bytes(batch["text"])]  # of bytes: A-Z only
            prints = [fingerprint(t, prime)[1].to_bytes(16, "big") for t in texts]
            if wanted:
                kept = [i for i, x in enumerate(prints) if wanted.value[int.from_bytes(x[13:], "big") >> 3] >> (x[15] & 7) & 1]
                batch, texts, prints = batch.take(pa.array(kept, pa.int32())), [texts[i] for i in kept], [prints[i] for i in kept]
            columns = {
                "doc_id": batch["doc_id"],
                "n_bytes": pa.array([len(t) for t in texts], pa.int64()),
                "print": pa.array(prints, pa.binary()),
                "sha256": pa.array([hashlib.sha256(t).hexdigest() for t in texts], pa.string()),
            }
            if wanted:
                columns["body"] = pa.array(texts, pa.binary())
            yield pa.RecordBatch.from_pydict(columns)

    return docs.select("doc_id", "text").mapInArrow(hashed, schema + ", body binary" * bool(wanted))


def print_bitmap(prints: DataFrame) -> Broadcast:
    """A bitmap of 2 MB, whatever the table's size, of the last 24 bits of the column ``print``."""
    bits = F.conv(F.hex(F.substring("print", 14, 3)), 16, 10).cast("long")
    whole = bytearray(1 << 21)
    for part, bitmap in prints.groupBy((bits / 32768).cast("int")).agg(F.bitmap_construct_agg(bits % 32768)).collect():
        whole[part * 4096:(part + 1) * 4096] = bitmap
    return prints.sparkSession.sparkContext.broadcast(bytes(whole))


def exact_duplicates(docs: DataFrame, prime: int = PRIME, piece: int = 1 << 20) -> DataFrame:
    """One row per row of ``docs``: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal if they are identical after lower-casing A-Z; null counts as the empty text. The
    row with the largest doc_id of a group stays (a null id only in a group of null ids; of repeated
    rows with that id each counts as kept). Only texts whose fingerprint occurs twice are moved.
    """
    same = ["n_bytes", "print"]
    prints = store(fingerprints(docs, prime), "fingerprints")
    suspects = store(
        prints.groupBy(same).agg(F.count("*").alias("n"), F.max(F.struct("doc_id", "sha256")).alias("first"))
        .where("n > 1"), "repeated-fingerprints")

    # Compare each suspect with the text that stays, piece by piece; the joins split a hot group.
    cut = F.expr(f"transform(sequence(0, cast(n_bytes div {piece} as int)), i -> substring(body, i * {piece} + 1, {piece}))")
    pieces = fingerprints(docs, prime, print_bitmap(suspects)).join(suspects, same).select(
        *same, "sha256", (F.struct("doc_id", "sha256").eqNullSafe(F.col("first"))).alias("stays"),
        F.posexplode(cut).alias("at", "piece"))
    pieces = store(pieces, "suspect-pieces")
    kept_pieces = pieces.where("stays").groupBy(*same, "at").agg(F.first("piece").alias("kept_piece"))
    kept_pieces = store(kept_pieces, "kept-pieces")
    differing = store(
        pieces.where("not stays").join(kept_pieces, [*same, "at"]).where("piece != kept_piece")
        .select(*same, "sha256").distinct().withColumn("apart", F.col("sha256")), "false-suspects")

    # A text that only shares the fingerprint forms a group with the texts equal to it.
    groups = prints.join(differing, [*same, "sha256"], "left").withColumn("apart", F.coalesce("apart", F.lit("")))
    sizes = store(groups.groupBy(*same, "apart").agg(F.count("*").alias("group_size"), F.max("doc_id").alias("keep_id"))
                  .where("group_size > 1"), "duplicate-groups")
    return groups.join(sizes, [*same, "apart"], "left").select(
        "doc_id", F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("doc_id") == F.col("keep_id"), F.lit(True)).alias("kept"),
        F.col("sha256").alias("text_sha256"))


def deduplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document the one that stays of those with an equal text."""
    return exact_duplicates(read(spark, data_dir, "documents"))
