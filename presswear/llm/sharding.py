"""Two-pass external shuffle of a table into shards of equal row counts, in DataFrame operations only.

The first pass scatters the records over buckets that fit into memory, by a seeded hash of their
place in the table. The second pass brings each bucket together, shuffles it (``shuffle`` is a
Fisher-Yates shuffle) and lays the buckets end to end. Every order of the rows is equally likely
up to the quality of the hash, and no step holds more than one bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from presswear.llm.text import read, store

BUCKET_BYTES = 16 << 20


def global_shuffle(docs: DataFrame, seed: int = 20, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """All rows as a struct ``record`` with their ``position`` (long, gapless from 0) in a random order.

    Rows may repeat, be null in any column or hold texts longer than a bucket: such a text makes its
    bucket larger by itself. An empty table gives an empty result.
    """
    size = sum((F.coalesce(F.octet_length(c), F.lit(0)) for c, kind in docs.dtypes if kind in ("string", "binary")),
               F.lit(64))
    total = docs.agg(F.sum(size)).first()[0] or 0
    buckets = 1 + total // bucket_bytes
    # Stored once, so that counting and shuffling see the same buckets.
    ordinal = F.monotonically_increasing_id()
    scattered = store(
        docs.select(F.struct(*docs.columns).alias("record"), ordinal.alias("ordinal"))
        .withColumn("bucket", F.pmod(F.xxhash64(F.lit(seed), "ordinal"), F.lit(buckets))),
        "scattered")
    # One row per bucket: some thousands per terabyte.
    ahead = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = scattered.groupBy("bucket").agg(F.count("*").alias("n")).select(
        "bucket", F.coalesce(F.sum("n").over(ahead), F.lit(0)).alias("start"))
    in_place = F.array_sort("rows", lambda a, b: F.when(a.ordinal < b.ordinal, -1).otherwise(1))
    shuffled = (
        scattered.groupBy("bucket").agg(F.collect_list(F.struct("ordinal", "record")).alias("rows"))
        .sortWithinPartitions("bucket")
        .select("bucket", F.posexplode(F.shuffle(in_place, F.lit(seed))).alias("at", "row")))
    return shuffled.join(starts, "bucket").select(
        F.col("row.record").alias("record"), (F.col("start") + F.col("at")).alias("position"))


def assign_shards(docs: DataFrame, shards: int, seed: int = 20, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Each record with its ``shard`` (int) and ``slot`` (long, gapless from 0) in a random global order.

    Shard sizes differ by one row at most; with fewer rows than shards, some shards stay empty.
    """
    rows = docs.count()
    placed = global_shuffle(docs, seed, bucket_bytes)
    n, k = F.lit(max(rows, 1)), F.lit(shards)
    shard = F.expr(f"position * {shards} div {max(rows, 1)}")
    return placed.withColumn("shard", shard.cast("int")).withColumn(
        "slot", F.col("position") - F.floor((F.col("shard") * n + k - 1) / k)).drop("position")


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write the records of ``assign_shards`` into one folder per shard, each file in slot order."""
    assigned.select("record.*", F.col("shard").alias("_shard"), F.col("slot").alias("_slot")).sortWithinPartitions(
        "_shard", "_slot").drop("_slot").write.partitionBy("_shard").parquet(path)


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place all documents into 40 shards of equal row counts and list where each one went."""
    text = F.coalesce(F.col("record.text"), F.lit(""))
    return assign_shards(read(spark, data_dir, "documents"), 40).select(
        F.col("record.doc_id").alias("doc_id"),
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
