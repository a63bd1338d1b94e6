"""How filters interact: what each step of a filter chain removes, for every order of the filters.

A document is reduced to a mask of the filters that it fails. In a chain, the first filter of the mask
removes it. All orders that start with the same filters lie side by side in lexicographic order, so a
mask is removed by a given start of the chain in one interval of ranks (a permutation's rank is given by
its Lehmer code). Counts are added where such an interval starts, taken off where it ends, and a running
sum over the ranks gives the figures of every order without trying any order on any document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations
from math import factorial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from presswear.llm.text import UPPER, read, slices, store, text_bytes

FILTERS = "ABCDE"
SYMBOLS = b"#$%&*|"
CONTINUATION = bytes(range(0x80, 0xC0))  # all bytes of a UTF-8 character but the first


def failures(text: bytes) -> int:
    """Mask of the filters A to D that a text fails: length, repetition, capitals, symbols."""
    words = text.split()  # of bytes: at ASCII white space only
    too_short = len(words) < 200
    repetitive = 100 * len(set(words)) < 50 * len(words)
    code_points = len(text.translate(None, CONTINUATION))
    shouting = 100 * (len(text) - len(text.translate(None, UPPER.encode()))) > 2 * code_points
    symbols = len(text.translate(None, SYMBOLS)) < len(text)
    return too_short | repetitive << 1 | shouting << 2 | symbols << 3


def judge(docs: DataFrame) -> DataFrame:
    """doc_id, source, digest of the text and mask of the filters A to D that it fails, per document."""
    kinds = dict(docs.dtypes)

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            texts = text_bytes(batch["text"])
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "source": batch["source"],
                "digest": pa.array([hashlib.sha256(t).digest() for t in texts], pa.binary()),
                "mask": pa.array([failures(t) for t in texts], pa.int32())})

    return docs.select("doc_id", "source", "text").mapInArrow(
        judged, f"doc_id {kinds['doc_id']}, source {kinds['source']}, digest binary, mask int")


def count_masks(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents by ``part`` (their source) and mask of failed filters: n, and of these the good and the toxic.

    Filter E fails where a document with a smaller id has the same text; a null id is neither smaller nor
    larger than any. Null texts and sources are empty ones. Of repeated labels the highest values count.
    """
    judged = store(judge(docs), "failed-filters")
    first = judged.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    marks = labels.groupBy("doc_id").agg((F.max("quality") == 1).alias("good"), (F.max("toxic") == 1).alias("toxic"))
    copied = F.coalesce(F.col("doc_id") > F.col("first"), F.lit(False)).cast("int")
    return judged.join(first.drop("n"), "digest", "left").join(marks, "doc_id", "left").groupBy(
        F.coalesce("source", F.lit("")).alias("part"), (F.col("mask") + 16 * copied).alias("mask")).agg(
        F.count("*").alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))


def intervals(filters: str = FILTERS) -> list[tuple[int, int, int, int, int, int]]:
    """What happens to each mask in which orders: mask, step, first rank, last rank + 1, removed, redundant.

    ``removed`` is 1 where the filter of this step is the first that the mask fails, ``redundant`` where it
    fails an earlier one too. Steps that leave the mask alone have no interval.
    """
    out = []
    for step in range(1, len(filters) + 1):
        width = factorial(len(filters) - step)  # orders that share their first ``step`` filters
        for i, start in enumerate(permutations(range(len(filters)), step)):
            for mask in range(1 << len(filters)):
                failed = [mask >> f & 1 for f in start]
                if failed[-1]:
                    removed = not any(failed[:-1])
                    out.append((mask, step, i * width, (i + 1) * width, int(removed), int(not removed)))
    return out


def audit_filters(masks: DataFrame, filters: str = FILTERS) -> DataFrame:
    """One row per part, order of the filters and step, from the counts of ``count_masks``.

    kept, removed and redundant (failing, but removed earlier) are documents after or at this step;
    unique_fails fail no other filter; good_lost and toxic_lost are those removed here with such a label;
    shapley sums what this step's filter removes over all orders.
    """
    spark, last = masks.sparkSession, factorial(len(filters))
    masks = store(masks, "mask-counts")
    spans = spark.createDataFrame(intervals(filters), "mask int, step int, first int, end int, removed int, redundant int")
    orders = spark.createDataFrame(
        [(rank, "".join(order), k + 1, name, 1 << filters.index(name)) for rank, order in enumerate(permutations(filters))
         for k, name in enumerate(order)], "rank int, filter_order string, step int, filter string, bit int")

    # Difference arrays: what starts at a rank is added there and taken off where it ends.
    def change(count: str, kind: str) -> Column:
        return F.sum(F.col(count) * F.col(kind) * F.col("edge.sign"))

    edges = F.array(F.struct(F.col("first").alias("rank"), F.lit(1).alias("sign")), F.struct(F.col("end").alias("rank"), F.lit(-1).alias("sign")))
    changes = masks.join(F.broadcast(spans), "mask").withColumn("edge", F.explode(edges)).groupBy(
        "part", "step", F.col("edge.rank").alias("rank")).agg(
        change("n", "removed").alias("removed"), change("n", "redundant").alias("redundant"),
        change("good", "removed").alias("good_lost"), change("toxic", "removed").alias("toxic_lost"))
    parts = masks.groupBy("part").agg(F.sum("n").alias("documents"), F.map_from_entries(F.collect_list(F.struct("mask", "n"))).alias("of_mask"))
    grid = parts.withColumn("order", F.explode(F.array(*[F.lit(r) for r in range(last)]))).join(
        F.broadcast(orders), F.col("order") == F.col("rank")).drop("order")
    so_far = Window.partitionBy("part", "step").orderBy("rank")
    figures = grid.join(changes, ["part", "step", "rank"], "left").select(
        "part", "filter_order", "step", "rank", "filter", "documents",
        F.coalesce(F.col("of_mask")[F.col("bit")], F.lit(0)).alias("unique_fails"),
        *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in ("removed", "redundant", "good_lost", "toxic_lost")])
    chain = Window.partitionBy("part", "rank").orderBy("step")
    return figures.select(
        "part", "filter_order", "step", (F.col("documents") - F.sum("removed").over(chain)).alias("kept"), "removed", "redundant",
        "unique_fails", "good_lost", "toxic_lost", F.sum("removed").over(Window.partitionBy("part", "filter")).alias("shapley"))


def audit_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five quality filters remove from each source in each of their 120 orders."""
    return audit_filters(count_masks(read(spark, data_dir, "documents"), read(spark, data_dir, "labels")))
