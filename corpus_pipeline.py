"""Prepare a training corpus: drop toxic documents, near duplicates and benchmark passages, mix, shard.

``STAGES`` lists the stages in order. Each function takes the session, the documents that the stages
before it kept and the folder with the other tables (``documents``, ``labels``, ``benchmark``), and
returns documents with the same columns; the last one adds each document's shard and slot. ``run``
stores the result of every stage in the shared checkpoint folder and hands it to the next.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presswear.llm.contamination import build_index, search_index
from presswear.llm.mixing import mix_sources
from presswear.llm.near import near_duplicates
from presswear.llm.sharding import assign_shards
from presswear.llm.text import read, sift, store, store_only, unused_name
from presswear.llm.toxicity import learn_toxicity, score_toxicity

SHARDS = 40


def keyed(docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with a key, and its name, which is none of their columns'.

    The key tells rows apart whose ids repeat or are missing; rows that repeat id and text have one key.
    """
    key = unused_name(docs, "_row_key")
    return docs.withColumn(key, F.xxhash64("doc_id", "text")), key


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that the classifier scores below 0.5; those without text are not toxic."""
    model = learn_toxicity(docs, read(spark, data_dir, "labels"))
    score = unused_name(docs, "_toxicity")
    return score_toxicity(docs, model, score).where(F.col(score) < 0.5).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates, and one of rows that repeat id and text."""
    rows, key = keyed(docs)
    classes = store_only(spark, lambda: near_duplicates(rows, key).where("links > 0").groupBy(key).agg(
        (F.first("class_id") == F.col(key)).alias("stays"), F.count("*").alias("n")).where("NOT stays OR n > 1"), "near-duplicates")
    single, linked = sift(rows, classes, key)
    repeated = linked.join(classes.where("stays").select(key), key, "left_semi").dropDuplicates([key])
    return single.unionByName(linked.join(classes.select(key), key, "left_anti")).unionByName(repeated).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents without any exact passage of a benchmark item."""
    rows, key = keyed(docs)

    def contaminated() -> DataFrame:
        index = store(build_index(rows.select(F.col(key).alias("doc_id"), "text")), "postings")
        found = search_index(index, read(spark, data_dir, "benchmark")).where("size(spans) > 0")
        return found.select(F.col("doc_id").alias(key)).distinct()

    found = store_only(spark, contaminated, "contaminated")
    clean, suspect = sift(rows, found, key)
    return clean.unionByName(suspect.join(found, key, "left_anti")).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat documents so that small sources weigh more than their size."""
    return mix_sources(docs).select("record.*")


def shard(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Shuffle everything and add ``shard`` and ``slot``, which replace columns of these names."""
    return assign_shards(docs.drop("shard", "slot"), SHARDS).select("record.*", "shard", "slot")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("contamination", drop_contaminated),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = store_only(spark, partial(stage, spark, docs, data_dir), name)
    return docs
