"""Mix sources to target weights by Poisson replication.

Every document of a source is repeated a Poisson-distributed number of times whose mean is the
repetition rate that brings the source to its target share. The number comes from inverting the
distribution at a hash of the document's id and text, so a rerun repeats the same documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presswear.llm.text import read, store, uniform


def repetition_rates(docs: DataFrame, weights: dict[str, float] | None = None, flatten: float = 0.7,
                     epochs: float = 1.0) -> DataFrame:
    """One row per source: its size, target share, mean repetitions and their cumulative distribution.

    Sizes are UTF-8 bytes plus one for each document. ``weights`` gives target weights by source; a
    source it doesn't name gets none. Without it a source weighs its size to the power ``flatten``,
    which lifts small sources. A null source is a source of its own. The mixture has about
    ``epochs`` times the size of the input.
    """
    by_source = docs.groupBy("source").agg(
        F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("double").alias("size"))
    if weights is None:
        weight = F.pow("size", F.lit(flatten))
    else:
        given = F.create_map(*[x for k, v in weights.items() for x in (F.lit(k), F.lit(float(v)))])
        weight = F.coalesce(F.when(F.col("source").isNotNull(), given[F.col("source")]), F.lit(0.0))
    by_source = store(by_source.withColumn("weight", weight), "source-sizes")
    whole = by_source.agg(F.sum("size").alias("all_sizes"), F.sum("weight").alias("all_weights"))
    share = F.col("weight") / F.col("all_weights")
    rates = by_source.crossJoin(F.broadcast(whole)).select(  # one row
        "source", "size", share.alias("share"),
        F.coalesce(share * F.lit(epochs) * F.col("all_sizes") / F.col("size"), F.lit(0.0)).alias("rate"))
    return rates.withColumn("cdf", F.expr("""
        aggregate(
          sequence(1, cast(ceil(rate + 10 * sqrt(rate) + 20) as int)),
          named_struct('log_p', -rate, 'cdf', array(exp(-rate))),
          (a, k) -> named_struct(
            'log_p', a.log_p + ln(greatest(rate, 1e-300D)) - ln(k),
            'cdf', a.cdf || array(element_at(a.cdf, -1) + exp(a.log_p + ln(greatest(rate, 1e-300D)) - ln(k)))),
          a -> a.cdf)"""))


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, flatten: float = 0.7,
                epochs: float = 1.0, seed: int = 30) -> DataFrame:
    """The mixture in a random global order: each copy as a struct ``record`` with its number ``copy`` and ``rate``.

    Documents without text, source or id and those that share an id take part like any other; only rows
    equal in both id and text are repeated alike. Those that draw a count of 0 are absent from the mixture.
    An empty table gives an empty mixture.
    """
    rates = repetition_rates(docs, weights, flatten, epochs).select(F.col("source").alias("of"), "rate", "cdf")
    copies = F.size(F.filter("cdf", lambda c: c <= F.col("drawn")))
    place = F.xxhash64(F.lit(seed + 1), "record.doc_id", "record.text", "copy")
    return (
        docs.select(F.struct(*docs.columns).alias("record"), uniform(seed, F.col("doc_id"), F.col("text")).alias("drawn"))
        .join(rates, F.col("record.source").eqNullSafe(F.col("of")))
        .withColumn("copies", copies).where("copies > 0")
        .select("record", "rate", F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))
        .withColumn("place", place).repartition("place").sortWithinPartitions("place").drop("place"))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents mixed so that small sources weigh more than their size, one row per copy."""
    return mix_sources(read(spark, data_dir, "documents")).select("record.*", "copy", "rate")
