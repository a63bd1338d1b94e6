"""Exact percentiles against Spark's own, which hold all values of a group in one task."""

from pyspark.sql import functions as F

from presswear.operators.percentiles import exact_percentiles

SHARES = [0.0, 0.25, 0.5, 0.66, 1.0]


def test_percentiles_with_a_busy_group_and_ties(spark):
    draw = F.pmod(F.xxhash64("id"), F.lit(100_000))
    rows = spark.range(30_000).select(
        F.when(F.col("id") % 10 < 7, "RX-1").otherwise(F.concat(F.lit("RX-"), F.col("id") % 97)).alias("equipment"),
        ((draw - 50_000) / 1000).alias("a"), F.when(F.col("id") % 3 > 0, draw % 5).alias("ties"),
        F.when(F.col("id") % 10 == 9, draw * 1e-9).alias("some"), F.lit(None).cast("double").alias("none")).cache()
    names = ["a", "ties", "some", "none"]
    for by in ([], ["equipment"]):
        got = exact_percentiles(rows, {c: F.col(c) for c in names}, SHARES, by).select(*by, *names)
        want = rows.groupBy(*by).agg(*[F.percentile(c, SHARES).alias(c) for c in names])
        assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


def test_percentiles_without_rows(spark):
    empty = spark.createDataFrame([], "equipment string, a double")
    assert exact_percentiles(empty, {"a": F.col("a")}, SHARES).collect()[0]["a"] is None
    assert exact_percentiles(empty, {"a": F.col("a")}, SHARES, ["equipment"]).count() == 0
