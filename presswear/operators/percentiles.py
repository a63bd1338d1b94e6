"""Exact percentiles of columns of any size.

A percentile is the value at a known place in the sorted column. Values are counted first, and the
counts are cut into blocks that follow the order of the values. The sizes of the blocks tell in which
one each wanted place lies, and only those blocks are sorted. So no task holds a whole column, and a
group with most of the rows is spread like any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _block(value: Column) -> Column:
    """A number that never falls as the value rises; a block spans about 1.5 percent of its values."""
    size = F.floor(F.lit(64) * F.log1p(F.abs(value) * F.lit(1e6)))
    return F.when(F.isnan(value), F.lit(1 << 40)).when(value < 0, -size).otherwise(size)


def exact_percentiles(df: DataFrame, values: dict[str, Column], shares: list[float], by: list[str] | None = None) -> DataFrame:
    """One row per group with an array of the percentiles at ``shares`` for each of ``values``.

    Places between two values are interpolated, at share x (count - 1). Nulls don't count; a column
    without any value gives null. Groups without any value at all, or with a null key, have no row.
    """
    by = by or []
    keys = [*by, "__measure"]
    each = F.array(*[F.struct(F.lit(i).alias("__measure"), c.cast("double").alias("__value"))
                     for i, c in enumerate(values.values())])
    counts = (df.select(*by, F.inline(each)).where("__value IS NOT NULL")
              .groupBy(*keys, "__value").agg(F.count(F.lit(1)).alias("__n"))
              .withColumn("__block", _block(F.col("__value"))))

    # Where each place lies.
    group = Window.partitionBy(*keys)
    blocks = counts.groupBy(*keys, "__block").agg(F.sum("__n").alias("__size")).select(
        *keys, "__block", "__size", F.sum("__size").over(group.orderBy("__block")).alias("__upto"),
        (F.sum("__size").over(group) - 1).alias("__last"))
    places = F.array(*[F.struct(F.lit(k).alias("which"), (F.lit(float(p)) * F.col("__last")).alias("place"))
                       for k, p in enumerate(shares)])
    around = F.array_distinct(F.array(F.floor("p.place"), F.ceil("p.place")))
    wanted = (blocks.withColumn("p", F.explode(places)).withColumn("rank", F.explode(around))
              .where("rank < __upto AND rank >= __upto - __size")
              .groupBy(*keys, "__block", (F.col("__upto") - F.col("__size")).alias("__before"))
              .agg(F.collect_list(F.struct("p.which", "p.place", "rank")).alias("__wanted")))

    # The values there.
    inside = Window.partitionBy(*keys, "__block").orderBy("__value")
    upto = F.col("__upto")
    found = (counts.join(wanted, [*keys, "__block"])
             .withColumn("__upto", F.col("__before") + F.sum("__n").over(inside))
             .select(*keys, "__value", F.explode(F.filter(
                 "__wanted", lambda w: (w["rank"] < upto) & (w["rank"] >= upto - F.col("__n")))).alias("w"))
             .groupBy(*keys, "w.which", "w.place").agg(F.min("__value").alias("low"), F.max("__value").alias("high")))
    between = (F.ceil("place") - F.col("place")) * F.col("low") + (F.col("place") - F.floor("place")) * F.col("high")
    found = found.withColumn("at", F.when(F.col("low") == F.col("high"), F.col("low")).otherwise(between))

    def listed(measure: int) -> Column:
        at = [F.max(F.when((F.col("__measure") == measure) & (F.col("which") == k), F.col("at"))) for k in range(len(shares))]
        return F.when(at[0].isNotNull(), F.array(*at))

    return found.groupBy(*by).agg(*[listed(i).alias(name) for i, name in enumerate(values)])
