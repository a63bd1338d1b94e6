"""Categories as 0/1 indicators and back, however many values a column has.

The values of each column are numbered in a table of levels. An encoded column is a sparse row of
indicators: how many there are and which of them are 1. Decoding joins the levels back by position.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

OTHER = "other"


def category_levels(df: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct non-null values of each column with their position from 0: column, value, position, levels."""
    values = reduce(DataFrame.union, [df.select(F.lit(c).alias("column"), F.col(c).alias("value")).distinct() for c in columns])
    by_column = Window.partitionBy("column")
    return values.where("value IS NOT NULL").select(
        "column", "value", (F.row_number().over(by_column.orderBy("value")) - 1).alias("position"),
        F.count("*").over(by_column).cast("int").alias("levels"))


def encode_categories(df: DataFrame, columns: list[str], levels: DataFrame) -> DataFrame:
    """Each column replaced by its indicators (size, ones); a null or unknown value has none that is 1."""
    for c in columns:
        own = levels.where(F.col("column") == c).select(F.col("value").alias(c), "position", "levels")
        ones = F.when(F.col("position").isNotNull(), F.array("position")).otherwise(F.array().cast("array<int>"))
        df = df.join(own, c, "left").withColumn(c, F.struct(F.coalesce("levels", F.lit(0)).alias("size"), ones.alias("ones"))).drop(
            "position", "levels")
    return df


def recover_categories(encoded: DataFrame, columns: list[str], levels: DataFrame, other: str = OTHER) -> DataFrame:
    """The value whose indicator is 1 in place of each encoded column, exactly as it was, or ``other``."""
    for c in columns:
        own = levels.where(F.col("column") == c).select("position", "value")
        encoded = encoded.withColumn("position", F.get(F.col(c)["ones"], F.lit(0))).join(own, "position", "left").withColumn(
            c, F.coalesce("value", F.lit(other))).drop("position", "value")
    return encoded
