"""Telling rows that surely have none of some keys from the others, without moving rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores ahead of it as long as the table has such a column."""
    while name.lower() in {c.lower() for c in df.columns}:
        name = f"_{name}"
    return name


def sift(rows: DataFrame, keys: DataFrame, key: str, most_bits: int = 1 << 28) -> tuple[DataFrame, DataFrame]:
    """The rows that surely have none of the ``keys`` (whole numbers) and the others, which may have one.

    Joining only the latter with the keys spares moving all rows. A bitmap of up to 64 MB tells them apart,
    with 16 bits or more for each key; where keys are too many for that, more rows count as others.
    """
    bits = 1 << 15
    while bits < min(16 * keys.count(), most_bits):
        bits *= 2
    name = unused_name(rows, "bitmap")
    place = F.pmod(F.xxhash64(key), F.lit(bits))
    maps = keys.select(place.alias("place")).groupBy(F.expr("place div 32768").alias(f"{name}_part")).agg(
        F.bitmap_construct_agg(F.col("place") % 32768).alias("bits"))
    # As an array, of which a row reads one element; reading binary data would copy all of it for each row.
    maps = maps.select(f"{name}_part", F.expr(
        "transform(sequence(1, 4096), i -> cast(conv(hex(substring(bits, i, 1)), 16, 10) AS smallint))").alias(name))
    byte = F.get(F.col(name), (place % 32768 / 8).cast("int"))
    marked = rows.join(F.broadcast(maps), F.floor(place / 32768) == F.col(f"{name}_part"), "left")
    set_there = F.coalesce(F.getbit(byte, (place % 8).cast("int")) == 1, F.lit(False))
    return marked.where(~set_there).select(rows.columns), marked.where(set_there).select(rows.columns)
