"""Typed readers for the raw input tables.

Each table is read with an explicit schema so a missing or renamed column fails at
read time instead of silently changing a result downstream.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_MODEL_METRICS = T.StructType([
    T.StructField("mse", T.DoubleType()),
    T.StructField("r2", T.DoubleType()),
    T.StructField("accuracy", T.DoubleType()),
])

_STEP = T.StructType([
    T.StructField("timestamp", T.StringType()),
    T.StructField("models", T.MapType(T.StringType(), _MODEL_METRICS)),
    T.StructField("best_model", T.StringType()),
    T.StructField("best_mse", T.DoubleType()),
    T.StructField("best_r2", T.DoubleType()),
])

SCHEMAS: dict[str, T.StructType] = {
    # one booking per row, as the ingest jobs receive them from the three file families
    "production": T.StructType([
        T.StructField("source_file", T.StringType()),
        T.StructField("row_in_file", T.LongType()),
        T.StructField("source_kind", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("prod_date", T.StringType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("resource", T.StringType()),
        T.StructField("product", T.StringType()),
        T.StructField("qty_produced", T.DoubleType()),
        T.StructField("qty_scrapped", T.DoubleType()),
        T.StructField("qty_reworked", T.DoubleType()),
        T.StructField("unit_factor", T.DoubleType()),
        T.StructField("unit", T.StringType()),
        T.StructField("compound", T.StringType()),
        T.StructField("kg_per_100", T.DoubleType()),
    ]),
    # one machine line of a wear-survey workbook
    "snapshots": T.StructType(
        [
            T.StructField("source_file", T.StringType()),
            T.StructField("snapshot_ts", T.TimestampType()),
            T.StructField("row_in_sheet", T.IntegerType()),
            T.StructField("equipment", T.StringType()),
            T.StructField("last_swap", T.StringType()),
            T.StructField("prev_swap", T.StringType()),
            T.StructField("days_in_operation", T.IntegerType()),
            T.StructField("notes", T.StringType()),
        ]
        + [T.StructField(f"cyl_{p}", T.DoubleType()) for p in ("a", "b", "c", "d", "e", "max", "min")]
        + [T.StructField(f"screw_{p}", T.DoubleType()) for p in ("a", "b", "c", "d", "max", "min")]
    ),
    "preventives": T.StructType([
        T.StructField("equipment", T.StringType()),
        T.StructField("event_date", T.StringType()),
        T.StructField("request_no", T.IntegerType()),
        T.StructField("order_id", T.LongType()),
    ]),
    "equipment": T.StructType([
        T.StructField("equipment", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("gun_position", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("family", T.StringType()),
        T.StructField("build_year", T.IntegerType()),
        T.StructField("in_service", T.DateType()),
    ]),
    "swap_defaults": T.StructType([
        T.StructField("equipment", T.StringType()),
        T.StructField("swap_date", T.DateType()),
        T.StructField("interval_days", T.IntegerType()),
        T.StructField("target_date", T.DateType()),
    ]),
    "run_history": T.StructType([
        T.StructField("run_id", T.StringType()),
        T.StructField("run_ts", T.StringType()),
        T.StructField("steps", T.MapType(T.StringType(), _STEP)),
    ]),
    "file_manifest": T.StructType([
        T.StructField("scan_ts", T.TimestampType()),
        T.StructField("category", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("hash", T.StringType()),
        T.StructField("size", T.LongType()),
        T.StructField("modified", T.TimestampType()),
    ]),
    # input files as they were delivered
    "raw_files": T.StructType([
        T.StructField("path", T.StringType()),
        T.StructField("modified", T.TimestampType()),
        T.StructField("content", T.BinaryType()),
    ]),
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table from ``data_dir`` with its declared schema."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))
