"""Continuous ingest of production booking files.

Files landing in a folder are read as a stream (no watermark: a booking delivered months late
is still taken). Each micro-batch stores the rows not stored before, partitioned by machine,
as one idempotent batch folder and logs its counts; the checkpoint records progress only
after that. The booking table is the keep-first view over everything stored, so it equals
the batch ingest of all files that have arrived, whatever order they came in.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from presswear.functions.columns import clean_id
from presswear.operators.cleaning import conform_bookings, ingest_production
from presswear.sources import storage
from presswear.sources.tables import SCHEMAS
from presswear.streaming.batches import batch_path, read_batches, store_batch

LOG_SCHEMA = "batch_id bigint, rows bigint, distinct_rows bigint, new_rows bigint, repeated_rows bigint, quarantined bigint"


def _store_dir(store: str) -> str:
    return os.path.join(store, "rows")


def _log_dir(store: str) -> str:
    return os.path.join(store, "log")


def stored_raw(spark: SparkSession, store: str, machines: list[str | None] | None = None,
               leave_out: int | None = None) -> DataFrame | None:
    """The raw booking rows stored so far, of some machines only and without one batch if asked for."""
    schema = T.StructType(list(SCHEMAS["production"].fields)).add("equipment", "string").add("batch", "long")
    df = read_batches(spark, _store_dir(store), schema, leave_out=leave_out)
    if df is not None and machines is not None:  # on the partition column, so other machines' files are not read
        df = df.where(F.col("equipment").isin([m for m in machines if m]) | F.col("equipment").isNull())
    return None if df is None else df.drop("equipment", "batch")


def current_bookings(spark: SparkSession, store: str) -> DataFrame:
    """The unified booking table over all stored rows (same rules as the batch ingest)."""
    raw = stored_raw(spark, store)
    if raw is None:
        raw = spark.createDataFrame([], SCHEMAS["production"])
    return ingest_production(raw)


def batch_log(spark: SparkSession, store: str) -> DataFrame:
    """Per micro-batch: rows received, distinct, new to the store, repeated and quarantined."""
    df = read_batches(spark, _log_dir(store))
    return df.drop("batch") if df is not None else spark.createDataFrame([], LOG_SCHEMA)


def process_batch(batch: DataFrame, batch_id: int, store: str) -> None:
    """Store one micro-batch idempotently and log its counts."""
    spark = batch.sparkSession
    if storage.exists(spark, batch_path(_log_dir(store), batch_id)):
        return
    cols = list(SCHEMAS["production"].fieldNames())
    rows = batch.select(*cols)
    distinct = rows.dropDuplicates(cols).withColumn("equipment", clean_id("resource")).cache()
    conformed = conform_bookings(distinct)
    quarantined = conformed.where(F.col("equipment").isNull() | F.col("prod_date").isNull()).count()
    # Of the machines in the batch; without this batch, which a run that stopped here may have stored.
    machines = [r[0] for r in distinct.select("equipment").distinct().collect()]
    previous = stored_raw(spark, store, machines, leave_out=batch_id)
    new = distinct
    if previous is not None:
        new = distinct.join(previous, [distinct[c].eqNullSafe(previous[c]) for c in cols], "left_anti")
    n_rows, n_distinct, new_rows = rows.count(), distinct.count(), new.count()
    store_batch(new, _store_dir(store), batch_id, partition_by=["equipment"])
    log = spark.createDataFrame([(batch_id, n_rows, n_distinct, new_rows, n_rows - n_distinct, quarantined)], LOG_SCHEMA)
    store_batch(log.coalesce(1), _log_dir(store), batch_id)
    distinct.unpersist()


def start_ingest(spark: SparkSession, landing: str, store: str, checkpoint: str, archive: str | None = None,
                 available_now: bool = True, max_files_per_trigger: int = 8,
                 processing_time: str = "300 seconds") -> StreamingQuery:
    """Start the ingest stream over parquet booking files landing in ``landing``.

    ``available_now`` processes what has landed and stops (a scheduled run); otherwise the
    stream polls every ``processing_time``. With ``archive`` set, processed files are moved
    there by the file source.
    """
    reader = (spark.readStream.format("parquet").schema(SCHEMAS["production"])
              .option("maxFilesPerTrigger", max_files_per_trigger))
    if archive:
        reader = reader.option("cleanSource", "archive").option("sourceArchiveDir", archive)
    stream = reader.load(landing)
    writer = (stream.writeStream.foreachBatch(lambda df, bid: process_batch(df, bid, store))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()
