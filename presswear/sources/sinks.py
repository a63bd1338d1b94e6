"""Writers: versioned table folders and the plant's CSV exports."""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from presswear.sources import storage


def write_versioned(df: DataFrame, base: str, label: str | None = None) -> str:
    """Write ``df`` as a new version folder under ``base`` and return its path.

    Versions are never overwritten: each write gets its own folder named by time and a random
    suffix, written completely before a ``_VERSION`` marker says it is ready.
    """
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    name = f"version={stamp}-{label or uuid.uuid4().hex[:8]}"
    target = os.path.join(base, name)
    df.write.mode("errorifexists").parquet(os.path.join(target, "data"))
    storage.write_text(df.sparkSession, os.path.join(target, "_VERSION"), stamp)
    return target


def export_csv(df: DataFrame, path: str, date_format: str = "dd/MM/yyyy") -> None:
    """CSV with a header, dates as ``date_format`` text and nulls as empty fields."""
    cols = [F.date_format(f.name, date_format).alias(f.name) if isinstance(f.dataType, T.DateType) else F.col(f.name)
            for f in df.schema.fields]
    (df.select(*cols).coalesce(1).write.mode("errorifexists")
     .option("header", True).option("nullValue", "").option("emptyValue", "").csv(path))


def export_json(df: DataFrame, path: str) -> None:
    """JSON Lines records."""
    df.write.mode("errorifexists").json(path)
