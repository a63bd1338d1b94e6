"""Shared pieces of the text operators: reading, storing, splitting into words, sampling training rows."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from presswear.operators.sifting import sift, unused_name
from presswear.session import checkpoint_dir
from presswear.sources import storage

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Bytes that belong to a word: digits, letters a-z and every byte of a non-ASCII character.
# A-Z become lower case, everything else becomes a space.
WORD_BYTES = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0x20
    for b in range(256)
)


_written = threading.local()  # folders that ``store`` has written inside ``store_only``


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder in the shared checkpoint location and read it back.

    Later steps then start from files that every executor can reach, whatever executors are
    lost meanwhile, and values drawn at random are fixed.
    """
    path = f"{checkpoint_dir(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    for folders in getattr(_written, "scopes", []):
        folders.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def store_only(spark: SparkSession, make: Callable[[], DataFrame], name: str) -> DataFrame:
    """Store what ``make`` returns and delete all tables that it stored on the way there."""
    if not hasattr(_written, "scopes"):
        _written.scopes = []
    folders: list[str] = []
    _written.scopes.append(folders)
    try:
        result = make()
    finally:
        _written.scopes.pop()
    result = store(result, name)
    for path in folders:
        storage.remove(spark, path)
    return result


def words(text: bytes) -> list[bytes]:
    """Lower-cased (A-Z only) runs of digits, letters and non-ASCII characters of a UTF-8 text."""
    return text.translate(WORD_BYTES).split()


def text_bytes(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of a string column, with null as the empty text."""
    return [b or b"" for b in column.cast(pa.large_binary() if pa.types.is_large_string(column.type)
                                          else pa.binary()).to_pylist()]


def slices(batches: Iterator[pa.RecordBatch], column: str, most: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``most`` bytes of text, or one longer text."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_pylist()
        start = total = 0
        for i, size in enumerate(sizes):
            if total and total + size > most:
                yield batch.slice(start, i - start)
                start, total = i, 0
            total += size
        if start < len(sizes):
            yield batch.slice(start)
    pa.default_memory_pool().release_unused()  # the worker lives on, and with it what the pool holds


def uniform(seed: int, *cols: Column) -> Column:
    """A number in [0, 1) drawn by hashing the columns with a seed."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *cols), 11) * F.lit(2.0 ** -53)


def fold(doc_id: Column, parts: int) -> Column:
    """Which of ``parts`` folds a document is in: the CRC-32 of its id as text, modulo ``parts``."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(parts)), F.lit(0)).cast("int")


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_label: int, seed: int) -> list[tuple[str, object]]:
    """About ``per_label`` (text, label) rows of each value of ``label``, drawn by a hash of the id.

    ``labels`` holds doc_id and the label. Rows without a text or label are left out. However large the
    tables are, at most 1.5 times ``per_label`` rows of each value come to the driver.
    """
    labels = labels.select("doc_id", label).where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
    counts = {r[0]: r[1] for r in labels.groupBy(label).count().collect()}
    if not counts:
        return []
    share = F.create_map(*[x for k, n in counts.items() for x in (F.lit(k), F.lit(1.2 * per_label / n))])
    most = int(1.5 * per_label) * len(counts)
    drawn = labels.where(uniform(seed, F.col("doc_id")) < share[F.col(label)]).limit(most)
    texts = docs.select("doc_id", "text").where("text IS NOT NULL")
    rows = texts.join(F.broadcast(drawn), "doc_id").limit(most).select("doc_id", "text", label).collect()
    return [(r[1], r[2]) for r in sorted(rows)]
