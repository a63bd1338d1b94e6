"""Small file operations on any file system that Spark can reach: local folders, HDFS, object stores.

Paths may be plain or URIs. Every error reaches the caller; nothing is taken for "already there".
"""

from __future__ import annotations

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _open(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()), where


def exists(spark: SparkSession, path: str) -> bool:
    files, where = _open(spark, path)
    return files.exists(where)


def names(spark: SparkSession, folder: str) -> list[str]:
    """Names in a folder in order; none if there is no such folder."""
    files, where = _open(spark, folder)
    return sorted(s.getPath().getName() for s in files.listStatus(where)) if files.exists(where) else []


def stamp(spark: SparkSession, path: str) -> str:
    """Total size and newest modification time of a file or of the files in a folder."""
    files, where = _open(spark, path)
    found = list(files.listStatus(where))
    return f"{sum(s.getLen() for s in found)}:{max((s.getModificationTime() for s in found), default=0)}"


def publish(spark: SparkSession, written: str, final: str) -> bool:
    """Move a completely written folder to its final name; False if that name is already taken."""
    files, source = _open(spark, written)
    target = spark._jvm.org.apache.hadoop.fs.Path(final)
    if files.exists(target):
        return False
    files.mkdirs(target.getParent())
    if not files.rename(source, target):
        raise OSError(f"{written} could not be moved to {final}")
    return True


def remove(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller has made itself, with all files in it."""
    files, where = _open(spark, path)
    files.delete(where, True)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small new file."""
    files, where = _open(spark, path)
    out = files.create(where, False)
    try:
        out.write(bytearray(text.encode()))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    return "\n".join(r[0] for r in spark.read.text(path, wholetext=True).collect())
