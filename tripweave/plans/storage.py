"""Where the curation job keeps its tables, and small file-system helpers.

Tables are Parquet folders under a warehouse root. The root must be visible to
every executor (HDFS, object store, shared mount); by default it is taken from
the session's ``spark.checkpoint.dir`` setting, the folder a cluster names for
durable intermediate data. File-system calls go through Hadoop's FileSystem of
the session, so the same code works on any store Spark can write to.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

READ_BYTES = 32 << 20
OPEN_FILES = 100


class StorageError(RuntimeError):
    """No shared folder is configured for the job's tables."""


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for durable job data (``spark.checkpoint.dir``)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise StorageError(
            "set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a folder "
            "shared by all executors; the curation tables are written below it"
        )
    return root.rstrip("/")


@contextmanager
def small_reads(spark: SparkSession) -> Iterator[None]:
    """Let tasks read at most ``READ_BYTES`` of files, or less if the session says so.

    For writes that sort or group what a task reads. A trip takes about 8 bytes in a
    Parquet file and over 100 in memory, so Spark's 128 MB would be some 2 GB there.
    """
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    size = spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(before)
    spark.conf.set(setting, str(min(size, READ_BYTES)))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


@contextmanager
def open_files(spark: SparkSession, count: int = OPEN_FILES) -> Iterator[None]:
    """Let a task write to ``count`` files at once; with one at a time it first sorts all of its rows by file.

    Parquet is read by row group, so a task can get far more rows than ``small_reads`` asks for.
    Rows for files beyond ``count`` are still sorted.
    """
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(count))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def data_files(spark: SparkSession, folder: str) -> list[str]:
    """Paths of the Parquet part files directly inside ``folder``."""
    fs, p = _fs(spark, folder)
    return sorted(
        str(st.getPath().toString())
        for st in fs.listStatus(p)
        if st.isFile() and st.getPath().getName().endswith(".parquet")
    )


def remove(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller has written itself."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move ``source`` to ``target`` (same file system); fail if the move is refused."""
    fs, src = _fs(spark, source)
    dst = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(target)
    if not fs.rename(src, dst):
        raise StorageError(f"could not move {source} to {target}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write (replace) a small text file, e.g. a marker naming a finished build."""
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    if not exists(spark, path):
        return None
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")


def fresh_dir(base: str, prefix: str) -> str:
    """A new, unique folder name below ``base`` (not created)."""
    return f"{base.rstrip('/')}/{prefix}-{uuid.uuid4().hex[:12]}"
