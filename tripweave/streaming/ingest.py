"""Incremental ingestion of landed files into bronze with Structured Streaming.

The stream carries the names of the files in a source's landing folder; its
checkpoint records each name once, so a stopped job resumes where it stopped and
picks up files that land later. Only names ending in '.parquet' count, so a
half-written download is taken once it is renamed. Every batch of names is then
read with one scan per physical schema and cast to the target schema, whatever
types the files carry.

A batch is written with dynamic partition overwrite into its own ``_batch``
partition, so a batch that is retried after a failure replaces its earlier
attempt instead of adding rows twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripweave.config import INGESTION_TS, SOURCE_FILE, SourceSpec
from tripweave.operators import curate
from tripweave.plans import storage
from tripweave.sources.files import footer_groups, read_drifted

DATA_SUFFIX = ".parquet"
BATCH_COL = "_batch"


def landed_names(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream of the paths of a landing folder's data files; their content is not read."""
    reader = spark.readStream.format("binaryFile").schema(
        "path string, modificationTime timestamp, length long, content binary"
    ).option("pathGlobFilter", f"*{DATA_SUFFIX}")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(folder).select("path")


def write_idempotent(batch: DataFrame, batch_id: int, path: str) -> None:
    """Replace the ``_batch = batch_id`` partition of ``path`` with ``batch``."""
    with storage.small_reads(batch.sparkSession), storage.open_files(batch.sparkSession):
        (batch.withColumn(BATCH_COL, F.lit(batch_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(BATCH_COL).parquet(path))


def bronze_stream(
    spark: SparkSession,
    spec: SourceSpec,
    folder: str,
    target: str,
    checkpoint: str,
    files_per_batch: int | None = None,
):
    """Start (and return) the stream ingesting ``folder`` into the bronze table at ``target``.

    Rows are cast to the target schema, renamed to canonical columns and
    tagged with the source; ``_ingestion_ts`` is the time of the batch that
    took the file. Runs until every present file is processed.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        paths = [r["path"] for r in batch.collect()]  # names of the batch's files, as its scans need them
        if paths:
            rows = curate.canonical(read_drifted(spark, spec, footer_groups(spark, paths)), spec, SOURCE_FILE)
            write_idempotent(rows.withColumn(INGESTION_TS, F.current_timestamp()), batch_id, target)

    return (
        landed_names(spark, folder, files_per_batch).writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_bronze_stream_table(spark: SparkSession, path: str) -> DataFrame:
    """The streamed bronze table without its batch bookkeeping column."""
    return spark.read.parquet(path).drop(BATCH_COL)
