"""File-stream ingestion: exactly once across restarts, late files and renamed downloads.

All trip rows below are made up for the test.
"""

import datetime as dt
import glob
import os
import tempfile

from pyspark.sql import functions as F

from tripweave.config import SourceSpec
from tripweave.streaming import ingest

YELLOW = SourceSpec("yellow", "tpep_pickup_datetime", "tpep_dropoff_datetime",
                    "/landing/yellow", "yellow_tripdata_", 2023, (1, 2, 3))
RAW = ("VendorID bigint, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
       "passenger_count double, total_amount double")


def land(spark, folder, name, month, n, passengers="double"):
    """One flat Parquet file, as a download leaves it."""
    t = dt.datetime(2023, month, 2, 8, 0)
    rows = [(1, t + dt.timedelta(minutes=i), t + dt.timedelta(minutes=i + 7), 1.0, 10.0 + i)
            for i in range(n)]
    frame = spark.createDataFrame(rows, RAW).withColumn("passenger_count", F.col("passenger_count").cast(passengers))
    work = tempfile.mkdtemp(prefix="tripweave-land-")
    frame.coalesce(1).write.parquet(f"{work}/x")
    (part,) = glob.glob(f"{work}/x/part-*.parquet")
    os.makedirs(folder, exist_ok=True)
    os.rename(part, f"{folder}/{name}")


def run_stream(spark, folder, target, checkpoint):
    ingest.bronze_stream(spark, YELLOW, folder, target, checkpoint).awaitTermination()
    return {r["_source_file"]: r["count"] for r in
            ingest.read_bronze_stream_table(spark, target).groupBy("_source_file").count().collect()}


def test_restart_takes_new_files_once(spark):
    base = tempfile.mkdtemp(prefix="tripweave-stream-")
    folder, target, ckpt = f"{base}/landing", f"{base}/bronze", f"{base}/ckpt"
    land(spark, folder, "yellow_tripdata_2023-01.parquet", 1, 3, "bigint")
    land(spark, folder, "yellow_tripdata_2023-02.parquet", 2, 2)
    assert run_stream(spark, folder, target, ckpt) == {
        "yellow_tripdata_2023-01.parquet": 3, "yellow_tripdata_2023-02.parquet": 2}
    # a later file, and a half-written download that must be skipped for now
    land(spark, folder, "yellow_tripdata_2023-03.parquet", 3, 4)
    land(spark, folder, "yellow_tripdata_2023-04.parquet.tmp", 4, 5)
    assert run_stream(spark, folder, target, ckpt) == {
        "yellow_tripdata_2023-01.parquet": 3, "yellow_tripdata_2023-02.parquet": 2,
        "yellow_tripdata_2023-03.parquet": 4}
    # restarting with nothing new changes nothing
    assert run_stream(spark, folder, target, ckpt)["yellow_tripdata_2023-03.parquet"] == 4
    # the download completes: renamed to its final name, it is read once
    os.rename(f"{folder}/yellow_tripdata_2023-04.parquet.tmp",
              f"{folder}/yellow_tripdata_2023-04.parquet")
    got = run_stream(spark, folder, target, ckpt)
    assert got["yellow_tripdata_2023-04.parquet"] == 5 and sum(got.values()) == 14


def test_retried_batch_replaces_its_partition(spark):
    base = tempfile.mkdtemp(prefix="tripweave-idem-")
    df = spark.range(3).withColumn("x", F.lit(1))
    ingest.write_idempotent(df, 7, f"{base}/t")
    ingest.write_idempotent(df, 7, f"{base}/t")
    ingest.write_idempotent(df, 8, f"{base}/t")
    assert spark.read.parquet(f"{base}/t").count() == 6
