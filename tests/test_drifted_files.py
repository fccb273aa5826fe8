"""Landed files of two physical schemas read into one target schema (rows made up for the test)."""

import datetime as dt
import tempfile

from tripweave.config import SourceSpec
from tripweave.sources.files import read_drifted, schema_groups

YELLOW = SourceSpec("yellow", "tpep_pickup_datetime", "tpep_dropoff_datetime",
                    "/landing/yellow", "yellow_tripdata_", 2023, (1, 2))


def test_one_scan_per_schema_and_lineage(spark):
    base = tempfile.mkdtemp(prefix="tripweave-drift-")
    t = dt.datetime(2023, 1, 3, 9, 0)
    jan = spark.createDataFrame(
        [(1, 2, 11.5, t, t + dt.timedelta(minutes=9), "N")],
        "VendorID int, passenger_count bigint, total_amount double, "
        "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, flag string")
    feb = spark.createDataFrame(
        [(2, 1.0, 8.25, t.replace(month=2), t.replace(month=2) + dt.timedelta(minutes=5)),
         (2, 0.5, 9.0, t.replace(month=2), t.replace(month=2) + dt.timedelta(minutes=6))],
        "VendorID bigint, passenger_count double, total_amount double, "
        "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz")
    jan.coalesce(1).write.parquet(f"{base}/jan")
    feb.coalesce(1).write.parquet(f"{base}/feb")
    listing = spark.createDataFrame(
        [(f"{base}/jan", "VendorID:int32,passenger_count:int64"),
         (f"{base}/feb", "VendorID:int64,passenger_count:double")],
        "path string, footer_schema string")
    groups = schema_groups(listing)
    assert len(groups) == 2
    df = read_drifted(spark, YELLOW, groups)
    assert [f.dataType.simpleString() for f in df.schema.fields] == [
        "int", "int", "double", "timestamp", "timestamp", "string"]
    rows = sorted((r["VendorID"], r["passenger_count"], r["total_amount"]) for r in df.collect())
    assert rows == [(1, 2, 11.5), (2, 0, 9.0), (2, 1, 8.25)]
    assert all(r["_source_file"].endswith(".parquet") for r in df.collect())
    scans = df._jdf.queryExecution().executedPlan().toString().count("FileScan parquet")
    assert scans == 2
