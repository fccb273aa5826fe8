"""Casting drifted raw rows to the target schema (rows are made up for the tests)."""

import datetime as dt

from tripweave.config import SourceSpec
from tripweave.operators import standardize

YELLOW = SourceSpec("yellow", "tpep_pickup_datetime", "tpep_dropoff_datetime",
                    "/landing/yellow", "yellow_tripdata_", 2023, (1, 2, 3, 4, 5))
GREEN = SourceSpec("green", "lpep_pickup_datetime", "lpep_dropoff_datetime",
                   "/landing/green", "green_tripdata_", 2023, (1, 2, 3, 4, 5))


def test_types_converge_and_extra_columns_drop(spark):
    t = dt.datetime(2023, 1, 5, 10, 0)
    as_long = spark.createDataFrame(
        [(1, 2, 10.0, t, t, "x")],
        "VendorID bigint, passenger_count bigint, total_amount double, "
        "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, extra string")
    as_double = spark.createDataFrame(
        [(1.0, 2.9, 10.0, t, t)],
        "VendorID double, passenger_count double, total_amount double, "
        "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz")
    a = standardize.standardize(as_long, YELLOW)
    b = standardize.standardize(as_double, YELLOW)
    assert a.schema == b.schema
    assert a.columns == ["VendorID", "passenger_count", "total_amount",
                         "tpep_pickup_datetime", "tpep_dropoff_datetime"]
    assert a.collect() == b.collect()


def test_passenger_truncation_and_losses(spark):
    t = dt.datetime(2023, 1, 5, 10, 0)
    rows = [(1, p, 5.0, t, t) for p in (1.9, 0.5, -0.5, float("nan"), float("inf"), 3e9, None)]
    raw = spark.createDataFrame(
        rows, "VendorID bigint, passenger_count double, total_amount double, "
              "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz")
    got = [r["passenger_count"] for r in standardize.standardize(raw, YELLOW).collect()]
    assert got == [1, 0, 0, None, None, None, None]
    losses = {r["column_name"]: (r["lost_rows"], r["raw_nulls"])
              for r in standardize.cast_losses(raw, YELLOW).collect()}
    assert losses["passenger_count"] == (3, 1)
    assert losses["total_amount"] == (0, 0)


def test_text_timestamps(spark):
    texts = ["2023-02-01 10:00:00", "2023-02-01T10:00:00", " 2023-02-01 10:00:00.000000 ",
             "02/01/2023 10:00:00", "", "NULL", "2023-02-01 10:00:00 EST", "2023-02-30 10:00:00",
             "2023-02-01 10:00:00.1234567", None]
    raw = spark.createDataFrame(
        [(2, 1.0, 7.5, s, s) for s in texts],
        "VendorID bigint, passenger_count double, total_amount double, "
        "lpep_pickup_datetime string, lpep_dropoff_datetime string")
    got = [r["lpep_pickup_datetime"] for r in standardize.standardize(raw, GREEN).collect()]
    ok = dt.datetime(2023, 2, 1, 10, 0)
    assert got == [ok, ok, ok, None, None, None, None, None, None, None]


def test_idempotent(spark):
    t = dt.datetime(2023, 1, 5, 10, 0)
    raw = spark.createDataFrame(
        [(1, 1.5, 5.0, t, t)],
        "VendorID bigint, passenger_count double, total_amount double, "
        "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz")
    once = standardize.standardize(raw, YELLOW)
    twice = standardize.standardize(once, YELLOW)
    assert once.collect() == twice.collect()


def test_missing_column_is_named(spark):
    raw = spark.createDataFrame([(1, 5.0)], "VendorID bigint, total_amount double")
    try:
        standardize.standardize(raw, YELLOW)
    except standardize.MissingColumnsError as e:
        assert "passenger_count" in str(e) and "tpep_pickup_datetime" in str(e)
    else:
        raise AssertionError("expected MissingColumnsError")
