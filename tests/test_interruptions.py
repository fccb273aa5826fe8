"""Runs that stop halfway, inputs that change, and values at the edges. All trips are made up for the test."""

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F

from tripweave import jobs
from tripweave.config import  SourceSpec
from tripweave.functions.columns import month_start
from tripweave.operators import analyses, standardize

CURATED = ("taxi_type string, pickup_datetime timestamp, dropoff_datetime timestamp, passenger_count int, "
           "total_amount double, VendorID int, pickup_year int, pickup_month int")


def curated(spark, amounts, month=1, hour=8):
    t = dt.datetime(2023, month, 2, hour)
    rows = [("yellow", t, t + dt.timedelta(minutes=5), 1, a, 1, 2023, month) for a in amounts]
    return spark.createDataFrame(rows, CURATED)


@pytest.mark.parametrize("amount", [1e17, 1e30])
def test_large_amounts_stay_in_the_sums(spark, amount):
    rows = curated(spark, [amount, 10.0])
    revenue = analyses.monthly_revenue(rows).first()
    assert revenue["revenue"] == pytest.approx(amount + 10) and revenue["trips"] == 2
    assert analyses.monthly_avg_amount(rows).first()["media_total_amount"] == pytest.approx((amount + 10) / 2)
    assert analyses.mean_monthly_revenue(rows).first()[0] == pytest.approx(amount + 10)


def test_changed_input_changes_the_next_answer(spark, sf_small, tmp_path):
    root = str(tmp_path / "in")
    os.makedirs(root)
    for name in ("yellow_trips", "green_trips", "landing_files", "source_config"):
        shutil.copy(f"{sf_small}/{name}.parquet", root)
    before = jobs.bronze_yellow(spark, root).count()
    trips = spark.read.parquet(f"{sf_small}/yellow_trips.parquet").limit(100)
    trips.write.parquet(str(tmp_path / "cut"))
    os.remove(f"{root}/yellow_trips.parquet")
    shutil.move(str(tmp_path / "cut"), f"{root}/yellow_trips.parquet")
    assert jobs.bronze_yellow(spark, root).count() <= 100 < before


def test_edges_of_single_values(spark):
    assert [r[0] for r in spark.createDataFrame([("2023-13",), ("2023-02",)], "p string").select(month_start(F.col("p"))).collect()] == [None, dt.date(2023, 2, 1)]
    spec = SourceSpec("yellow", "a", "b", "/l", "y_", 2023, (1,))
    rows = spark.createDataFrame([(1e20, "x"), (0.5, "x"), (float("nan"), "x"), (2.0, "x")], "passenger_count double, path string")
    assert standardize.fractional_passengers(rows, spec, "path").first()["fractional_rows"] == 1
