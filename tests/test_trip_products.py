"""Drift, refunds, revisions, profiles and the deduplicating stream against plain Python. All trips are made up."""

import datetime as dt
import os
import random

import duckdb
import pytest
from pyspark.sql import functions as F

from tripweave import sql_statements as sql
from tripweave.config import Thresholds
from tripweave.operators import curate, drift, money, rules
from tripweave.plans import profiles
from tripweave.plans.published import scratch_run

KEYS = "VendorID int, pickup_datetime timestamp, dropoff_datetime timestamp, passenger_count int, total_amount double, taxi_type string"
START, END = dt.datetime(2023, 1, 1), dt.datetime(2023, 6, 1)
NAN = float("nan")


def trip(month, amount, passengers=1, minutes=5, day=3, second=0, source="yellow", vendor=1):
    t = dt.datetime(2023, month, day, 8, 0, second)
    return vendor, t, t + dt.timedelta(minutes=minutes), passengers, amount, source


def distance(a, b):
    share = lambda values, x: sum(v <= x for v in values) / len(values)
    return max(abs(share(a, x) - share(b, x)) for x in {*a, *b})


def test_drift_is_the_largest_distance_whatever_the_parts(spark, tmp_path):
    draw = random.Random(3)
    rows = [trip(m, draw.choice([-5.0, 0.0, 3.0, 7.5, m * 2.0, NAN, None]), draw.choice([None, 1, 2, m]), draw.randint(-9, 30), second=s) for m in (1, 2, 4, 5) for s in range(50)]
    counts = drift.value_counts(spark.createDataFrame(rows, KEYS), START, END)
    for parts in (1, 7):
        path = str(tmp_path / f"counts{parts}")
        counts.drop("part").repartitionByRange(parts, *drift.SERIES, "value").withColumn("part", F.spark_partition_id()).write.parquet(path)
        got = {(r["measure"], r["month"]): r for r in drift.largest_distances(spark.read.parquet(path)).collect()}
        assert sorted({m for _, m in got}) == ["2023-02", "2023-05"]  # March has no trips
        for (measure, month), r in got.items():
            value = {"total_amount": lambda t: t[4], "passenger_count": lambda t: t[3], "duration_seconds": lambda t: (t[2] - t[1]).total_seconds()}[measure]
            of = lambda m: [v for t in rows if t[1].month == m and (v := value(t)) is not None and v == v]
            now, before = of(int(month[-2:])), of(int(month[-2:]) - 1)
            assert (r["value_count"], r["prev_value_count"]) == (len(now), len(before))
            assert r["distance"] == pytest.approx(distance(now, before), abs=1e-12)


def test_each_trip_is_reversed_at_most_once(spark):
    rows = [trip(1, 10.0), trip(1, -10.0), trip(1, 20.0), trip(1, -20.0, second=1), trip(1, 5.0, passengers=None), trip(1, -5.0, passengers=None),
            trip(2, NAN), trip(2, 4.0), trip(2, -4.0), trip(3, -1.0), trip(4, 0.0)]
    labelled = rules.label(curate.dedup(spark.createDataFrame(rows * 2, KEYS)), rules.default_rules())
    got = {r["pickup_month"]: tuple(r)[3:] for r in money.net_monthly_revenue(labelled).collect()}
    assert got[1] == (35.0, 2, 20.0) and set(got) == {1, 2}
    assert repr(got[2]) == repr((NAN, 1, NAN))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_profiles_answer_within_their_errors_and_are_renewed_alone(spark, data_dir, folder):
    run = scratch_run(spark, os.path.join(data_dir, folder), "profiles-test")
    assert len(profiles.refresh_profiles(run)) == run.discovered().count()
    assert profiles.refresh_profiles(run) == []
    con = duckdb.connect()
    for t in ("yellow_trips", "green_trips", "landing_files", "source_config"):
        con.execute(f"CREATE VIEW {t} AS FROM read_parquet('{data_dir}/{folder}/{t}.parquet')")
    bronze = con.execute(sql.PIPELINE + f"SELECT {sql.KEY}, _source_file FROM bronze").fetchall()
    for r in profiles.up_to_each_file(run).collect():
        rows = [b for b in bronze if b[5] == r["taxi_type"] and b[6] <= r["file_name"]]
        amounts = sorted(b[4] for b in rows if b[4] is not None and b[4] == b[4])
        trips = len({repr(b[:6]) for b in rows})
        assert r["amounts"] == len(amounts) and abs(r["distinct_trips"] - trips) <= max(1, trips * 0.05)
        for q, v in zip((0.25, 0.5, 0.75), (r["p25"], r["p50"], r["p75"]), strict=True):
            assert v in amounts
            assert sum(a < v for a in amounts) / len(amounts) <= q + 0.01 and sum(a <= v for a in amounts) / len(amounts) >= q - 0.01


class Files:
    """Bronze rows of named files, as the stream reads them."""

    thresholds = Thresholds()

    def __init__(self, spark, files):
        self.spark, self.files = spark, files

    def unified(self, *keep):
        rows = [(*t, name) for name, trips in self.files.items() for t in trips]
        return self.spark.createDataFrame(rows, KEYS + ", _source_file string")
