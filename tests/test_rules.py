"""Quality rules on small hand-made trips (all rows below are made up for the tests)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tripweave.config import Thresholds
from tripweave.operators import rules

SCHEMA = ("VendorID int, pickup_datetime timestamp, dropoff_datetime timestamp, "
          "passenger_count int, total_amount double, taxi_type string")
T0 = dt.datetime(2023, 3, 10, 8, 0, 0)


def trip(**kw):
    base = dict(VendorID=1, pickup_datetime=T0, dropoff_datetime=T0 + dt.timedelta(minutes=15),
                passenger_count=1, total_amount=20.5, taxi_type="yellow")
    base.update(kw)
    return tuple(base[k] for k in ("VendorID", "pickup_datetime", "dropoff_datetime",
                                   "passenger_count", "total_amount", "taxi_type"))


def labels(spark, row, th=Thresholds()):
    df = spark.createDataFrame([row], SCHEMA)
    out = rules.label(df, rules.default_rules(th)).collect()[0]
    return list(out["dq_failures"]), out["dq_status"]


CASES = [
    ("valid", trip(), []),
    ("null passengers pass", trip(passenger_count=None), []),
    ("null amount", trip(total_amount=None), ["null_total_amount"]),
    ("zero amount", trip(total_amount=0.0), ["non_positive_total_amount"]),
    ("negative amount", trip(total_amount=-5.0), ["non_positive_total_amount"]),
    ("zero passengers", trip(passenger_count=0), ["non_positive_passenger_count"]),
    ("null pickup", trip(pickup_datetime=None), ["null_pickup_datetime"]),
    ("null dropoff", trip(dropoff_datetime=None), ["null_dropoff_datetime"]),
    ("equal times", trip(dropoff_datetime=T0), ["non_positive_trip_duration"]),
    ("dropoff before pickup", trip(dropoff_datetime=T0 - dt.timedelta(seconds=1)),
     ["non_positive_trip_duration"]),
    ("too long", trip(dropoff_datetime=T0 + dt.timedelta(hours=24, seconds=1)),
     ["trip_duration_too_long"]),
    ("exactly 24 h passes", trip(dropoff_datetime=T0 + dt.timedelta(hours=24)), []),
    ("24 h and a fraction passes",
     trip(dropoff_datetime=T0 + dt.timedelta(hours=24, microseconds=900_000)), []),
    ("before range", trip(pickup_datetime=dt.datetime(2022, 12, 31, 23, 59, 59),
                          dropoff_datetime=dt.datetime(2023, 1, 1, 0, 10)), ["pickup_before_range"]),
    ("range start passes", trip(pickup_datetime=dt.datetime(2023, 1, 1),
                                dropoff_datetime=dt.datetime(2023, 1, 1, 0, 10)), []),
    ("range end fails", trip(pickup_datetime=dt.datetime(2023, 6, 1),
                             dropoff_datetime=dt.datetime(2023, 6, 1, 0, 10)), ["pickup_after_range"]),
    ("nan amount passes by default", trip(total_amount=float("nan")), []),
]


@pytest.mark.parametrize("name,row,expected", CASES, ids=[c[0] for c in CASES])
def test_single_rules(spark, name, row, expected):
    failures, status = labels(spark, row)
    assert failures == expected
    assert status == ("PASS" if not expected else "FAIL")


def test_reasons_accumulate_in_rule_order(spark):
    row = trip(total_amount=-1.0, passenger_count=0, pickup_datetime=dt.datetime(2024, 1, 1),
               dropoff_datetime=dt.datetime(2023, 12, 31))
    failures, status = labels(spark, row)
    assert failures == ["non_positive_total_amount", "non_positive_passenger_count",
                        "non_positive_trip_duration", "pickup_after_range"]
    assert status == "FAIL"


def test_nan_rule_when_switched_on(spark):
    failures, _ = labels(spark, trip(total_amount=float("nan")), Thresholds(check_nan_amount=True))
    assert failures == ["nan_total_amount"]


def test_custom_thresholds(spark):
    th = Thresholds(start=dt.datetime(2023, 2, 1), end=dt.datetime(2023, 5, 1), max_hours=3)
    row = trip(pickup_datetime=dt.datetime(2023, 1, 31, 23), dropoff_datetime=dt.datetime(2023, 2, 1, 3))
    failures, _ = labels(spark, row, th)
    assert failures == ["trip_duration_too_long", "pickup_before_range"]


def test_split_drops_control_columns_of_passed_rows(spark):
    df = spark.createDataFrame([trip(), trip(total_amount=0.0)], SCHEMA)
    passed, failed = rules.split(rules.label(df, rules.default_rules()))
    assert passed.count() == 1 and failed.count() == 1
    assert "dq_failures" not in passed.columns and "dq_status" not in passed.columns
    assert {"dq_failures", "dq_status"} <= set(failed.columns)


def test_failure_counts_match_labels(spark):
    rows = [trip(), trip(total_amount=0.0), trip(passenger_count=0, total_amount=None),
            trip(pickup_datetime=None)]
    df = spark.createDataFrame(rows, SCHEMA)
    rs = rules.default_rules()
    counts = {r["reason"]: r["failed"] for r in rules.failure_counts(df, rs).collect()}
    labelled = rules.label(df, rs)
    for r in rs:
        assert counts[r.name] == labelled.where(F.array_contains("dq_failures", r.name)).count()
