"""Queries without an SQL statement, checked against plain-Python brute force.

The random trips of the property test are made up; the other tests read the
odd tables (NULLs, repeats, malformed text) and recompute the answer row by row.
"""

import datetime as dt
import math
import os
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tripweave import jobs
from tripweave import sql_statements as sql
from tripweave.config import Thresholds
from tripweave.operators import rules

SCHEMA = ("VendorID int, pickup_datetime timestamp, dropoff_datetime timestamp, "
          "passenger_count int, total_amount double, taxi_type string")
START, END = dt.datetime(2023, 1, 1), dt.datetime(2023, 6, 1)
times = st.one_of(
    st.none(),
    st.datetimes(min_value=dt.datetime(2022, 12, 30), max_value=dt.datetime(2023, 6, 3)),
    st.sampled_from([START, END, END - dt.timedelta(microseconds=1)]),
)
amounts = st.one_of(st.none(), st.just(float("nan")), st.just(0.0), st.just(-0.0),
                    st.floats(min_value=-500, max_value=500, allow_nan=False))
trips = st.tuples(st.integers(1, 6), times, times, st.one_of(st.none(), st.integers(-1, 6)),
                  amounts, st.sampled_from(["yellow", "green"]))


def expected_failures(row, th):
    _, pu, do, pax, amt, _ = row
    out = []
    if amt is None:
        out.append("null_total_amount")
    if amt is not None and not math.isnan(amt) and amt <= 0:
        out.append("non_positive_total_amount")
    if pax is not None and pax <= 0:
        out.append("non_positive_passenger_count")
    if pu is None:
        out.append("null_pickup_datetime")
    if do is None:
        out.append("null_dropoff_datetime")
    if pu is not None and do is not None:
        if do <= pu:
            out.append("non_positive_trip_duration")
        secs = int(do.replace(microsecond=0).timestamp()) - int(pu.replace(microsecond=0).timestamp())
        if secs > th.max_hours * 3600:
            out.append("trip_duration_too_long")
    if pu is not None and pu < th.start:
        out.append("pickup_before_range")
    if pu is not None and pu >= th.end:
        out.append("pickup_after_range")
    if th.check_nan_amount and amt is not None and math.isnan(amt):
        out.append("nan_total_amount")
    return out


@settings(max_examples=15, deadline=None)
@given(st.lists(trips, min_size=1, max_size=40), st.integers(1, 48), st.booleans())
def test_labels_match_brute_force(spark, rows, max_hours, nan_rule):
    th = Thresholds(max_hours=max_hours, check_nan_amount=nan_rule)
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = sorted((repr(tuple(r[:6])), tuple(r["dq_failures"]), r["dq_status"])
                 for r in rules.label(df, rules.default_rules(th)).collect())
    want = sorted((repr(tuple(spark.createDataFrame([row], SCHEMA).collect()[0])),
                   tuple(expected_failures(row, th)),
                   "PASS" if not expected_failures(row, th) else "FAIL") for row in rows)
    assert got == want


TS = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$")


def _parse(text):
    if text is None:
        return None
    t = text.strip()
    if not TS.match(t):
        return None
    try:
        return dt.datetime.fromisoformat(t.replace("T", " "))
    except ValueError:
        return None


def _int_or_none(x):
    if x is None or (isinstance(x, float) and not math.isfinite(x)):
        return None
    v = math.trunc(x)
    return v if -2**31 <= v < 2**31 else None


def _lost_rows(root):
    listing = pq.read_table(f"{root}/landing_files.parquet").to_pylist()
    config = pq.read_table(f"{root}/source_config.parquet").to_pylist()
    out = {}
    for c in config:
        files = {f["path"] for f in listing
                 if f["source_dir"] == c["landing_dir"] and f["file_name"].endswith(".parquet")}
        for r in pq.read_table(f"{root}/{c['taxi_type']}_trips.parquet").to_pylist():
            if r["landing_path"] not in files:
                continue
            checks = [
                ("VendorID", r["VendorID"], _int_or_none(r["VendorID"])),
                ("passenger_count", r["passenger_count"], _int_or_none(r["passenger_count"])),
                ("total_amount", r["total_amount"], r["total_amount"]),
            ]
            for name, col in (("pickup_datetime", c["pickup_col"]), ("dropoff_datetime", c["dropoff_col"])):
                raw = r[col]
                checks.append((name, raw, _parse(raw) if isinstance(raw, str) else raw))
            for name, raw, cast in checks:
                if raw is not None and cast is None:
                    key = (c["taxi_type"], name)
                    out[key] = out.get(key, 0) + 1
    return out


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
def test_cast_loss_rows_match_brute_force(spark, data_dir, table_set):
    root = os.path.join(data_dir, table_set)
    got = {}
    for r in jobs.cast_loss_rows(spark, root).groupBy("taxi_type", "column_name").count().collect():
        got[(r["taxi_type"], r["column_name"])] = r["count"]
    assert got == _lost_rows(root)
    losses = {(r["taxi_type"], r["column_name"]): r["lost_rows"]
              for r in jobs.cast_losses(spark, root).collect() if r["lost_rows"]}
    assert losses == got


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
def test_bronze_tables_equal_standardized_rows_with_one_run_time(spark, data_dir, table_set):
    import duckdb

    root = os.path.join(data_dir, table_set)
    con = duckdb.connect()
    for t in ("yellow_trips", "green_trips", "landing_files", "source_config"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    for source, fn in (("yellow", jobs.bronze_yellow), ("green", jobs.bronze_green)):
        df = fn(spark, root)
        assert df.select("_ingestion_ts").distinct().count() == 1
        got = sorted(repr(tuple(r)) for r in df.drop("_ingestion_ts").collect())
        want = sorted(repr(tuple(r)) for r in con.execute(
            sql.PIPELINE + f"SELECT VendorID, passenger_count, total_amount, pickup_datetime, "
            f"dropoff_datetime, _source_file FROM bronze WHERE taxi_type = '{source}'").fetchall())
        assert got == want


def test_quarantine_table_has_one_quarantine_time(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    q = jobs.silver_quarantine(spark, root)
    assert q.select("_quarantined_at").distinct().count() == 1
    assert q.where("dq_status <> 'FAIL'").count() == 0


def test_required_columns_report(spark, data_dir):
    rows = {(r["taxi_type"], r["required_column"]): (r["present"], r["source_type"])
            for r in jobs.validate_required_columns(spark, os.path.join(data_dir, "sf0.001")).collect()}
    assert rows[("green", "lpep_pickup_datetime")] == (True, "string")
    assert rows[("yellow", "tpep_pickup_datetime")] == (True, "timestamp_ntz")
    assert rows[("yellow", "passenger_count")] == (True, "double")
    assert len(rows) == 10 and all(p for p, _ in rows.values())
