"""A hot business key holding a third of all rows (rows made up for the test)."""

import datetime as dt
import itertools
import re
from collections import defaultdict

from tripweave.config import Thresholds
from tripweave.operators import curate, details, money, rules
from tripweave.plans.pipeline import semi_join_paths

SCHEMA = ("VendorID int, pickup_datetime timestamp, dropoff_datetime timestamp, "
          "passenger_count int, total_amount double, taxi_type string, _source_file string")
T0 = dt.datetime(2023, 4, 1, 12, 0)
FILES = ["f_a.parquet", "f_b.parquet", "f_c.parquet", "f_d.parquet"]


def rows():
    hot = (2, T0, T0 + dt.timedelta(minutes=20), 1, 30.0, "yellow")
    out = [hot + (FILES[i % 3],) for i in range(1000)]
    for i in range(2000):
        t = T0 + dt.timedelta(seconds=i)
        key = (1, t, t + dt.timedelta(minutes=5), 1, 10.0 + i % 7, "yellow")
        out.append(key + (FILES[3],))
        if i % 50 == 0:
            out.append(key + (FILES[i % 3],))
    return out


def test_hot_key_dedup_and_file_pairs(spark):
    data = rows()
    df = spark.createDataFrame(data, SCHEMA).repartition(6)
    distinct = {r[:6] for r in data}
    assert curate.dedup(df).count() == len(distinct)

    files_of = defaultdict(set)
    for r in data:
        files_of[r[:6]].add(r[6])
    want = defaultdict(int)
    for fs in files_of.values():
        for a, b in itertools.combinations(sorted(fs), 2):
            want[("yellow", a, b)] += 1
    got = {(r["taxi_type"], r["file_a"], r["file_b"]): r["shared_keys"]
           for r in curate.cross_file_duplicates(df).collect()}
    assert got == dict(want)

    groups = {r["copies"] for r in curate.duplicate_groups(df.drop("_source_file")).collect()}
    assert 1000 in groups


def test_dedup_aggregates_before_the_shuffle(spark):
    df = spark.createDataFrame(rows(), SCHEMA).drop("_source_file")
    plan = curate.dedup(df)._jdf.queryExecution().executedPlan().toString()
    below_exchange = plan.split("Exchange hashpartitioning", 1)[1]
    assert "HashAggregate" in below_exchange


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_rows_of_a_landed_file_are_not_brought_together(spark):
    rows = spark.createDataFrame([("/a", 1), ("/a", 2), ("/b", 3), (None, 4)], "landing_path string, n int")
    kept = semi_join_paths(rows, spark.createDataFrame([("/a",), ("/a",), ("/c",)], "path string"), "landing_path")
    assert sorted(r["n"] for r in kept.collect()) == [1, 2]
    assert "Exchange hashpartitioning(landing_path" not in plan_of(kept)


def test_details_of_a_landed_file_are_not_brought_together(spark):
    key = (1, T0, T0 + dt.timedelta(minutes=20), 1, 30.0, "yellow")
    schema = SCHEMA.replace("_source_file string", "details struct<extra: double>, landing_path string")
    rows = spark.createDataFrame([key + ((x,), path) for x, path in ((1.0, "/a"), (2.0, "/a"), (9.0, "/b"))], schema)
    files = spark.createDataFrame([("/b", T0), ("/a", T0 + dt.timedelta(days=1))], "path string, modified_at timestamp")
    found = details.trip_details(rows, files, rules.default_rules(Thresholds()))
    assert [(r["extra"], r["_source_file"]) for r in found.collect()] == [(2.0, "a")]
    assert "Exchange hashpartitioning(landing_path" not in plan_of(found)


def test_revenue_of_a_landed_file_is_summed_where_its_rows_are(spark):
    files = spark.createDataFrame([("yellow", f"/{n}", n, T0 + dt.timedelta(days=i)) for i, n in enumerate(reversed(FILES))],
                                  "taxi_type string, path string, file_name string, modified_at timestamp")
    found = money.revenue_restatements(spark.createDataFrame(rows(), SCHEMA), files)
    # The last file landed first and holds all trips but the hot one, which the one after it brings.
    assert sorted((r["path"], r["trips_added"], r["revenue_before"]) for r in found.collect()) == [
        ("/f_c.parquet", 1, sum(10.0 + i % 7 for i in range(2000))), ("/f_d.parquet", 2000, 0.0)]
    plan = plan_of(found)
    assert "SortAggregate" not in plan and not re.search(r"Exchange hashpartitioning\(taxi_type#\d+, _source_file", plan)
