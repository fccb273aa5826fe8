"""Laws the curation run must keep, checked on the written tables."""

import os

import pytest
from pyspark.sql import functions as F

from tripweave import jobs
from tripweave.config import BUSINESS_KEY
from tripweave.operators import audit, curate, rules
from tripweave.plans.published import published_run


@pytest.fixture(scope="module")
def run(spark, data_dir):
    return published_run(spark, os.path.join(data_dir, "sf0.001"))


def test_every_deduplicated_row_in_exactly_one_table(run):
    dedup = run.deduplicated()
    cur, q = run.curated().select(*BUSINESS_KEY), run.quarantine().select(*BUSINESS_KEY)
    assert cur.count() + q.count() == dedup.count()
    assert cur.intersect(q).count() == 0
    assert cur.unionByName(q).exceptAll(dedup).count() == 0


def test_reconciliation_balanced(spark, run, data_dir):
    row = jobs.layer_reconciliation(spark, os.path.join(data_dir, "sf0.001")).collect()[0]
    assert row["balanced"] is True


def test_combination_counts_sum_to_quarantine(run):
    combos = audit.by_combination(run.quarantine()).collect()
    assert sum(r["qtd"] for r in combos) == run.quarantine().count()
    assert all(len(r["dq_failures"].split(",")) <= 4 for r in combos)


def test_single_reason_counts_cover_quarantine(run):
    counts = audit.reason_counts(run.quarantine(), list(rules.DEFAULT_RULE_NAMES)).collect()
    assert sum(r["rows"] for r in counts) >= run.quarantine().count()


def test_dedup_independent_of_partitioning(run):
    a = curate.dedup(run.unified())
    b = curate.dedup(run.unified().repartition(7, "VendorID"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_relabelling_is_idempotent(run):
    once = rules.label(run.deduplicated(), run.rules())
    twice = rules.label(once.drop("dq_failures", "dq_status"), run.rules())
    assert once.exceptAll(twice).count() == 0


def test_month_report_reads_only_its_partition(run):
    from tripweave.operators import analyses

    plan = analyses.hourly_passengers(
        analyses.for_month(run.curated(), 2023, 5))._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "pickup_month" in plan


def test_period_read_prunes_partitions(run):
    import datetime as dt

    df = run.yellow_period(dt.datetime(2023, 3, 1), dt.datetime(2023, 4, 1))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(pickup_year" in plan


def test_missing_landing_month_fails_landing_stage(run):
    from tripweave.sources.landing import LandingError

    with pytest.raises(LandingError, match="green_tripdata_2023-04.parquet"):
        run.check_landing()


def test_quarantine_text_uses_rule_order(run):
    order = {n: i for i, n in enumerate(rules.DEFAULT_RULE_NAMES)}
    for r in run.quarantine().select("dq_failures").distinct().collect():
        parts = r["dq_failures"].split(",")
        assert [order[p] for p in parts] == sorted(order[p] for p in parts)


def test_metrics_append_per_run(spark, data_dir):
    from tripweave.plans.published import scratch_run

    run = scratch_run(spark, os.path.join(data_dir, "sf0.001"), "metrics-test")
    run.write_silver()
    first = run.metrics().count()
    run.write_silver()
    m = run.metrics()
    assert first == 18 and m.count() == 36
    assert m.select("run_ts").distinct().count() == 2
    per_run = m.groupBy("taxi_type", "reason").agg(F.countDistinct("failed").alias("k"))
    assert per_run.where("k > 1").count() == 0
    expected = {(r["taxi_type"], r["reason"]): (r["checked"], r["failed"]) for r in audit.failure_rate_by(
        run.staged_labels(), list(rules.DEFAULT_RULE_NAMES), "taxi_type").collect()}
    got = {(r["taxi_type"], r["reason"]): (r["checked"], r["failed"])
           for r in m.select("taxi_type", "reason", "checked", "failed").distinct().collect()}
    assert got == expected


def test_watermarked_hourly_counts_never_exceed_batch_counts(spark, run, data_dir):
    streamed = jobs.streaming_hourly_counts_watermark(spark, os.path.join(data_dir, "sf0.001"))
    batch = run.curated().groupBy("taxi_type", F.date_trunc("hour", "pickup_datetime").alias("h")).count()
    joined = streamed.join(batch, (streamed["taxi_type"] == batch["taxi_type"])
                           & (streamed["hour_start"] == batch["h"]), "left")
    assert joined.where(F.col("count").isNull() | (F.col("trips") > F.col("count"))).count() == 0
    assert streamed.agg(F.sum("trips")).collect()[0][0] <= run.curated().count()


def test_all_stages_stop_at_landing_and_write_no_table(spark, data_dir):
    from tripweave.plans import storage
    from tripweave.plans.published import fresh_run
    from tripweave.sources.landing import LandingError

    run = fresh_run(spark, os.path.join(data_dir, "sf0.001"), "all-stages-test")
    with pytest.raises(LandingError):
        run.run(("landing", "bronze", "silver"))
    assert not storage.exists(spark, run.bronze_path(run.spec("yellow")))
    assert not storage.exists(spark, run.silver_path("taxi_trips"))


def test_unknown_stage_is_rejected(spark, data_dir):
    from tripweave.plans.published import fresh_run

    run = fresh_run(spark, os.path.join(data_dir, "sf0.001"), "bad-stage-test")
    with pytest.raises(ValueError, match="gold"):
        run.run(("gold",))


def test_rule_queries_read_only_failed_partitions(spark, data_dir):
    df = jobs.rule_pickup_after_range(spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.split("\n") if "FileScan parquet" in line][0]
    assert "PartitionFilters: [isnotnull(dq_status" in scan and "FAIL" in scan
