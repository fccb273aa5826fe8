"""Ready-to-run reports and job steps, each a function of (spark, input root).

``root`` is the folder holding the input tables (``yellow_trips``,
``green_trips``, ``landing_files``, ``source_config``, one Parquet dataset
each). Reports over bronze or silver read the tables of the finished
curation run over those inputs (see ``tripweave.plans.published``); the
tables are written below the session's ``spark.checkpoint.dir``.
Every function returns a lazy DataFrame; nothing is collected here.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripweave.config import (
    BUSINESS_KEY,
    LANDING_PATH,
    PICKUP_MONTH,
    PICKUP_YEAR,
    SOURCE,
    SOURCE_FILE,
    Thresholds,
)
from tripweave.operators import analyses, audit, curate, details, drift, gold, money, profile, rules, standardize
from tripweave.plans import catalog, incremental, profiles, refresh, storage
from tripweave.plans.pipeline import CURATED_TABLE, QUARANTINE_TABLE, CurationRun
from tripweave.plans.published import fresh_run, published_run, scratch_run
from tripweave.streaming import silver as silver_streams
from tripweave.sources import landing
from tripweave.sources.tables import TripInputs

# The business questions are asked about this month and period.
REPORT_YEAR, REPORT_MONTH = 2023, 5
ALERT_FIRST, ALERT_LAST = "2023-01", "2023-05"
VIEW_FROM, VIEW_TO = dt.datetime(2023, 3, 1), dt.datetime(2023, 4, 1)
CUSTOM_THRESHOLDS = Thresholds(
    start=dt.datetime(2023, 2, 1), end=dt.datetime(2023, 5, 1), max_hours=3, check_nan_amount=True
)
REPROCESS_THRESHOLDS = Thresholds(end=dt.datetime(2023, 7, 1), max_hours=48)


def _run(spark: SparkSession, root: str) -> CurationRun:
    return published_run(spark, root)


def _plan(spark: SparkSession, root: str) -> CurationRun:
    """A run object used only for planning and raw reads (nothing is written)."""
    return CurationRun(spark, TripInputs(root), "", "")


# ---- landing zone --------------------------------------------------------


def landing_discovery(spark: SparkSession, root: str) -> DataFrame:
    run = _plan(spark, root)
    files = run.discovered()
    landing.require_discovered(files, run.specs)
    return files.select("taxi_type", "path", "file_name", "file_rank")


def landing_gaps(spark: SparkSession, root: str) -> DataFrame:
    return _plan(spark, root).landing_gaps()


def ignored_landing_entries(spark: SparkSession, root: str) -> DataFrame:
    run = _plan(spark, root)
    paths = curate.unify([run.inputs.trips(spark, s).select(LANDING_PATH) for s in run.specs])
    return landing.ignored_entries(spark, run.listing(), run.specs, paths)


def drift_groups(spark: SparkSession, root: str) -> DataFrame:
    run = _plan(spark, root)
    return landing.drift_groups(spark, run.listing(), run.specs)


def landing_lag(spark: SparkSession, root: str) -> DataFrame:
    run = _plan(spark, root)
    out = landing.landing_lag(spark, run.listing(), run.specs)
    return out.withColumn("modified_at", F.col("modified_at").cast("timestamp"))


def validate_required_columns(spark: SparkSession, root: str) -> DataFrame:
    return _plan(spark, root).validate()


# ---- standardisation and bronze -------------------------------------------


def standardize_yellow(spark: SparkSession, root: str) -> DataFrame:
    run = _plan(spark, root)
    return run.standardized(run.spec("yellow"))


def standardize_green(spark: SparkSession, root: str) -> DataFrame:
    run = _plan(spark, root)
    return run.standardized(run.spec("green"))


def cast_losses(spark: SparkSession, root: str) -> DataFrame:
    run = _plan(spark, root)
    return curate.unify([standardize.cast_losses(run.raw(s), s) for s in run.specs])


def cast_loss_rows(spark: SparkSession, root: str) -> DataFrame:
    run = _run(spark, root)
    return curate.unify([run.rejects(s) for s in run.specs])


def fractional_passenger_rows(spark: SparkSession, root: str) -> DataFrame:
    run = _plan(spark, root)
    return curate.unify(
        [standardize.fractional_passengers(run.raw(s), s, LANDING_PATH) for s in run.specs]
    )


def bronze_yellow(spark: SparkSession, root: str) -> DataFrame:
    run = _run(spark, root)
    return run.bronze(run.spec("yellow"))


def bronze_green(spark: SparkSession, root: str) -> DataFrame:
    run = _run(spark, root)
    return run.bronze(run.spec("green"))


def lineage_file_counts(spark: SparkSession, root: str) -> DataFrame:
    run = _run(spark, root)
    per_file = run.unified(SOURCE_FILE).groupBy(SOURCE, SOURCE_FILE).agg(
        F.count(F.lit(1)).alias("rows")
    )
    files = run.discovered().select(F.col("taxi_type"), F.col("file_name").alias(SOURCE_FILE))
    return files.join(per_file, ["taxi_type", SOURCE_FILE], "left").select(
        "taxi_type", F.col(SOURCE_FILE).alias("source_file"),
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
    )


def late_rows_by_file(spark: SparkSession, root: str) -> DataFrame:
    run = _run(spark, root)
    prefixes = spark.createDataFrame(
        [(s.taxi_type, s.file_prefix) for s in run.specs], "taxi_type string, file_prefix string"
    )
    files = run.discovered().join(F.broadcast(prefixes), "taxi_type").select(
        "taxi_type", F.col("file_name").alias(SOURCE_FILE),
        landing.period_of_name(F.col("file_name"), F.col("file_prefix")).alias("period"),
    )
    return audit.late_rows_by_file(run.unified(SOURCE_FILE), files)


def bronze_incremental_batch(spark: SparkSession, root: str) -> DataFrame:
    """Rows per source file of a bronze layer built in three runs.

    The first run sees only the files of January to March, the second all of
    them, and the third finds every file present and adds nothing.
    """
    run = fresh_run(spark, root, "incremental-bronze")
    listing = run.listing()
    early = listing.where(F.regexp_extract("file_name", r"(\d{4}-\d{2})", 1) <= "2023-03")
    for seen in (early, listing, listing):
        for spec in run.specs:
            incremental.ingest_new_files(run, spec, seen)
    return run.unified(SOURCE_FILE).groupBy(SOURCE, SOURCE_FILE).agg(F.count(F.lit(1)).alias("rows"))


def bronze_defect_profile(spark: SparkSession, root: str) -> DataFrame:
    return profile.defect_profile(_run(spark, root).unified())


def amount_summary(spark: SparkSession, root: str) -> DataFrame:
    run = _run(spark, root)
    return profile.amount_summary(run.bronze(run.spec("yellow")))


def amount_quartiles_approx(spark: SparkSession, root: str) -> DataFrame:
    run = _run(spark, root)
    return profile.amount_quartiles(run.bronze(run.spec("yellow")))


def bronze_monthly_volume(spark: SparkSession, root: str) -> DataFrame:
    return profile.monthly_volume(_run(spark, root).unified())


def bronze_rule_failures_by_file(spark: SparkSession, root: str) -> DataFrame:
    run = _run(spark, root)
    return audit.failures_by_file(run.unified(SOURCE_FILE), run.rules())


# ---- unification, deduplication, labels ----------------------------------


def unify_sources(spark: SparkSession, root: str) -> DataFrame:
    return _run(spark, root).unified()


def dedup_business_key(spark: SparkSession, root: str) -> DataFrame:
    return _run(spark, root).deduplicated()


def duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    return curate.duplicate_groups(_run(spark, root).unified())


def dedup_summary(spark: SparkSession, root: str) -> DataFrame:
    return curate.dedup_summary(_run(spark, root).unified())


def cross_file_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return curate.cross_file_duplicates(_run(spark, root).unified(SOURCE_FILE))


def dq_label(spark: SparkSession, root: str) -> DataFrame:
    return _run(spark, root).staged_labels()


def label_custom_thresholds(spark: SparkSession, root: str) -> DataFrame:
    run = _run(spark, root)
    keys = run.staged_labels().select(*BUSINESS_KEY)
    return rules.label(keys, run.rules(CUSTOM_THRESHOLDS))


def _rule_rows(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Deduplicated trips failing one rule.

    A trip failing a default rule carries status FAIL, so those rules read only
    the FAIL partitions of the staged labels (a few percent of all trips). The
    opt-in NaN rule is not part of the run's labels and is evaluated on all trips.
    """
    run = _run(spark, root)
    labels = run.staged_labels()
    if name in rules.DEFAULT_RULE_NAMES:
        failed = labels.where(F.col("dq_status") == "FAIL")
        return failed.where(F.array_contains("dq_failures", name)).select(*BUSINESS_KEY)
    rule_set = run.rules(Thresholds(check_nan_amount=True))
    return rules.matching(labels.select(*BUSINESS_KEY), rules.rule_by_name(rule_set, name))


def rule_null_total_amount(spark: SparkSession, root: str) -> DataFrame:
    return _rule_rows(spark, root, "null_total_amount")


def rule_non_positive_total_amount(spark: SparkSession, root: str) -> DataFrame:
    return _rule_rows(spark, root, "non_positive_total_amount")


def rule_non_positive_passenger_count(spark: SparkSession, root: str) -> DataFrame:
    return _rule_rows(spark, root, "non_positive_passenger_count")


def rule_null_pickup_datetime(spark: SparkSession, root: str) -> DataFrame:
    return _rule_rows(spark, root, "null_pickup_datetime")


def rule_null_dropoff_datetime(spark: SparkSession, root: str) -> DataFrame:
    return _rule_rows(spark, root, "null_dropoff_datetime")


def rule_non_positive_trip_duration(spark: SparkSession, root: str) -> DataFrame:
    return _rule_rows(spark, root, "non_positive_trip_duration")


def rule_trip_duration_too_long(spark: SparkSession, root: str) -> DataFrame:
    return _rule_rows(spark, root, "trip_duration_too_long")


def rule_pickup_before_range(spark: SparkSession, root: str) -> DataFrame:
    return _rule_rows(spark, root, "pickup_before_range")


def rule_pickup_after_range(spark: SparkSession, root: str) -> DataFrame:
    return _rule_rows(spark, root, "pickup_after_range")


def rule_nan_total_amount(spark: SparkSession, root: str) -> DataFrame:
    return _rule_rows(spark, root, "nan_total_amount")


# ---- silver tables and view ------------------------------------------------


def silver_curated(spark: SparkSession, root: str) -> DataFrame:
    return _run(spark, root).curated()


def silver_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return _run(spark, root).quarantine()


def yellow_trips_view(spark: SparkSession, root: str) -> DataFrame:
    return _run(spark, root).publish_view()


def yellow_view_period(spark: SparkSession, root: str) -> DataFrame:
    return _run(spark, root).yellow_period(VIEW_FROM, VIEW_TO)


def silver_partition_counts(spark: SparkSession, root: str) -> DataFrame:
    return _partition_counts(_run(spark, root))


def _partition_counts(run: CurationRun) -> DataFrame:
    return run.curated().groupBy(PICKUP_YEAR, PICKUP_MONTH, SOURCE).agg(
        F.count(F.lit(1)).alias("trips")
    )


# ---- business questions ------------------------------------------------------


def monthly_avg_amount_yellow(spark: SparkSession, root: str) -> DataFrame:
    curated = analyses.for_source(_run(spark, root).curated(), "yellow")
    return analyses.monthly_avg_amount(curated)


def mean_monthly_revenue_yellow(spark: SparkSession, root: str) -> DataFrame:
    return analyses.mean_monthly_revenue(analyses.for_source(_run(spark, root).curated(), "yellow"))


def hourly_passengers_may(spark: SparkSession, root: str) -> DataFrame:
    month = analyses.for_month(_run(spark, root).curated(), REPORT_YEAR, REPORT_MONTH)
    return analyses.hourly_passengers(month)


def hourly_passengers_by_month(spark: SparkSession, root: str) -> DataFrame:
    return analyses.hourly_passengers(_run(spark, root).curated(), PICKUP_YEAR, PICKUP_MONTH, SOURCE)


def monthly_avg_amount_by_source(spark: SparkSession, root: str) -> DataFrame:
    return analyses.monthly_avg_amount(_run(spark, root).curated(), SOURCE)


def monthly_revenue_by_source(spark: SparkSession, root: str) -> DataFrame:
    return analyses.monthly_revenue(_run(spark, root).curated(), SOURCE)


# ---- audits ------------------------------------------------------------------


def quarantine_audit_combination(spark: SparkSession, root: str) -> DataFrame:
    return audit.by_combination(_run(spark, root).quarantine())


def quarantine_audit_top20(spark: SparkSession, root: str) -> DataFrame:
    return audit.top_combinations(_run(spark, root).quarantine(), 20)


def quarantine_reason_counts(spark: SparkSession, root: str) -> DataFrame:
    run = _run(spark, root)
    return audit.reason_counts(run.quarantine(), rules.rule_names(run.rules()))


def quarantine_reason_share(spark: SparkSession, root: str) -> DataFrame:
    run = _run(spark, root)
    return audit.reason_share(run.quarantine(), run.staged_labels(), rules.rule_names(run.rules()))


def quarantine_rate_by_source(spark: SparkSession, root: str) -> DataFrame:
    return audit.rate_by_source(_run(spark, root).staged_labels())


def layer_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return reconciled(_run(spark, root))


def reconciled(run: CurationRun) -> DataFrame:
    """Row counts of all layers of a run, as they are now, and whether they balance."""
    bronze = {f"bronze_{s.taxi_type}": run.bronze(s) for s in run.specs}
    curated, quarantine = run.silver_keys(CURATED_TABLE), run.silver_keys(QUARANTINE_TABLE)
    return audit.reconcile(bronze, curated, quarantine, curated.where(F.col(SOURCE) == "yellow"), run.deduplicated())


def rule_failure_rate_by_month(spark: SparkSession, root: str) -> DataFrame:
    run = _run(spark, root)
    return audit.failure_rate_by_month(run.staged_labels(), rules.rule_names(run.rules()))


def rule_rate_alert(spark: SparkSession, root: str) -> DataFrame:
    return audit.rate_alerts(rule_failure_rate_by_month(spark, root), ALERT_FIRST, ALERT_LAST, 0.01)


def rule_failure_rate_by_vendor(spark: SparkSession, root: str) -> DataFrame:
    """Failure rate of every rule per source and technology provider (VendorID).

    A provider whose meters record, say, zero passengers or reversed times
    stands out here long before it moves the overall rates.
    """
    run = _run(spark, root)
    return audit.failure_rate_by(run.staged_labels(), rules.rule_names(run.rules()),
                                 SOURCE, "VendorID")


def trip_duration_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Curated trips, mean and longest duration in minutes per source and pickup month."""
    return analyses.trip_duration_by_month(_run(spark, root).curated(), SOURCE)


def run_quality_metrics(spark: SparkSession, root: str) -> DataFrame:
    return _run(spark, root).metrics()


# ---- reruns and incremental silver ---------------------------------------------


def rerun_month_partition(spark: SparkSession, root: str) -> DataFrame:
    run = scratch_run(spark, root, "rerun-month")
    run.write_silver()
    incremental.rerun_month(run, 2023, 3)
    return _partition_counts(run)


def reprocess_quarantine(spark: SparkSession, root: str) -> DataFrame:
    run = scratch_run(spark, root, "reprocess")
    run.write_silver()
    return incremental.reprocess_quarantine(run, REPROCESS_THRESHOLDS)


def silver_incremental_merge(spark: SparkSession, root: str) -> DataFrame:
    """Silver built by merging one landed file after the other."""
    run = scratch_run(spark, root, "merge")
    rows = run.unified(SOURCE_FILE)
    for file in run.discovered().orderBy("file_rank", SOURCE).select(SOURCE, "file_name").collect():
        new = rows.where((F.col(SOURCE) == file[0]) & (F.col(SOURCE_FILE) == file[1]))
        incremental.merge_into_silver(run, new.select(*BUSINESS_KEY))
    return incremental.merged_state(run)


def run_all_stages(spark: SparkSession, root: str) -> DataFrame:
    """Rows of every object written by a run of the bronze and silver stages."""
    run = fresh_run(spark, root, "all-stages")
    run.run(("bronze", "silver"))
    objects = {
        "bronze_yellow": run.bronze(run.spec("yellow")),
        "bronze_green": run.bronze(run.spec("green")),
        "silver_curated": run.curated(),
        "silver_quarantine": run.quarantine(),
        "yellow_trips_view": run.yellow_view(),
    }
    row = audit.counts_row(objects)
    return row.select(F.explode(F.array(*[
        F.struct(F.lit(k).alias("object"), F.col(k).alias("rows")) for k in objects
    ])).alias("o")).select("o.object", "o.rows")


def repair_rejected_times(spark: SparkSession, root: str) -> DataFrame:
    """Trips that enter or leave silver when lost times are read in further known forms."""
    run = fresh_run(spark, root, "repair-times")
    run.run(("bronze", "silver"))
    refresh.repair_times(run)
    before = _run(spark, root)
    with storage.small_reads(spark):
        return _stored(refresh.silver_changes(before, run), run.silver_path("changes"))


# ---- details, gold tables, catalog ---------------------------------------------


def _stored(rows: DataFrame, path: str, *by: str) -> DataFrame:
    """``rows`` as the table at ``path``, which they replace."""
    rows.write.mode("overwrite").partitionBy(*by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)


def silver_trip_details(spark: SparkSession, root: str) -> DataFrame:
    run = _run(spark, root)
    rows = curate.unify([details.with_details(run.raw(s), s) for s in run.specs])
    found = details.trip_details(rows, run.discovered(), run.rules())
    table = curate.with_partitions(found).hint("rebalance", PICKUP_YEAR, PICKUP_MONTH)
    return _stored(table, run.silver_path("trip_details"), PICKUP_YEAR, PICKUP_MONTH).drop(PICKUP_YEAR, PICKUP_MONTH)


def _details(spark: SparkSession, root: str) -> DataFrame:
    """The details table, built where it is missing."""
    path = _run(spark, root).silver_path("trip_details")
    return spark.read.parquet(path) if storage.exists(spark, f"{path}/_SUCCESS") else silver_trip_details(spark, root)


def gold_daily_trips(spark: SparkSession, root: str) -> DataFrame:
    run = _run(spark, root)
    first, last = run.thresholds.start.date(), (run.thresholds.end - dt.timedelta(days=1)).date()
    daily = gold.daily_trips(run.curated(), [s.taxi_type for s in run.specs], first, last)
    return _stored(daily, run.gold_path("daily_trips"))


def gold_zone_balance(spark: SparkSession, root: str) -> DataFrame:
    return _stored(gold.zone_balance(_details(spark, root)), _run(spark, root).gold_path("zone_balance"))


def route_amount_outliers(spark: SparkSession, root: str) -> DataFrame:
    return money.route_outliers(_details(spark, root))


def publish_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Publish the run's tables by name and describe them as another session reads them."""
    objects = catalog.publish(_run(spark, root))
    return catalog.data_dictionary(spark.newSession(), objects)


# ---- watching sources ------------------------------------------------------------


def value_drift_by_month(spark: SparkSession, root: str) -> DataFrame:
    """How far amounts, passenger counts and durations of each source moved from month to month."""
    run = _run(spark, root)
    counts = drift.value_counts(run.staged_labels(), run.thresholds.start, run.thresholds.end)
    return drift.largest_distances(_stored(counts, run.silver_path("value_counts")))


def unexplained_totals(spark: SparkSession, root: str) -> DataFrame:
    run = _plan(spark, root)
    return curate.unify([money.unexplained_totals(run.raw(s), s) for s in run.specs])


def revenue_restatements(spark: SparkSession, root: str) -> DataFrame:
    run = _run(spark, root)
    labelled = rules.label(run.unified(SOURCE_FILE), run.rules())
    return money.revenue_restatements(labelled.where(F.col("dq_status") == "PASS"), run.discovered())


def file_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Quartiles and distinct trips of each landed file and all before it, from stored profiles."""
    run = _run(spark, root)
    profiles.refresh_profiles(run)
    return profiles.up_to_each_file(run)


# ---- streaming -----------------------------------------------------------------


def silver_stream_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Silver tables built by streaming the bronze tables, batch by batch."""
    run = scratch_run(spark, root, "silver-stream")
    query = silver_streams.silver_stream(run, run.silver_path("_checkpoints/silver_stream"))
    query.awaitTermination()
    return incremental.merged_state(run)


def streaming_monthly_avg(spark: SparkSession, root: str) -> DataFrame:
    """Mean amount and trips per source and month, maintained from the curated stream."""
    run = scratch_run(spark, root, "monthly-avg-stream")
    base = published_run(spark, root)
    target = run.silver_path("monthly_avg_state")
    query = silver_streams.monthly_avg_stream(
        base, target, run.silver_path("_checkpoints/monthly_avg")
    )
    query.awaitTermination()
    return silver_streams.monthly_avg_result(spark, target)


def streaming_hourly_counts_watermark(spark: SparkSession, root: str) -> DataFrame:
    """Hourly pickup counts per source from the curated stream, late rows dropped."""
    run = scratch_run(spark, root, "hourly-stream")
    base = published_run(spark, root)
    target = run.silver_path("hourly_counts")
    query = silver_streams.hourly_counts_stream(
        base, target, run.silver_path("_checkpoints/hourly")
    )
    query.awaitTermination()
    return silver_streams.hourly_counts(spark, target)
