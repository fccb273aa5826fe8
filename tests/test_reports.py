"""Reports compared with independent SQL statements over the same input tables."""

import datetime as dt
import math
import os

import duckdb
import pytest

from tripweave import jobs
from tripweave import sql_statements as sql

TABLES = ("yellow_trips", "green_trips", "landing_files", "source_config")

PAIRS = {
    "monthly_avg_amount_yellow": sql.MONTHLY_AVG_AMOUNT_YELLOW,
    "mean_monthly_revenue_yellow": sql.MEAN_MONTHLY_REVENUE_YELLOW,
    "hourly_passengers_may": sql.HOURLY_PASSENGERS_MAY,
    "hourly_passengers_by_month": sql.HOURLY_PASSENGERS_BY_MONTH,
    "monthly_avg_amount_by_source": sql.MONTHLY_AVG_AMOUNT_BY_SOURCE,
    "monthly_revenue_by_source": sql.MONTHLY_REVENUE_BY_SOURCE,
    "bronze_defect_profile": sql.BRONZE_DEFECT_PROFILE,
    "amount_summary": sql.AMOUNT_SUMMARY,
    "bronze_monthly_volume": sql.BRONZE_MONTHLY_VOLUME,
    "quarantine_audit_combination": sql.QUARANTINE_AUDIT_COMBINATION,
    "quarantine_audit_top20": sql.QUARANTINE_AUDIT_TOP20,
    "quarantine_reason_counts": sql.QUARANTINE_REASON_COUNTS,
    "quarantine_reason_share": sql.QUARANTINE_REASON_SHARE,
    "quarantine_rate_by_source": sql.QUARANTINE_RATE_BY_SOURCE,
    "layer_reconciliation": sql.LAYER_RECONCILIATION,
    "rule_failure_rate_by_month": sql.RULE_FAILURE_RATE_BY_MONTH,
    "rule_rate_alert": sql.RULE_RATE_ALERT,
    "rule_failure_rate_by_vendor": sql.RULE_FAILURE_RATE_BY_VENDOR,
    "trip_duration_by_month": sql.TRIP_DURATION_BY_MONTH,
    "bronze_rule_failures_by_file": sql.BRONZE_RULE_FAILURES_BY_FILE,
    "late_rows_by_file": sql.LATE_ROWS_BY_FILE,
    "fractional_passenger_rows": sql.FRACTIONAL_PASSENGER_ROWS,
    "landing_lag": sql.LANDING_LAG,
    "dedup_summary": sql.DEDUP_SUMMARY,
    "landing_discovery": sql.LANDING_DISCOVERY,
    "landing_gaps": sql.LANDING_GAPS,
    "ignored_landing_entries": sql.IGNORED_LANDING_ENTRIES,
    "drift_groups": sql.DRIFT_GROUPS,
    "standardize_yellow": sql.STANDARDIZE_YELLOW,
    "standardize_green": sql.STANDARDIZE_GREEN,
    "cast_losses": sql.CAST_LOSSES,
    "lineage_file_counts": sql.LINEAGE_FILE_COUNTS,
    "label_custom_thresholds": sql.LABEL_CUSTOM_THRESHOLDS,
    "unify_sources": sql.UNIFY_SOURCES,
    "dedup_business_key": sql.DEDUP_BUSINESS_KEY,
    "duplicate_groups": sql.DUPLICATE_GROUPS,
    "cross_file_duplicates": sql.CROSS_FILE_DUPLICATES,
    "dq_label": sql.DQ_LABEL,
    "silver_curated": sql.SILVER_CURATED,
    "yellow_trips_view": sql.YELLOW_TRIPS_VIEW,
    "yellow_view_period": sql.YELLOW_VIEW_PERIOD,
    "silver_partition_counts": sql.SILVER_PARTITION_COUNTS,
    "rerun_month_partition": sql.RERUN_MONTH_PARTITION,
    "reprocess_quarantine": sql.REPROCESS_QUARANTINE,
    "silver_incremental_merge": sql.SILVER_MERGED_STATE,
    "run_all_stages": sql.RUN_ALL_STAGES,
    "streaming_monthly_avg": sql.MONTHLY_AVG_AMOUNT_BY_SOURCE,
    "silver_stream_upsert": sql.SILVER_MERGED_STATE,
    "repair_rejected_times": sql.REPAIR_REJECTED_TIMES,
    "publish_catalog": sql.PUBLISH_CATALOG,
    "gold_daily_trips": sql.GOLD_DAILY_TRIPS,
    "gold_zone_balance": sql.GOLD_ZONE_BALANCE,
    "silver_trip_details": sql.SILVER_TRIP_DETAILS,
    "route_amount_outliers": sql.ROUTE_AMOUNT_OUTLIERS,
    "value_drift_by_month": sql.VALUE_DRIFT_BY_MONTH,
    "revenue_restatements": sql.REVENUE_RESTATEMENTS,
    "unexplained_totals": sql.UNEXPLAINED_TOTALS,
}
RULE_NAMES = list(sql.RULE_CONDITIONS)


def _norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, bool)):
        return round(float(v), 6)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def _duck(root):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_report_matches_sql(spark, root, name):
    got = getattr(jobs, name)(spark, root).collect()
    want = _duck(root).execute(PAIRS[name]).fetchall()
    assert _rows(got) == _rows(want)


@pytest.mark.parametrize("rule", RULE_NAMES)
def test_rule_rows_match_sql(spark, root, rule):
    got = getattr(jobs, f"rule_{rule}")(spark, root).collect()
    want = _duck(root).execute(sql.rule_rows(rule)).fetchall()
    assert _rows(got) == _rows(want)


def test_quartiles_are_input_values_within_rank_error(spark, root):
    got = jobs.amount_quartiles_approx(spark, root).collect()[0]
    values = sorted(r[0] for r in _duck(root).execute(
        sql.PIPELINE + "SELECT total_amount FROM bronze WHERE taxi_type = 'yellow' "
        "AND total_amount IS NOT NULL").fetchall())
    n = len(values)
    assert got["p25"] <= got["p50"] <= got["p75"]
    for q, v in ((0.25, got["p25"]), (0.5, got["p50"]), (0.75, got["p75"])):
        assert v in values
        below = sum(1 for x in values if x < v) / n
        at_or_below = sum(1 for x in values if x <= v) / n
        assert below <= q + 0.001 and at_or_below >= q - 0.001
