"""Audits of a curation run: why trips were quarantined, how the layers reconcile.

Every audit is an aggregate over a written table (or the labelled rows), so it
scales with one partial aggregation and a small final shuffle. Reason lists are
the comma-joined text of the quarantine table, split again where one count per
single rule is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripweave.config import (
    BUSINESS_KEY, FAILURES, PASS, PICKUP, PICKUP_MONTH, PICKUP_YEAR, SOURCE, SOURCE_FILE, STATUS,
)
from tripweave.functions.columns import month_start, month_text
from tripweave.operators.rules import Rule, failure_counts


def by_combination(quarantine: DataFrame) -> DataFrame:
    """Quarantined rows per reason combination, most frequent first (ties by text, byte-wise)."""
    return (
        quarantine.groupBy(FAILURES)
        .agg(F.count(F.lit(1)).alias("qtd"))
        .orderBy(F.desc("qtd"), F.encode(FAILURES, "UTF-8"))
    )


def top_combinations(quarantine: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most frequent combinations with their 1-based rank (the report printed per run)."""
    counts = quarantine.groupBy(FAILURES).agg(F.count(F.lit(1)).alias("qtd"))
    order = Window.orderBy(F.desc("qtd"), F.encode(FAILURES, "UTF-8"))
    # Only one row per distinct combination reaches the window, a bounded set.
    return (
        counts.orderBy(F.desc("qtd"), F.encode(FAILURES, "UTF-8"))
        .limit(n)
        .select(F.row_number().over(order).cast("int").alias("rank_no"), FAILURES, "qtd")
        .orderBy("rank_no")
    )


def _reasons(spark, names: list[str]) -> DataFrame:
    return spark.createDataFrame([(i, n) for i, n in enumerate(names)], "rule_no int, reason string")


def reason_counts(quarantine: DataFrame, names: list[str]) -> DataFrame:
    """Quarantined rows per single rule (a row with several reasons counts under each).

    Every rule is listed, with 0 when no row carries it.
    """
    hits = quarantine.select(F.explode(F.split(FAILURES, ",")).alias("reason")).groupBy(
        "reason"
    ).agg(F.count(F.lit(1)).alias("rows"))
    rules = _reasons(quarantine.sparkSession, names)
    return (
        rules.join(hits, "reason", "left")
        .select("reason", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"), "rule_no")
        .orderBy("rule_no")
        .drop("rule_no")
    )


def counts_row(frames: dict[str, DataFrame]) -> DataFrame:
    """One row holding the row count of each named frame, from a single aggregate.

    The frames are tagged and unioned, then counted per tag, so all counts
    come from one job with partial aggregation and no join.
    """
    tagged = None
    for name, df in frames.items():
        part = df.select(F.lit(name).alias("_object"))
        tagged = part if tagged is None else tagged.unionByName(part)
    return tagged.agg(*[
        F.count_if(F.col("_object") == F.lit(name)).cast("long").alias(name) for name in frames
    ])


def reason_share(quarantine: DataFrame, deduplicated: DataFrame, names: list[str]) -> DataFrame:
    """Per rule and for 'any': rows, share of quarantined rows, share of all deduplicated rows."""
    counts = reason_counts(quarantine, names)
    totals = counts_row({"q": quarantine, "n": deduplicated})
    rows = counts.unionByName(
        totals.select(F.lit("any").alias("reason"), F.col("q").alias("rows"))
    )

    def ratio(num: str, den: str):
        return F.when(F.col(den) > 0, F.col(num) / F.col(den))

    # Both sides are tiny (one row per rule, one row of totals): joined on a constant.
    return rows.withColumn("_k", F.lit(1)).join(totals.withColumn("_k", F.lit(1)), "_k").select(
        "reason",
        "rows",
        ratio("rows", "q").alias("share_of_quarantine"),
        ratio("rows", "n").alias("share_of_all"),
    )


def rate_by_source(labelled: DataFrame) -> DataFrame:
    """Per source: deduplicated, passed, failed rows and the failure rate."""
    return labelled.groupBy(SOURCE).agg(
        F.count(F.lit(1)).alias("deduplicated"),
        F.count_if(F.col(STATUS) == PASS).cast("long").alias("passed"),
        F.count_if(F.col(STATUS) != PASS).cast("long").alias("failed"),
    ).select(SOURCE, "deduplicated", "passed", "failed",
             (F.col("failed") / F.col("deduplicated")).alias("fail_rate"))


def failure_rate_by_month(labelled: DataFrame, names: list[str]) -> DataFrame:
    """Per source, pickup month ('yyyy-MM', NULL pickups together) and rule: checked, failed, rate.

    All rules are counted in one aggregate over the labelled rows, then unpivoted.
    """
    aggs = [F.count(F.lit(1)).alias("checked")] + [
        F.count_if(F.array_contains(FAILURES, n)).alias(f"r{i}") for i, n in enumerate(names)
    ]
    wide = labelled.groupBy(SOURCE, month_text(F.col(PICKUP)).alias("month")).agg(*aggs)
    pairs = F.explode(F.array(*[
        F.struct(F.lit(n).alias("reason"), F.col(f"r{i}").cast("long").alias("failed"))
        for i, n in enumerate(names)
    ])).alias("p")
    return wide.select(SOURCE, "month", F.col("checked").cast("long").alias("checked"), pairs).select(
        SOURCE, "month", "p.reason", "checked", "p.failed",
        (F.col("p.failed") / F.col("checked")).alias("rate"),
    )


def failure_rate_by(labelled: DataFrame, names: list[str], *group: str) -> DataFrame:
    """Per group and rule: checked rows, failing rows and rate, from the labelled rows."""
    aggs = [F.count(F.lit(1)).alias("checked")] + [
        F.count_if(F.array_contains(FAILURES, n)).alias(f"r{i}") for i, n in enumerate(names)
    ]
    wide = labelled.groupBy(*group).agg(*aggs)
    pairs = F.explode(F.array(*[
        F.struct(F.lit(n).alias("reason"), F.col(f"r{i}").cast("long").alias("failed"))
        for i, n in enumerate(names)
    ])).alias("p")
    return wide.select(*group, F.col("checked").cast("long").alias("checked"), pairs).select(
        *group, "p.reason", "checked", "p.failed",
        (F.col("p.failed") / F.col("checked")).alias("rate"),
    )


def rate_alerts(rates: DataFrame, first_month: str, last_month: str, rise: float = 0.01) -> DataFrame:
    """Months whose rule failure rate rose by more than ``rise`` against the calendar month before.

    A month whose previous calendar month has no rows never alerts. Input is a
    small per-month table, so the window below handles few rows per source and rule.
    """
    in_period = rates.where((F.col("month") >= first_month) & (F.col("month") <= last_month))
    w = Window.partitionBy(SOURCE, "reason").orderBy("month")
    prev = in_period.select(
        SOURCE, "reason", "month", "rate",
        F.lag("month").over(w).alias("prev_month"),
        F.lag("rate").over(w).alias("prev_rate"),
    )
    expected_prev = F.date_format(F.add_months(F.to_date(F.concat("month", F.lit("-01"))), -1), "yyyy-MM")
    return prev.where(
        (F.col("prev_month") == expected_prev) & ((F.col("rate") - F.col("prev_rate")) > F.lit(rise))
    ).select(SOURCE, "reason", "month", "rate", "prev_rate",
             (F.col("rate") - F.col("prev_rate")).alias("delta"))


def failures_by_file(bronze_canonical: DataFrame, rules: list[Rule]) -> DataFrame:
    """Per source, landed file and rule: the file's bronze rows and how many fail the rule."""
    out = failure_counts(bronze_canonical, rules, SOURCE, SOURCE_FILE)
    return out.select(SOURCE, SOURCE_FILE, "reason", F.col("checked").alias("rows"), "failed")


def late_rows_by_file(bronze_with_file: DataFrame, files: DataFrame) -> DataFrame:
    """Per landed file: rows with pickup in the file's month, the month before, after, other, none.

    ``files`` holds (taxi_type, _source_file, period 'yyyy-MM'), one row per
    landed file; files without rows count zero. Trips are counted per file and
    pickup month before they meet the listing.
    """
    months = bronze_with_file.groupBy(SOURCE, SOURCE_FILE, month_text(F.col(PICKUP)).alias("mes")).agg(
        F.count(F.lit(1)).alias("trips"))
    joined = files.join(months, [SOURCE, SOURCE_FILE], "left")
    start = month_start(F.col("period"))
    mes = F.col("mes")
    kind = (
        F.when(mes.isNull(), "null_pickup")
        .when(mes == F.col("period"), "in_month")
        .when(mes == F.date_format(F.add_months(start, -1), "yyyy-MM"), "prev_month")
        .when(mes == F.date_format(F.add_months(start, 1), "yyyy-MM"), "next_month")
        .otherwise("other_month")
    )
    trips = F.coalesce("trips", F.lit(0))
    return joined.withColumn("kind", kind).groupBy(SOURCE, SOURCE_FILE).agg(
        F.sum(trips).alias("rows"),
        *[F.sum(F.when(F.col("kind") == k, trips).otherwise(0)).alias(k)
          for k in ("in_month", "prev_month", "next_month", "other_month", "null_pickup")],
    )


def reconcile(
    bronze_counts: dict[str, DataFrame],
    curated: DataFrame,
    quarantine: DataFrame,
    view: DataFrame,
    deduplicated: DataFrame,
) -> DataFrame:
    """Labelled counts of every layer and whether they balance.

    ``balanced`` holds when bronze = curated + quarantine + removed duplicates
    and no business key is in both silver tables. Each count is a one-row
    aggregate; the overlap test looks the few quarantined keys up in their own
    pickup months of the curated table. Both tables come with the month columns.
    """
    overlap = quarantine.join(
        curated,
        on=[quarantine[c].eqNullSafe(curated[c]) for c in (*BUSINESS_KEY, PICKUP_YEAR, PICKUP_MONTH)],
        how="left_semi",
    )
    row = counts_row({
        **bronze_counts,
        "silver_total": curated,
        "quarantine": quarantine,
        "silver_yellow_view": view,
        "_dedup": deduplicated,
        "_overlap": overlap,
    })
    bronze_sum = sum((F.col(name) for name in bronze_counts), F.lit(0))
    removed = bronze_sum - F.col("_dedup")
    return row.select(
        *bronze_counts.keys(),
        "silver_total",
        "quarantine",
        "silver_yellow_view",
        removed.alias("duplicates_removed"),
        (
            (bronze_sum == F.col("silver_total") + F.col("quarantine") + removed)
            & (F.col("_overlap") == 0)
        ).alias("balanced"),
    )
