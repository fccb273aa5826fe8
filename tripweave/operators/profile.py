"""Profiles of the bronze tables: defects, amount distribution, monthly volume."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripweave.config import AMOUNT, PASSENGERS, PICKUP, SOURCE, Thresholds
from tripweave.functions.columns import month_text
from tripweave.operators.rules import wallclock_literal


def defect_profile(bronze: DataFrame, th: Thresholds = Thresholds()) -> DataFrame:
    """Per source, in one pass: rows, NULL passengers, amount <= 0, pickups before/after the period.

    ``bronze`` carries canonical ``pickup_datetime`` and ``taxi_type``.
    """
    pickup = F.col(PICKUP)
    return bronze.groupBy(SOURCE).agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col(PASSENGERS).isNull()).cast("long").alias("passenger_null"),
        F.count_if(F.col(AMOUNT) <= F.lit(0.0)).cast("long").alias("amount_nao_positivo"),
        F.count_if(pickup < wallclock_literal(th.start)).cast("long").alias("antes_jan"),
        F.count_if(pickup >= wallclock_literal(th.end)).cast("long").alias("depois_mai"),
    )


def amount_summary(bronze: DataFrame) -> DataFrame:
    """count, mean, sample standard deviation, min and max of total_amount (NULLs ignored)."""
    a = F.col(AMOUNT)
    return bronze.agg(
        F.count(a).alias("count"),
        F.avg(a).alias("mean"),
        F.stddev_samp(a).alias("stddev"),
        F.min(a).alias("min"),
        F.max(a).alias("max"),
    )


def amount_quartiles(bronze: DataFrame, accuracy: int = 100_000) -> DataFrame:
    """Approximate quartiles of total_amount from a mergeable sketch (no sort of the column).

    With ``accuracy`` A the rank error is at most 1/A of the values; each result
    is one of the input values.
    """
    q = F.percentile_approx(F.col(AMOUNT), [0.25, 0.5, 0.75], accuracy)
    return bronze.where(F.col(AMOUNT).isNotNull()).agg(q.alias("q")).select(
        F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75")
    )


def monthly_volume(bronze: DataFrame) -> DataFrame:
    """Rows per source and pickup month 'yyyy-MM' (NULL pickups as NULL), stray years included."""
    return (
        bronze.groupBy(SOURCE, month_text(F.col(PICKUP)).alias("mes"))
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(SOURCE, F.asc_nulls_first("mes"))
    )
