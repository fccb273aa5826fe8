"""Business questions answered from the curated table.

Means and sums of money are computed exactly: each amount is taken in whole
cents as a decimal, summed (decimal sums do not depend on partitioning or
order), and the final ratio is rounded half up to two places. A NaN amount in
a group makes that group's result NaN. All aggregates are partial before the
shuffle, so a month holding a third of all trips costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripweave.config import (
    AMOUNT, DROPOFF, PASSENGERS, PICKUP, PICKUP_MONTH, PICKUP_YEAR, SOURCE,
)
from tripweave.functions.columns import beyond_exact, cents, half_up_ratio, non_finite_flag


def _amount_aggs() -> list:
    return [
        F.sum(cents(F.col(AMOUNT))).alias("_cents"),
        F.count(F.col(AMOUNT)).alias("_n_amount"),
        non_finite_flag(F.col(AMOUNT)).alias("_nan"),
        beyond_exact(F.col(AMOUNT)).alias("_large"),
        F.sum(F.col(AMOUNT)).alias("_sum"),
        F.count(F.lit(1)).alias("_rows"),
    ]


def monthly_avg_amount(curated: DataFrame, *group: str) -> DataFrame:
    """Mean amount per trip (2 decimals, half up) and trip count per group and month.

    Columns: *group, pickup_year, pickup_month, media_total_amount, qtd_corridas.
    """
    keys = [*group, PICKUP_YEAR, PICKUP_MONTH]
    agg = curated.groupBy(*keys).agg(*_amount_aggs())
    mean = (
        F.when(F.col("_nan") == 1, F.lit(float("nan")))
        .when(F.col("_large"), F.col("_sum") / F.col("_n_amount"))
        .otherwise(half_up_ratio("_cents", "_n_amount", per_unit=100))
    )
    return agg.select(
        *keys,
        mean.alias("media_total_amount"),
        F.col("_rows").alias("qtd_corridas"),
    ).orderBy(*keys)


def monthly_revenue(curated: DataFrame, *group: str) -> DataFrame:
    """Exact total amount (2 decimals) and trips per group and pickup month."""
    keys = [*group, PICKUP_YEAR, PICKUP_MONTH]
    agg = curated.groupBy(*keys).agg(*_amount_aggs())
    revenue = (
        F.when(F.col("_nan") == 1, F.lit(float("nan")))
        .when(F.col("_large"), F.col("_sum"))
        .otherwise((F.col("_cents").cast("decimal(38,0)") / F.lit(100)).cast("double"))
    )
    return agg.select(*keys, revenue.alias("revenue"), F.col("_rows").alias("trips")).orderBy(*keys)


def mean_monthly_revenue(curated: DataFrame) -> DataFrame:
    """Mean over the months present of each month's exact revenue, 2 decimals half up.

    One row ``receita_media_por_mes``; NULL when there is no row.
    """
    monthly = curated.groupBy(PICKUP_YEAR, PICKUP_MONTH).agg(*_amount_aggs())
    total = monthly.agg(
        F.sum("_cents").alias("_total"),
        F.count(F.lit(1)).alias("_months"),
        F.max("_nan").alias("_nan"),
        F.max("_large").alias("_large"),
        F.sum("_sum").alias("_sum"),
    )
    value = (
        F.when(F.col("_nan") == 1, F.lit(float("nan")))
        .when(F.col("_large"), F.col("_sum") / F.col("_months"))
        .otherwise(half_up_ratio("_total", "_months", per_unit=100))
    )
    return total.select(value.alias("receita_media_por_mes"))


def hourly_passengers(curated: DataFrame, *group: str) -> DataFrame:
    """Mean passengers (2 decimals, half up) and trips per group and pickup hour.

    Only trips with a positive passenger count take part.
    Columns: *group, hora_do_dia, media_passageiros, qtd_corridas.
    """
    rows = curated.where(F.col(PASSENGERS).isNotNull() & (F.col(PASSENGERS) > 0))
    keys = [*group, F.hour(PICKUP).cast("int").alias("hora_do_dia")]
    agg = rows.groupBy(*keys).agg(
        F.sum(F.col(PASSENGERS).cast("long")).alias("_p"),
        F.count(F.lit(1)).alias("qtd_corridas"),
    )
    names = [*group, "hora_do_dia"]
    return agg.select(
        *names,
        half_up_ratio("_p", "qtd_corridas").alias("media_passageiros"),
        "qtd_corridas",
    ).orderBy(*names)


def for_source(curated: DataFrame, taxi_type: str) -> DataFrame:
    return curated.where(F.col(SOURCE) == F.lit(taxi_type))


def for_month(curated: DataFrame, year: int, month: int) -> DataFrame:
    """Rows of one curated partition (the predicate prunes the scan to it)."""
    return curated.where((F.col(PICKUP_YEAR) == F.lit(year)) & (F.col(PICKUP_MONTH) == F.lit(month)))


def trip_duration_by_month(curated: DataFrame, *group: str) -> DataFrame:
    """Trips, mean and longest duration in minutes per group and pickup month.

    Duration is counted in whole seconds, as the duration rule counts it; the
    mean is rounded half up to 2 decimals from the exact total of seconds.
    """
    seconds = F.unix_seconds(F.col(DROPOFF)) - F.unix_seconds(F.col(PICKUP))
    keys = [*group, PICKUP_YEAR, PICKUP_MONTH]
    agg = curated.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum(seconds).alias("_s"),
        F.max(seconds).alias("_max"),
    )
    mean = F.expr(
        "CAST(signum(_s) * ((abs(CAST(_s AS DECIMAL(38,0))) * 200 + 60 * trips) "
        "div (120 * trips)) AS DOUBLE) / 100"
    )
    return agg.select(
        *keys, "trips", mean.alias("mean_minutes"), (F.col("_max") / F.lit(60.0)).alias("max_minutes")
    ).orderBy(*keys)
