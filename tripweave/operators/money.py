"""Where charged amounts mislead: refunds, totals that don't add up, restated revenue, outliers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripweave.config import (
    AMOUNT, BUSINESS_KEY, LANDING_PATH, PASS, PICKUP_MONTH, PICKUP_YEAR, SOURCE, SOURCE_FILE, STATUS, SourceSpec,
)
from tripweave.functions.columns import amount_total, beyond_exact, cents, in_dollars, non_finite_flag
from tripweave.operators import curate

# What a total is made of; a source carries some of these.
CHARGES = ("fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge",
           "congestion_surcharge", "airport_fee", "ehail_fee")


def net_monthly_revenue(labelled: DataFrame) -> DataFrame:
    """Revenue per source and pickup month, with and without the trips that a refund reversed.

    A refund is a row with a negative amount; it reverses the passed trip that has the
    opposite amount and is equal otherwise. ``labelled`` holds each trip once, so a trip and
    its refund are the only two rows that agree in everything but the amount's sign: one
    grouping brings them together, and no trip can be reversed twice.
    Columns: taxi_type, pickup_year, pickup_month, gross_revenue, reversed_trips, net_revenue.
    """
    alike = [c for c in BUSINESS_KEY if c != AMOUNT]
    trips = labelled.groupBy(*alike, F.abs(AMOUNT).alias("size")).agg(
        F.coalesce(F.bool_or(F.col(AMOUNT) < 0), F.lit(False)).alias("reversed"),
        F.max(F.when(F.col(STATUS) == PASS, F.col(AMOUNT))).alias(AMOUNT))
    return curate.with_partitions(trips.where(F.col(AMOUNT).isNotNull())).groupBy(SOURCE, PICKUP_YEAR, PICKUP_MONTH).agg(
        amount_total(F.col(AMOUNT)).alias("gross_revenue"), F.count_if("reversed").alias("reversed_trips"),
        amount_total(F.when(~F.col("reversed"), F.col(AMOUNT))).alias("net_revenue"))


def unexplained_totals(raw: DataFrame, spec: SourceSpec, tolerance: float = 0.005) -> DataFrame:
    """Raw rows whose total is not the sum of their charges, by more than ``tolerance`` either way.

    A NULL charge counts as 0; a NaN anywhere is a difference; rows without a total are left out.
    Columns: taxi_type, landing_path, total_amount, charges_sum, difference.
    """
    present = {c.lower(): c for c in raw.columns}
    charges = F.lit(0.0)
    for name in CHARGES:
        if name in present:
            charges = charges + F.coalesce(F.col(present[name]).cast("double"), F.lit(0.0))
    found = raw.select(F.lit(spec.taxi_type).alias(SOURCE), LANDING_PATH, F.col(AMOUNT).cast("double").alias(AMOUNT), charges.alias("charges_sum"))
    difference = F.col(AMOUNT) - F.col("charges_sum")
    # Spark orders NaN above every number, so a NaN difference passes the comparison.
    return found.withColumn("difference", difference).where(F.abs("difference") > tolerance)


def revenue_restatements(passed: DataFrame, files: DataFrame) -> DataFrame:
    """How each landed file changed the revenue of every pickup month it adds trips to.

    ``passed`` has the bronze rows of trips in silver with their ``_source_file``; ``files``
    has taxi_type, path, file_name and modified_at. Files land in order of modified_at, then
    path; a trip belongs to the first file that holds it. Trips are summed per file and month
    before revenue is carried forward.
    Columns: path, landed_at, taxi_type, pickup_year, pickup_month, trips_added, revenue_before, revenue_after.
    """
    landed = files.select(SOURCE, F.col("file_name").alias(SOURCE_FILE), F.struct(F.col("modified_at").alias("at"), "path").alias("landing"))
    # Files are numbered in their order: the least number of a trip is found by hashing, the least structure only by sorting.
    landed = landed.withColumn("number", F.row_number().over(Window.partitionBy(SOURCE).orderBy("landing")))
    numbers = F.broadcast(landed.select(SOURCE, SOURCE_FILE, "number"))
    first = passed.join(numbers, [SOURCE, SOURCE_FILE]).groupBy(*BUSINESS_KEY).agg(F.min("number").alias("number"))
    amount = F.col(AMOUNT)
    added = curate.with_partitions(first).groupBy("number", SOURCE, PICKUP_YEAR, PICKUP_MONTH).agg(
        F.count(F.lit(1)).alias("trips_added"), F.sum(cents(amount)).alias("cents"), non_finite_flag(amount).alias("odd"),
        beyond_exact(amount).alias("large"), F.sum(amount).alias("total"))
    added = added.join(F.broadcast(landed.select(SOURCE, "number", "landing")), [SOURCE, "number"])
    landings = Window.partitionBy(SOURCE, PICKUP_YEAR, PICKUP_MONTH).orderBy("landing")

    def revenue(last: int) -> Column:
        known = landings.rowsBetween(Window.unboundedPreceding, last)
        return (
            F.when(F.max("odd").over(known) == 1, F.lit(float("nan")))
            .when(F.max("large").over(known), F.sum("total").over(known))
            .otherwise(in_dollars(F.sum("cents").over(known)))
        )

    return added.select(
        F.col("landing.path").alias("path"), F.col("landing.at").cast("timestamp").alias("landed_at"), SOURCE, PICKUP_YEAR, PICKUP_MONTH,
        "trips_added", revenue(-1).alias("revenue_before"), revenue(0).alias("revenue_after"))


def route_outliers(details: DataFrame, times: float = 5.0) -> DataFrame:
    """Trips charged more than ``times`` the median of their route: source, pickup zone and dropoff zone.

    The median is exact; equal amounts of a route are counted together, so a busy route
    costs as much as it has different amounts. NaN amounts take no part.
    Columns: the business key, PULocationID, DOLocationID, route_trips, route_median.
    """
    route = [SOURCE, "PULocationID", "DOLocationID"]
    trips = details.where(~F.isnan(AMOUNT)).select(*BUSINESS_KEY, *route[1:])
    usual = trips.groupBy(*route).agg(F.count(F.lit(1)).alias("route_trips"), F.percentile(AMOUNT, 0.5).alias("route_median"))
    found = trips.join(usual, route).where(F.col(AMOUNT) > times * F.col("route_median"))
    return found.select(*BUSINESS_KEY, *route[1:], "route_trips", "route_median")
