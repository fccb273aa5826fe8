"""Tables for dashboards, made from curated trips."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripweave.config import AMOUNT, DROPOFF, PICKUP, SOURCE
from tripweave.functions.columns import beyond_exact, cents, in_dollars, non_finite_flag


def daily_trips(curated: DataFrame, sources: list[str], first: dt.date, last: dt.date) -> DataFrame:
    """Trips and revenue per source and calendar day, days without trips included.

    ``revenue_7d`` covers a day and the six before it, as far as they lie in the calendar;
    ``trips_week_before`` is NULL in its first week. Revenues are exact sums. Trips are
    summed by day before the calendar is joined, so all that follows has a row per day.
    Columns: taxi_type, pickup_date, trips, revenue, revenue_7d, trips_week_before.
    """
    spark = curated.sparkSession
    calendar = spark.createDataFrame([(s, first, last) for s in sources], f"{SOURCE} string, first date, last date").select(
        SOURCE, F.explode(F.sequence("first", "last")).alias("pickup_date"))
    amount = F.col(AMOUNT)
    days = curated.groupBy(SOURCE, F.to_date(PICKUP).alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("trips"), F.sum(cents(amount)).alias("cents"), non_finite_flag(amount).alias("odd"),
        beyond_exact(amount).alias("large"), F.sum(amount).alias("total"))
    by_day = Window.partitionBy(SOURCE).orderBy("pickup_date")
    week = by_day.rowsBetween(-6, 0)

    def revenue(over) -> Column:
        return (
            F.when(over(F.max("odd")) == 1, F.lit(float("nan")))
            .when(over(F.max("large")), over(F.sum("total")))
            .otherwise(in_dollars(over(F.sum("cents"))))
        )

    day = by_day.rowsBetween(0, 0)
    return calendar.join(days, [SOURCE, "pickup_date"], "left").select(
        SOURCE, "pickup_date", F.coalesce("trips", F.lit(0)).alias("trips"),
        revenue(lambda c: c.over(day)).alias("revenue"), revenue(lambda c: c.over(week)).alias("revenue_7d"),
        F.lag(F.coalesce("trips", F.lit(0)), 7).over(by_day).alias("trips_week_before"))


def zone_balance(details: DataFrame) -> DataFrame:
    """Cabs that leave and reach each zone per clock hour, and the balance since the first trip.

    A trip leaves its pickup zone in the hour of its pickup and reaches its dropoff zone in
    the hour of its dropoff. The balance runs over hours of a zone, not over trips.
    Columns: taxi_type, zone_id, hour_start, departures, arrivals, balance.
    """
    move = lambda zone, time, leaves: F.struct(
        F.col(zone).cast("long").alias("zone_id"), F.date_trunc("hour", time).alias("hour_start"),
        F.lit(leaves).alias("leaves"))
    moves = details.select(SOURCE, F.inline(F.array(move("PULocationID", PICKUP, 1), move("DOLocationID", DROPOFF, 0))))
    hours = moves.groupBy(SOURCE, "zone_id", "hour_start").agg(
        F.sum("leaves").cast("long").alias("departures"), F.sum(1 - F.col("leaves")).cast("long").alias("arrivals"))
    so_far = Window.partitionBy(SOURCE, "zone_id").orderBy("hour_start").rowsBetween(Window.unboundedPreceding, 0)
    return hours.withColumn("balance", F.sum(F.col("arrivals") - F.col("departures")).over(so_far))
