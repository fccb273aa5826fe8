"""How far the values of a source move from one month to the next.

Rule failures show only values that a rule forbids. The distance between two months'
distributions also shows a fare meter that starts to round, or a source that drops
short trips, while every single row still passes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripweave.config import AMOUNT, DROPOFF, PASSENGERS, PICKUP, SOURCE
from tripweave.operators.rules import wallclock_literal

SERIES = (SOURCE, "measure", "month")


def value_counts(trips: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """How often each value occurs in a month and in the month before it.

    One row per source, measure, month and value, numbered by ``part``: parts are
    neighbouring ranges of values, so each holds a bounded share of any month. Months are
    counted as 12 * year + month. NULL and NaN are no values.
    """
    first, last = 12 * start.year + start.month, 12 * end.year + end.month - (end == dt.datetime(end.year, end.month, 1))
    micros = F.unix_micros(DROPOFF) - F.unix_micros(PICKUP)
    own = 12 * F.year(PICKUP) + F.month(PICKUP)
    uses = F.inline(F.array(*[
        F.struct(F.lit(name).alias("measure"), value.cast("double").alias("value"), (own + later).alias("month"), F.lit(later).alias("before"))
        for name, value in (("total_amount", F.col(AMOUNT)), ("passenger_count", F.col(PASSENGERS)), ("duration_seconds", micros))
        for later in (0, 1)]))
    in_period = (F.col(PICKUP) >= wallclock_literal(start)) & (F.col(PICKUP) < wallclock_literal(end))
    values = trips.where(in_period).select(SOURCE, uses).where(
        F.col("value").isNotNull() & ~F.isnan("value") & F.col("month").between(first + 1, last))
    counts = values.groupBy(*SERIES, "value").agg(F.sum(1 - F.col("before")).alias("now"), F.sum("before").alias("before"))
    return counts.repartitionByRange(*SERIES, "value").withColumn("part", F.spark_partition_id())


def largest_distances(counts: DataFrame) -> DataFrame:
    """The largest difference between the shares of values up to any x, for every month and the one before.

    ``counts`` are written ``value_counts``. Shares are summed within each part, starting
    from the sums of the parts below it, so no task sees a whole month.
    Columns: taxi_type, measure, month ('yyyy-MM'), value_count, prev_value_count, distance.
    """
    parts = counts.groupBy(*SERIES, "part").agg(F.sum("now").alias("part_now"), F.sum("before").alias("part_before"))
    series = Window.partitionBy(*SERIES)
    below = series.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(
        *SERIES, "part",
        F.sum("part_now").over(series).alias("n_now"), F.sum("part_before").over(series).alias("n_before"),
        F.coalesce(F.sum("part_now").over(below), F.lit(0)).alias("below_now"),
        F.coalesce(F.sum("part_before").over(below), F.lit(0)).alias("below_before"),
    ).where("n_now > 0 AND n_before > 0")
    so_far = Window.partitionBy(*SERIES, "part").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    share = lambda when: (F.col(f"below_{when}") + F.sum(when).over(so_far)) / F.col(f"n_{when}")
    shares = counts.join(parts, [*SERIES, "part"]).withColumn("distance", F.abs(share("now") - share("before")))
    found = shares.groupBy(*SERIES).agg(
        F.first("n_now").alias("value_count"), F.first("n_before").alias("prev_value_count"), F.max("distance").alias("distance"))
    month = F.col("month") - 1
    name = F.date_format(F.make_date(F.floor(month / 12).cast("int"), (month % 12 + 1).cast("int"), F.lit(1)), "yyyy-MM")
    return found.select(SOURCE, "measure", name.alias("month"), "value_count", "prev_value_count", "distance")
