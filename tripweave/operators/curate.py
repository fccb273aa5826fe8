"""From bronze to silver: unify the sources, remove duplicate trips, route by status.

The business key is every canonical column, so deduplication is an exact
``distinct``: Catalyst plans it as a hash aggregate with a partial (map-side)
step, so only one row per key and task crosses the shuffle. Spark normalises
NaN and -0.0 in grouping keys, and NULLs group together, which is exactly the
equality the key needs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripweave.config import (
    BUSINESS_KEY,
    DROPOFF,
    FAILURES,
    PICKUP,
    PICKUP_MONTH,
    PICKUP_YEAR,
    QUARANTINED_AT,
    SOURCE,
    SOURCE_FILE,
    STATUS,
    VENDOR,
    AMOUNT,
    PASSENGERS,
    SourceSpec,
)
from tripweave.operators.rules import wallclock_literal


class SourceColumnError(ValueError):
    """A configured source column is absent from its bronze table."""


def canonical(bronze: DataFrame, spec: SourceSpec, *keep: str) -> DataFrame:
    """One source's bronze rows under canonical names, tagged with the source name.

    Raises when a configured time column is missing instead of silently
    keeping the old name.
    """
    lowered = {c.lower(): c for c in bronze.columns}
    missing = [c for c in (spec.pickup_col, spec.dropoff_col) if c.lower() not in lowered]
    if missing:
        raise SourceColumnError(
            f"bronze table of source '{spec.taxi_type}' lacks configured column(s): "
            + ", ".join(missing)
        )
    return bronze.select(
        F.col(VENDOR),
        F.col(lowered[spec.pickup_col.lower()]).alias(PICKUP),
        F.col(lowered[spec.dropoff_col.lower()]).alias(DROPOFF),
        F.col(PASSENGERS),
        F.col(AMOUNT),
        F.lit(spec.taxi_type).alias(SOURCE),
        *keep,
    )


def unify(frames: list[DataFrame]) -> DataFrame:
    """Union of canonical frames by column name (columns must agree)."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def dedup(unified: DataFrame) -> DataFrame:
    """Distinct trips over the six-column business key."""
    return unified.select(*BUSINESS_KEY).distinct()


def duplicate_groups(unified: DataFrame) -> DataFrame:
    """Business keys occurring more than once, with their number of copies."""
    return (
        unified.groupBy(*BUSINESS_KEY)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def dedup_summary(unified: DataFrame) -> DataFrame:
    """Per source: unified rows, distinct rows, removed rows and keys with copies.

    One aggregation to key counts, then a small per-source aggregate.
    """
    per_key = unified.groupBy(*BUSINESS_KEY).agg(F.count(F.lit(1)).alias("n"))
    return per_key.groupBy(SOURCE).agg(
        F.sum("n").cast("long").alias("raw_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_if(F.col("n") > 1).alias("dup_groups"),
    ).select(
        SOURCE,
        "raw_rows",
        "distinct_rows",
        (F.col("raw_rows") - F.col("distinct_rows")).alias("removed"),
        F.col("dup_groups").cast("long").alias("dup_groups"),
    )


def cross_file_duplicates(unified_with_file: DataFrame) -> DataFrame:
    """Pairs of files of one source sharing at least one business key.

    Keys that lie in one file only are left out first, by the smallest and
    largest file name of each. The rest are reduced to the sorted set of files
    holding them; keys are
    then counted per distinct file set, and only those (few) file sets are
    expanded into file pairs. No per-key pair is ever materialised, so a key
    repeated in many files, or a hot file, costs no more than its set.
    """
    ends = unified_with_file.groupBy(*BUSINESS_KEY).agg(F.min(SOURCE_FILE).alias("lo"), F.max(SOURCE_FILE).alias("hi"))
    shared = ends.where("lo < hi").select(*[F.col(c).alias(f"_s_{c}") for c in BUSINESS_KEY])
    held = unified_with_file.join(
        shared, [unified_with_file[c].eqNullSafe(shared[f"_s_{c}"]) for c in BUSINESS_KEY], "left_semi")
    per_key = (
        held.groupBy(*BUSINESS_KEY)
        .agg(F.array_sort(F.collect_set(SOURCE_FILE)).alias("files"))
        .where(F.size("files") > 1)
    )
    per_set = per_key.groupBy(SOURCE, "files").agg(F.count(F.lit(1)).alias("keys"))
    indexed = per_set.select(SOURCE, "keys", F.posexplode("files").alias("ia", "file_a"), "files")
    pairs = indexed.select(
        SOURCE,
        "keys",
        "file_a",
        F.explode(F.slice("files", F.col("ia") + 2, F.size("files"))).alias("file_b"),
    )
    return pairs.groupBy(SOURCE, "file_a", "file_b").agg(
        F.sum("keys").cast("long").alias("shared_keys")
    )


def with_partitions(df: DataFrame) -> DataFrame:
    """Add the curated table's partition columns from the pickup time."""
    return df.withColumn(PICKUP_YEAR, F.year(PICKUP).cast("int")).withColumn(
        PICKUP_MONTH, F.month(PICKUP).cast("int")
    )


def curated_rows(labelled_passed: DataFrame) -> DataFrame:
    """Passed rows in the curated table's column order."""
    return with_partitions(labelled_passed.select(*BUSINESS_KEY))


def quarantine_rows(labelled_failed: DataFrame, at: Column | None = None) -> DataFrame:
    """Failed rows with reasons joined by ',' and the time they were quarantined."""
    return labelled_failed.select(
        *BUSINESS_KEY,
        F.array_join(FAILURES, ",").alias(FAILURES),
        F.col(STATUS),
        (at if at is not None else F.current_timestamp()).alias(QUARANTINED_AT),
    )


def period_filter(df: DataFrame, ts_col: str, start, end) -> DataFrame:
    """Rows with ``start <= ts < end``, plus the implied year/month partition predicate.

    The extra predicate on ``pickup_year``/``pickup_month`` is redundant for the
    result but lets the scan of a table partitioned by them skip every
    partition outside the range.
    """
    lo, hi = wallclock_literal(start), wallclock_literal(end)
    ym = F.col(PICKUP_YEAR) * 100 + F.col(PICKUP_MONTH)
    last = end if (end.day, end.hour, end.minute, end.second, end.microsecond) != (1, 0, 0, 0, 0) \
        else None
    lo_ym = start.year * 100 + start.month
    if last is None:
        # end is the first instant of a month: the previous month is the last one needed
        y, m = (end.year, end.month - 1) if end.month > 1 else (end.year - 1, 12)
    else:
        y, m = end.year, end.month
    hi_ym = y * 100 + m
    return df.where((ym >= F.lit(lo_ym)) & (ym <= F.lit(hi_ym))).where(
        (F.col(ts_col) >= lo) & (F.col(ts_col) < hi)
    )
