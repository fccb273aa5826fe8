"""Landing-zone discovery and planning over the listing of landed entries.

The listing (one row per entry found under the landing folders) is a small
metadata table; the functions here are still plain DataFrame plans so they
run unchanged over a listing of any size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripweave.config import SourceSpec
from tripweave.functions.columns import month_start

DATA_SUFFIX = ".parquet"


class LandingError(RuntimeError):
    """A source has nothing to ingest, or planned files are missing."""


def _specs_frame(spark: SparkSession, specs: list[SourceSpec]) -> DataFrame:
    return spark.createDataFrame(
        [
            (s.taxi_type, s.landing_dir, s.file_prefix, s.period_year, list(s.period_months))
            for s in specs
        ],
        "taxi_type string, landing_dir string, file_prefix string, "
        "period_year int, period_months array<int>",
    )


def discovered_files(
    spark: SparkSession, listing: DataFrame, specs: list[SourceSpec]
) -> DataFrame:
    """Data files each source will read, ranked in read order.

    A source reads the entries directly in its landing folder whose name ends
    with '.parquet' (case-sensitive), so half-written '.tmp' downloads,
    checksum files and markers are skipped. Files are read in byte-wise
    file-name order; ``file_rank`` is the 1-based position.

    Columns: taxi_type, path, file_name, file_rank, size_bytes, modified_at, footer_schema.
    """
    cfg = _specs_frame(spark, specs).select("taxi_type", "landing_dir")
    files = listing.join(
        F.broadcast(cfg), listing["source_dir"] == cfg["landing_dir"], "inner"
    ).where(F.col("file_name").endswith(DATA_SUFFIX))
    # Byte-wise order: compare the UTF-8 bytes, not the collation of the session.
    order = Window.partitionBy("taxi_type").orderBy(F.encode("file_name", "UTF-8"), "path")
    return files.select(
        "taxi_type",
        "path",
        "file_name",
        F.row_number().over(order).cast("int").alias("file_rank"),
        "size_bytes",
        "modified_at",
        "footer_schema",
    )


def require_discovered(discovered: DataFrame, specs: list[SourceSpec]) -> None:
    """Raise naming the folder of every source that has no data file to read."""
    present = {
        r["taxi_type"]
        for r in discovered.select("taxi_type").distinct().collect()
    }
    empty = [s.landing_dir for s in specs if s.taxi_type not in present]
    if empty:
        raise LandingError(
            "no data file ('*" + DATA_SUFFIX + "') found in landing folder(s): "
            + ", ".join(empty)
        )


def planned_files(spark: SparkSession, specs: list[SourceSpec]) -> DataFrame:
    """Expected monthly file names: prefix + 'yyyy-MM' + '.parquet' per planned month."""
    cfg = _specs_frame(spark, specs)
    month = F.explode("period_months").alias("m")
    return cfg.select("taxi_type", "file_prefix", "period_year", month).select(
        "taxi_type",
        F.concat(
            "file_prefix",
            F.format_string("%04d-%02d", "period_year", "m"),
            F.lit(DATA_SUFFIX),
        ).alias("file_name"),
        F.format_string("%04d-%02d", "period_year", "m").alias("period"),
    )


def period_of_name(file_name, prefix) -> F.Column:
    """'yyyy-MM' between prefix and '.parquet' when the name has that form, else NULL."""
    middle = F.when(
        F.startswith(file_name, prefix) & F.endswith(file_name, F.lit(DATA_SUFFIX)),
        F.expr("substring(file_name, length(file_prefix) + 1, "
               "length(file_name) - length(file_prefix) - 8)"),
    )
    return F.when(middle.rlike(r"^[0-9]{4}-[0-9]{2}$"), middle)


def landing_gaps(
    spark: SparkSession, listing: DataFrame, specs: list[SourceSpec]
) -> DataFrame:
    """Planned versus landed files: 'present', 'missing' or 'unplanned' per name."""
    plan = planned_files(spark, specs).select("taxi_type", "file_name")
    found = discovered_files(spark, listing, specs).select("taxi_type", "file_name")
    prefixes = _specs_frame(spark, specs).select("taxi_type", "file_prefix")
    both = plan.withColumn("planned", F.lit(True)).join(
        found.withColumn("found", F.lit(True)), ["taxi_type", "file_name"], "full_outer"
    )
    status = (
        F.when(F.col("planned") & F.col("found"), "present")
        .when(F.col("planned"), "missing")
        .otherwise("unplanned")
    )
    return both.join(F.broadcast(prefixes), "taxi_type").select(
        "taxi_type",
        "file_name",
        period_of_name(F.col("file_name"), F.col("file_prefix")).alias("period"),
        status.alias("status"),
    )


def require_no_gaps(gaps: DataFrame) -> None:
    """After checking the whole plan, fail listing every missing file."""
    missing = (
        gaps.where(F.col("status") == "missing")
        .select("taxi_type", "file_name")
        .orderBy("taxi_type", "file_name")
        .collect()
    )
    if missing:
        raise LandingError(
            "planned files not landed: "
            + ", ".join(f"{r['taxi_type']}:{r['file_name']}" for r in missing)
        )


def ignored_entries(
    spark: SparkSession,
    listing: DataFrame,
    specs: list[SourceSpec],
    trip_paths: DataFrame,
) -> DataFrame:
    """Landing entries ingestion skips, why, and how many trip rows they hold.

    ``trip_paths`` is the ``landing_path`` column of all raw trip rows; it is
    aggregated per path before the join so only one row per path is shuffled.
    """
    cfg = _specs_frame(spark, specs).select("landing_dir").distinct()
    known = listing.join(
        F.broadcast(cfg), listing["source_dir"] == cfg["landing_dir"], "left"
    )
    reason = F.when(F.col("landing_dir").isNull(), "unknown_folder").when(
        ~F.col("file_name").endswith(DATA_SUFFIX), "not_parquet_suffix"
    )
    skipped = known.select("path", "file_name", "source_dir", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )
    per_path = trip_paths.groupBy(F.col("landing_path").alias("path")).agg(
        F.count(F.lit(1)).alias("trip_rows")
    )
    return skipped.join(per_path, "path", "left").select(
        "path",
        "file_name",
        "source_dir",
        "reason",
        F.coalesce("trip_rows", F.lit(0)).cast("long").alias("trip_rows"),
    )


def drift_groups(
    spark: SparkSession, listing: DataFrame, specs: list[SourceSpec]
) -> DataFrame:
    """Discovered files grouped by their exact physical footer schema text.

    Each group can be read by one multi-file scan and cast once, instead of one
    scan per file.
    """
    files = discovered_files(spark, listing, specs)
    name_bytes = F.encode("file_name", "UTF-8")
    return files.groupBy("taxi_type", "footer_schema").agg(
        F.count(F.lit(1)).alias("file_count"),
        F.min_by("file_name", name_bytes).alias("first_file"),
        F.max_by("file_name", name_bytes).alias("last_file"),
    )


def landing_lag(
    spark: SparkSession, listing: DataFrame, specs: list[SourceSpec]
) -> DataFrame:
    """Whole days between the end of each file's month and its landing time."""
    files = discovered_files(spark, listing, specs).join(
        F.broadcast(_specs_frame(spark, specs).select("taxi_type", "file_prefix")),
        "taxi_type",
    )
    period = period_of_name(F.col("file_name"), F.col("file_prefix"))
    month_end = F.add_months(month_start(period), 1)
    micros = F.timestamp_diff(
        "MICROSECOND", F.col("month_end").cast("timestamp_ntz"), F.col("modified_at")
    )
    return (
        files.withColumn("period", period)
        .where(F.col("period").isNotNull())
        .withColumn("month_end", month_end)
        .select(
            "taxi_type",
            "file_name",
            "period",
            "modified_at",
            F.floor(micros / F.lit(86_400_000_000)).cast("int").alias("lag_days"),
        )
        .orderBy("taxi_type", "period")
    )
