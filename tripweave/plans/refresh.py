"""Bring bronze and silver up to date after landed files, or the way they are read, have changed.

Silver holds each trip once, however many files hold it, so a trip leaves silver only
when the last file with it does. A refresh therefore works in two steps:

1. Replace the bronze rows of the changed files alone, and note the pickup months in which
   the set of a file's trips differs between its two versions.
2. Rebuild those months of silver from bronze; no other month is read for it or written.

The months are noted in a table before bronze changes and struck off after silver has been
written. A refresh that stops anywhere is completed by the next one: a file counts as taken
only once its version is recorded, and months still noted are rebuilt first of all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripweave.config import (
    BUSINESS_KEY, DROPOFF, FAIL, FAILURES, LANDING_PATH, PASS, PICKUP, PICKUP_MONTH, PICKUP_YEAR, SOURCE_FILE, STATUS, SourceSpec,
)
from tripweave.functions.columns import basename, parse_known_forms, parse_wallclock
from tripweave.operators import curate, rules, standardize
from tripweave.plans import storage
from tripweave.plans.incremental import merged_state
from tripweave.plans.pipeline import (
    CURATED_TABLE, FILE_VERSION, LABELLED_STAGING, QUARANTINE_TABLE, CurationRun, stage_labels,
)

MONTH = (PICKUP_YEAR, PICKUP_MONTH)
PENDING_MONTHS = "_months_to_rebuild"


def replace_partitions(rows: DataFrame, path: str, by: tuple[str, ...], parts: list[tuple]) -> None:
    """Make ``rows`` all that the partitions ``parts`` of the table at ``path`` hold; others are not touched.

    ``rows`` is read twice and must come from a written table. Spark replaces the partitions
    that get rows in one write; each of the others is overwritten with none.
    """
    spark = rows.sparkSession
    with storage.open_files(spark):
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by).parquet(path)
    filled = {tuple(r) for r in rows.select(*by).distinct().collect()}
    for part in parts:
        names = [f"{c}={'__HIVE_DEFAULT_PARTITION__' if v is None else v}" for c, v in zip(by, part, strict=True)]
        folder = "/".join([path, *names])
        if part not in filled and storage.exists(spark, folder):
            rows.drop(*by).limit(0).write.mode("overwrite").parquet(folder)


# ---- which files changed ---------------------------------------------------


def changed_files(run: CurationRun, spec: SourceSpec) -> list[str]:
    """Names of the source's files that are new, gone, or landed again since bronze took them.

    A file landed again keeps its name but not both its size and its time.
    """
    present = run.files_of(spec).select("file_name", *FILE_VERSION)
    taken = run.spark.read.parquet(run.ingested_path(spec)).select("file_name", *FILE_VERSION)
    differ = present.exceptAll(taken).union(taken.exceptAll(present))
    return sorted(r[0] for r in differ.select("file_name").distinct().collect())


# ---- bronze ----------------------------------------------------------------


def _changed_months(old: DataFrame, new: DataFrame) -> DataFrame:
    """Pickup months of the trips that only one of two sets of rows holds."""
    both = old.select(*BUSINESS_KEY, F.lit(0).alias("v")).union(new.select(*BUSINESS_KEY, F.lit(1)))
    only_one = both.groupBy(*BUSINESS_KEY).agg(F.min("v").alias("lo"), F.max("v").alias("hi")).where("lo = hi")
    return curate.with_partitions(only_one).select(*MONTH).distinct()


def replace_files(run: CurationRun, spec: SourceSpec, names: list[str],
                  parse: standardize.TimeParser = parse_wallclock) -> None:
    """Replace the bronze rows and cast rejects of the named files by what their raw rows give now."""
    spark, path = run.spark, run.bronze_path(spec)
    work = storage.fresh_dir(run.bronze_root, "_refresh")
    files = run.files_of(spec).where(F.col("file_name").isin(names))
    with storage.open_files(spark):
        run.bronze_frame(spec, files, parse).write.partitionBy(SOURCE_FILE).parquet(f"{work}/rows")
    # The schema is given, since the files may have no rows at all now.
    new = spark.read.schema(run.bronze(spec).schema).parquet(f"{work}/rows")
    old = run.bronze(spec).where(F.col(SOURCE_FILE).isin(names))
    _changed_months(curate.canonical(old, spec), curate.canonical(new, spec)).write.mode("append").parquet(
        run.silver_path(PENDING_MONTHS))
    replace_partitions(new, path, (SOURCE_FILE,), [(n,) for n in names])

    lost = standardize.cast_loss_rows(run.raw(spec, files), spec, LANDING_PATH, parse)
    others = run.rejects(spec).where(~basename(F.col(LANDING_PATH)).isin(names))
    others.union(lost).write.parquet(f"{work}/rejects")
    spark.read.parquet(f"{work}/rejects").write.mode("overwrite").parquet(run.rejects_path(spec))
    storage.remove(spark, work)  # this call's own copies


# ---- silver ----------------------------------------------------------------


def rebuild_pending_months(run: CurationRun) -> list[tuple]:
    """Rebuild the noted months of the labels, curated and quarantine tables from bronze; return them."""
    spark, path = run.spark, run.silver_path(PENDING_MONTHS)
    if not storage.exists(spark, path):
        return []
    pending = spark.read.schema(f"{PICKUP_YEAR} int, {PICKUP_MONTH} int").parquet(path)
    months = [tuple(r) for r in pending.distinct().collect()]
    if not months:
        return []
    month = F.year(PICKUP) * 100 + F.month(PICKUP)
    wanted = month.isin([y * 100 + m for y, m in months if y]) | (month.isNull() & F.lit((None, None) in months))
    work = storage.fresh_dir(run.silver_root, "_refresh")
    labelled = stage_labels(rules.label(curate.dedup(run.unified().where(wanted)), run.rules()), work)
    passed, failed = rules.split(labelled)
    replace_partitions(curate.with_partitions(labelled), run.silver_path(LABELLED_STAGING), (STATUS, *MONTH),
                       [(s, *m) for s in (PASS, FAIL) for m in months])
    replace_partitions(curate.curated_rows(passed), run.silver_path(CURATED_TABLE), MONTH, months)
    replace_partitions(curate.with_partitions(curate.quarantine_rows(failed)), run.silver_path(QUARANTINE_TABLE), MONTH, months)
    pending.limit(0).write.mode("overwrite").parquet(path)
    storage.remove(spark, work)  # this call's own labels
    return months


# ---- jobs ------------------------------------------------------------------


def refresh_files(run: CurationRun) -> list[tuple]:
    """Take in files that landed new or again, and drop those that are gone; return the months rebuilt.

    Afterwards all tables hold what a full build over the present files gives. Without a change
    nothing is written.
    """
    with storage.small_reads(run.spark):
        for spec in run.specs:
            names = changed_files(run, spec)
            if names:
                replace_files(run, spec, names)
                run.record_files(spec, run.files_of(spec), "overwrite")
        return rebuild_pending_months(run)


def repair_times(run: CurationRun) -> list[tuple]:
    """Read lost times again in the forms of ``parse_known_forms``; return the months rebuilt.

    Only files that hold such a time are read again. Their repaired values leave the rejects
    table, so a second repair finds nothing to do.
    """
    with storage.small_reads(run.spark):
        for spec in run.specs:
            lost = run.rejects(spec).where(F.col("column_name").isin(PICKUP, DROPOFF) & parse_known_forms(F.col("raw_value")).isNotNull())
            names = [r[0] for r in lost.select(basename(F.col(LANDING_PATH))).distinct().collect()]
            if names:
                replace_files(run, spec, names, parse_known_forms)
        return rebuild_pending_months(run)


def silver_changes(before: CurationRun, after: CurationRun) -> DataFrame:
    """Trips that only one of two runs has in silver: the key, ``change``, its status and failures there."""
    state = lambda run, change: merged_state(run).withColumn("change", F.lit(change))
    found = state(before, "removed").unionByName(state(after, "added")).groupBy(*BUSINESS_KEY).agg(
        F.count(F.lit(1)).alias("n"), *[F.first(c).alias(c) for c in ("change", STATUS, FAILURES)])
    return found.where("n = 1").drop("n")
