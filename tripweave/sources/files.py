"""Reading landed Parquet files whose physical types drift between months.

A plain multi-file read fails when files disagree on a column's type (an
int64 passenger count in one month, a double in the next), and reading file
by file makes one scan per file. Here the discovered files are grouped by
their footer schema; each group is one multi-file scan, cast once to the
target schema, and the groups are unioned: as many scans as distinct
schemas, however many files there are. The landed file of every row comes
from the scan's own ``_metadata.file_name``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripweave.config import SOURCE_FILE, SourceSpec
from tripweave.operators.curate import unify
from tripweave.operators.standardize import standardize


def schema_groups(discovered: DataFrame) -> dict[str, list[str]]:
    """Footer schema text -> paths of the discovered files carrying it.

    ``discovered`` is the file listing of one source (path, footer_schema).
    The result holds one entry per landed file, a bounded metadata list that
    Spark itself needs on the driver to plan the scans.
    """
    groups: dict[str, list[str]] = {}
    rows = discovered.select("path", F.coalesce("footer_schema", F.lit("")).alias("s")).collect()
    for r in rows:
        groups.setdefault(r["s"], []).append(r["path"])
    return {k: sorted(v) for k, v in groups.items()}


def footer_groups(spark: SparkSession, paths: list[str]) -> dict[str, list[str]]:
    """Physical schema -> the files that carry it, read from the files' own footers."""
    groups: dict[str, list[str]] = {}
    for path in sorted(paths):
        groups.setdefault(spark.read.parquet(path).schema.simpleString(), []).append(path)
    return groups


def read_drifted(spark: SparkSession, spec: SourceSpec, groups: dict[str, list[str]]) -> DataFrame:
    """Target-schema rows of all files, with ``_source_file``; one scan per schema group."""
    frames = []
    for paths in groups.values():
        scan = spark.read.parquet(*paths)
        tagged = scan.select("*", F.col("_metadata.file_name").alias(SOURCE_FILE))
        frames.append(standardize(tagged, spec, SOURCE_FILE))
    return unify(frames)
