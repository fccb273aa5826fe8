"""Publish silver tables only after they have passed the checks that readers rely on.

A candidate is a pair of curated and quarantine tables in a folder of its own. Readers
find the published pair through one small file that names its folder, so they change
over in one step, and a candidate that fails leaves them where they were.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripweave.config import BUSINESS_KEY, PICKUP_MONTH, PICKUP_YEAR
from tripweave.operators import curate, rules
from tripweave.plans import storage
from tripweave.plans.pipeline import CURATED_TABLE, QUARANTINE_TABLE

EXPECTATIONS = ("key_unique", "rules_hold", "none_lost")


def violations(curated: DataFrame, quarantine: DataFrame, bronze_rows: DataFrame, rule_set: list[rules.Rule]) -> DataFrame:
    """How often a pair of silver tables breaks each expectation: ``expectation``, ``violations``.

    * ``key_unique``: rows beyond the first of a trip in both tables together
    * ``rules_hold``: curated rows that fail a rule
    * ``none_lost``: trips of ``bronze_rows`` that are in neither table

    The first and the last come from one grouping of all keys; rows of a trip are
    combined before the shuffle, however often a file repeats them.
    """
    held = curated.select(*BUSINESS_KEY).union(quarantine.select(*BUSINESS_KEY)).withColumn("held", F.lit(1))
    all_rows = held.union(bronze_rows.select(*BUSINESS_KEY, F.lit(0)))
    per_trip = all_rows.groupBy(*BUSINESS_KEY).agg(F.sum("held").alias("held"))
    keys = per_trip.agg(F.coalesce(F.sum(F.greatest(F.col("held") - 1, F.lit(0))), F.lit(0)).alias("key_unique"),
                        F.count_if(F.col("held") == 0).alias("none_lost"))
    broken = curated.agg(F.count_if(F.size(rules.failures(rule_set)) > 0).alias("rules_hold"))
    listed = lambda counts: F.inline(F.array(*[
        F.struct(F.lit(c).alias("expectation"), F.col(c).cast("long").alias("violations")) for c in counts.columns]))
    return keys.select(listed(keys)).union(broken.select(listed(broken)))


@dataclass(frozen=True)
class SilverShelf:
    """Candidates and the published pair of silver tables below one folder."""

    spark: SparkSession
    root: str

    @property
    def _marker(self) -> str:
        return f"{self.root}/PUBLISHED"

    def write_candidate(self, curated: DataFrame, quarantine: DataFrame) -> str:
        """Write both tables aside, by pickup month; return their folder."""
        folder = storage.fresh_dir(self.root, "candidate")
        for rows, table in ((curated, CURATED_TABLE), (quarantine, QUARANTINE_TABLE)):
            writer = curate.with_partitions(rows).write
            # Split by month, a table without rows would have no file at all to name its columns.
            (writer if rows.isEmpty() else writer.partitionBy(PICKUP_YEAR, PICKUP_MONTH)).parquet(f"{folder}/{table}")
        return folder

    def tables(self, folder: str) -> tuple[DataFrame, DataFrame]:
        """The curated and quarantine tables of a candidate."""
        read = self.spark.read.parquet
        return read(f"{folder}/{CURATED_TABLE}"), read(f"{folder}/{QUARANTINE_TABLE}")

    def published(self) -> str | None:
        """The folder that readers see, or None before the first publication."""
        return storage.read_text(self.spark, self._marker)

    def publish_if_sound(self, folder: str, bronze_rows: DataFrame, rule_set: list[rules.Rule]) -> tuple[dict[str, int], bool]:
        """Check the written tables of a candidate; publish it if no expectation is broken.

        Returns the violations per expectation and whether the candidate was published.
        """
        found = {r[0]: r[1] for r in violations(*self.tables(folder), bronze_rows, rule_set).collect()}
        sound = not any(found.values())
        if sound:
            storage.write_text(self.spark, self._marker, folder)
        return found, sound
