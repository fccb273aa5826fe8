"""Access to the input tables: raw trip rows, the landing-zone listing and config."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tripweave.config import SourceSpec, load_sources

LANDING_FILES = "landing_files"
SOURCE_CONFIG = "source_config"


@dataclass(frozen=True)
class TripInputs:
    """Location of one set of input tables (one Parquet dataset per table)."""

    root: str

    def path(self, table: str) -> str:
        return os.path.join(self.root, f"{table}.parquet")

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return spark.read.parquet(self.path(table))

    def landing_files(self, spark: SparkSession) -> DataFrame:
        return self.read(spark, LANDING_FILES)

    def source_config(self, spark: SparkSession) -> DataFrame:
        return self.read(spark, SOURCE_CONFIG)

    def sources(self, spark: SparkSession) -> list[SourceSpec]:
        return load_sources(self.source_config(spark))

    def trips(self, spark: SparkSession, spec: SourceSpec) -> DataFrame:
        return self.read(spark, spec.trip_table)

    def fingerprint(self, spark: SparkSession, specs: list[SourceSpec]) -> str:
        """Identity of the input files (path, size, modification time).

        Lets derived tables be reused only while their inputs are unchanged.
        Uses the Hadoop file system of the session, so it works on any store.
        """
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        parts = []
        for table in [LANDING_FILES, SOURCE_CONFIG] + [s.trip_table for s in specs]:
            p = jvm.org.apache.hadoop.fs.Path(self.path(table))
            fs = p.getFileSystem(conf)
            summary = fs.getContentSummary(p)
            status = fs.getFileStatus(p)
            parts.append(
                f"{status.getPath().toString()}:{summary.getLength()}:"
                f"{summary.getFileCount()}:{status.getModificationTime()}"
            )
        return "|".join(parts)
