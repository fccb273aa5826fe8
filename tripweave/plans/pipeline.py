"""The curation job: landing check, bronze, silver, in that order.

``CurationRun`` ties the operators to storage. Each stage is a handful of
Spark jobs over whole tables:

* landing: plan versus listing, a tiny metadata plan;
* bronze: per source, raw rows of discovered files (semi join on the file
  path) cast to the target schema with lineage columns, written once;
* silver: both bronze tables unified, deduplicated (one shuffle), labelled
  and written once to a staging table split by status; curated (partitioned
  by pickup year and month) and quarantine tables are then written from that
  staging table, so both come from the very same labelled rows, and the
  lineage is cut at a durable table rather than recomputed or cached in memory.

Row counts are gathered with ``Observation`` during the writes themselves,
so reporting costs no extra scan.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tripweave.config import (
    AMOUNT,
    BUSINESS_KEY,
    DROPOFF,
    FAIL,
    FAILURES,
    INGESTION_TS,
    LANDING_PATH,
    PASSENGERS,
    PICKUP,
    PICKUP_MONTH,
    PICKUP_YEAR,
    QUARANTINED_AT,
    SOURCE,
    SOURCE_FILE,
    STATUS,
    VENDOR,
    SourceSpec,
    Thresholds,
)
from tripweave.functions.columns import basename, parse_wallclock
from tripweave.operators import audit, curate, rules, standardize
from tripweave.plans import storage
from tripweave.sources import landing
from tripweave.sources.tables import TripInputs

BRONZE = "bronze"
SILVER = "silver"
GOLD = "gold"
CURATED_TABLE = "taxi_trips"
QUARANTINE_TABLE = "taxi_trips_quarantine"
METRICS_TABLE = "run_quality_metrics"
LABELLED_STAGING = "_labelled"
YELLOW_VIEW = "yellow_taxi_trips"

_KEY_COLUMNS = f"{VENDOR} int, {PICKUP} timestamp, {DROPOFF} timestamp, {PASSENGERS} int, {AMOUNT} double, {SOURCE} string"
_MONTH_COLUMNS = f"{PICKUP_YEAR} int, {PICKUP_MONTH} int"
#: Columns of the silver tables. A table without rows has no file to read them from.
SILVER_COLUMNS = {
    CURATED_TABLE: f"{_KEY_COLUMNS}, {_MONTH_COLUMNS}",
    QUARANTINE_TABLE: f"{_KEY_COLUMNS}, {FAILURES} string, {STATUS} string, {QUARANTINED_AT} timestamp, {_MONTH_COLUMNS}",
}


# What tells one version of a landed file from another.
FILE_VERSION = ("size_bytes", "modified_at")


def bronze_table(spec: SourceSpec) -> str:
    return f"{spec.taxi_type}_taxi_trips"


def stage_labels(labelled: DataFrame, path: str) -> DataFrame:
    """Write labelled rows once, split by status and pickup month, and read them back.

    Rows are first brought together by status and month, large months split over
    several tasks, so a month gets few large files instead of one from every task.
    """
    rows = curate.with_partitions(labelled)
    (rows.hint("rebalance", STATUS, PICKUP_YEAR, PICKUP_MONTH).write.mode("overwrite")
     .partitionBy(STATUS, PICKUP_YEAR, PICKUP_MONTH).parquet(path))
    return labelled.sparkSession.read.schema(rows.schema).parquet(path).select(*BUSINESS_KEY, FAILURES, STATUS)


def semi_join_paths(rows: DataFrame, paths: DataFrame, path_col: str) -> DataFrame:
    """Rows whose ``path_col`` is one of ``paths.path``.

    The listing goes to every task: shuffled by path, all rows of a landed file would meet in one.
    """
    keys = F.broadcast(paths.select(F.col("path").alias("_path")))
    return rows.join(keys, rows[path_col] == keys["_path"], "left_semi")


@dataclass
class StageReport:
    """Rows written per object in one run, and the run's most frequent failure combinations."""

    rows: dict[str, int] = field(default_factory=dict)
    top_failures: list[tuple[str, int]] = field(default_factory=list)


@dataclass
class CurationRun:
    """One curation job over a set of input tables.

    ``bronze_root`` and ``silver_root`` are folders shared by the cluster; they
    may differ so a silver rebuild can read an existing bronze layer.
    """

    spark: SparkSession
    inputs: TripInputs
    bronze_root: str
    silver_root: str
    thresholds: Thresholds = field(default_factory=Thresholds)
    _specs: list[SourceSpec] | None = None
    _file_counts: dict[str, int] | None = None

    # ---- configuration -------------------------------------------------

    @property
    def specs(self) -> list[SourceSpec]:
        if self._specs is None:
            self._specs = self.inputs.sources(self.spark)
        return self._specs

    def spec(self, taxi_type: str) -> SourceSpec:
        for s in self.specs:
            if s.taxi_type == taxi_type:
                return s
        raise KeyError(f"unknown source {taxi_type!r}")

    def with_silver_at(self, silver_root: str) -> "CurationRun":
        return replace(self, silver_root=silver_root)

    def rules(self, thresholds: Thresholds | None = None) -> list[rules.Rule]:
        return rules.default_rules(thresholds or self.thresholds)

    # ---- paths ---------------------------------------------------------

    def bronze_path(self, spec: SourceSpec) -> str:
        return f"{self.bronze_root}/{BRONZE}/{bronze_table(spec)}"

    def silver_path(self, table: str) -> str:
        return f"{self.silver_root}/{SILVER}/{table}"

    def create_namespaces(self) -> None:
        for root, layer in ((self.bronze_root, BRONZE), (self.silver_root, SILVER),
                            (self.silver_root, GOLD)):
            storage.mkdirs(self.spark, f"{root}/{layer}")

    def gold_path(self, table: str) -> str:
        return f"{self.silver_root}/{GOLD}/{table}"

    # ---- landing -------------------------------------------------------

    def listing(self) -> DataFrame:
        return self.inputs.landing_files(self.spark)

    def discovered(self) -> DataFrame:
        return landing.discovered_files(self.spark, self.listing(), self.specs)

    def landing_gaps(self) -> DataFrame:
        return landing.landing_gaps(self.spark, self.listing(), self.specs)

    def check_landing(self) -> DataFrame:
        gaps = self.landing_gaps()
        landing.require_no_gaps(gaps)
        return gaps

    # ---- raw and bronze ------------------------------------------------

    def discovered_counts(self) -> dict[str, int]:
        """Discovered files per source (one small aggregate of the listing, kept per run)."""
        if self._file_counts is None:
            rows = self.discovered().groupBy("taxi_type").count().collect()
            self._file_counts = {r["taxi_type"]: int(r["count"]) for r in rows}
        return self._file_counts

    def require_files(self, spec: SourceSpec) -> None:
        if not self.discovered_counts().get(spec.taxi_type):
            raise landing.LandingError(
                f"no data file ('*{landing.DATA_SUFFIX}') found in landing folder(s): "
                f"{spec.landing_dir}"
            )

    def files_of(self, spec: SourceSpec) -> DataFrame:
        """The source's discovered files."""
        return self.discovered().where(F.col("taxi_type") == spec.taxi_type)

    def raw(self, spec: SourceSpec, files: DataFrame | None = None) -> DataFrame:
        """Raw rows of ``files``, by default the source's discovered files (other entries are never read)."""
        files = self.files_of(spec) if files is None else files
        return semi_join_paths(self.inputs.trips(self.spark, spec), files, LANDING_PATH)

    def validate(self) -> DataFrame:
        """Required-column report for every source; raises naming all absent columns."""
        rows, absent = [], []
        for spec in self.specs:
            schema = self.inputs.trips(self.spark, spec).schema
            report = standardize.required_columns_report(spec, schema)
            rows.extend(report)
            absent.extend(f"{t}.{c}" for t, c, ok, _ in report if not ok)
        if absent:
            raise standardize.MissingColumnsError(
                "required column(s) absent: " + ", ".join(absent)
            )
        return self.spark.createDataFrame(
            rows, "taxi_type string, required_column string, present boolean, source_type string"
        )

    def standardized(self, spec: SourceSpec, *keep: str) -> DataFrame:
        return standardize.standardize(self.raw(spec), spec, *keep)

    def bronze_frame(self, spec: SourceSpec, files: DataFrame | None = None,
                     parse: standardize.TimeParser = parse_wallclock) -> DataFrame:
        """Target schema plus ``_source_file`` and one ``_ingestion_ts`` for the whole run."""
        std = standardize.standardize(self.raw(spec, files), spec, LANDING_PATH, parse=parse)
        return std.select(
            *[c for c in std.columns if c != LANDING_PATH],
            basename(F.col(LANDING_PATH)).alias(SOURCE_FILE),
            F.current_timestamp().alias(INGESTION_TS),
        )

    def write_bronze(self, spec: SourceSpec) -> int:
        """Replace the source's bronze table (data and schema); return rows written."""
        self.require_files(spec)
        return self.replace_bronze(spec, self.bronze_frame(spec), self.files_of(spec))

    def replace_bronze(self, spec: SourceSpec, frame: DataFrame, files: DataFrame) -> int:
        """Write ``frame`` as the source's bronze table, a folder per landed file, and record the files."""
        obs = Observation(f"bronze_{spec.taxi_type}")
        with storage.small_reads(self.spark), storage.open_files(self.spark):
            (frame.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite")
             .partitionBy(SOURCE_FILE).parquet(self.bronze_path(spec)))
        self.record_files(spec, files, "overwrite")
        return int(obs.get["rows"])

    def record_files(self, spec: SourceSpec, files: DataFrame, mode: str) -> None:
        """Note that these versions of the files are complete in bronze."""
        files.select("file_name", *FILE_VERSION).write.mode(mode).parquet(self.ingested_path(spec))

    def ingested_path(self, spec: SourceSpec) -> str:
        """Where the names and versions of the files that are complete in bronze are kept."""
        return f"{self.bronze_root}/{BRONZE}/_ingested_{spec.taxi_type}"

    def bronze(self, spec: SourceSpec) -> DataFrame:
        rows = self.spark.read.parquet(self.bronze_path(spec))
        return rows.select(*[c for c in rows.columns if c not in (SOURCE_FILE, INGESTION_TS)],
                           F.col(SOURCE_FILE).cast("string").alias(SOURCE_FILE), INGESTION_TS)

    def rejects_path(self, spec: SourceSpec) -> str:
        return f"{self.bronze_root}/{BRONZE}/{spec.taxi_type}_cast_rejects"

    def write_rejects(self, spec: SourceSpec) -> None:
        """Set aside raw values lost by the cast (bronze keeps those rows with NULLs)."""
        lost = standardize.cast_loss_rows(self.raw(spec), spec, LANDING_PATH)
        lost.write.mode("overwrite").parquet(self.rejects_path(spec))

    def rejects(self, spec: SourceSpec) -> DataFrame:
        return self.spark.read.parquet(self.rejects_path(spec))

    def bronze_canonical(self, spec: SourceSpec, *keep: str) -> DataFrame:
        return curate.canonical(self.bronze(spec), spec, *keep)

    def unified(self, *keep: str) -> DataFrame:
        return curate.unify([self.bronze_canonical(s, *keep) for s in self.specs])

    def deduplicated(self) -> DataFrame:
        return curate.dedup(self.unified())

    def labelled(self, thresholds: Thresholds | None = None) -> DataFrame:
        return rules.label(self.deduplicated(), self.rules(thresholds))

    # ---- silver --------------------------------------------------------

    def write_silver(self, run_ts: dt.datetime | None = None) -> StageReport:
        """Write curated and quarantine tables from one staged set of labelled rows.

        Also appends this run's per-rule failure counts to the metrics history.
        """
        with storage.small_reads(self.spark):
            return self._write_silver(run_ts or dt.datetime.now())

    def _write_silver(self, run_ts: dt.datetime) -> StageReport:
        # Per-rule counts ride along the staging write as observed metrics,
        # so the metrics history needs no second pass over the labelled rows.
        names = rules.rule_names(self.rules())
        obs_m = Observation("rule_metrics")
        counters = []
        for i, spec in enumerate(self.specs):
            of_source = F.col(SOURCE) == F.lit(spec.taxi_type)
            counters.append(F.count_if(of_source).alias(f"s{i}_checked"))
            counters += [
                F.count_if(of_source & F.array_contains(FAILURES, n)).alias(f"s{i}_r{j}")
                for j, n in enumerate(names)
            ]
        labelled = stage_labels(self.labelled().observe(obs_m, *counters),
                                self.silver_path(LABELLED_STAGING))
        passed, failed = rules.split(labelled)
        report = StageReport()

        obs_c = Observation("silver_curated")
        curated = curate.curated_rows(passed).observe(obs_c, F.count(F.lit(1)).alias("rows"))
        (curated.write.mode("overwrite").partitionBy(PICKUP_YEAR, PICKUP_MONTH)
         .parquet(self.silver_path(CURATED_TABLE)))
        report.rows["silver_curated"] = int(obs_c.get["rows"])

        obs_q = Observation("silver_quarantine")
        quarantine = curate.with_partitions(curate.quarantine_rows(failed)).observe(
            obs_q, F.count(F.lit(1)).alias("rows")
        )
        (quarantine.write.mode("overwrite").partitionBy(PICKUP_YEAR, PICKUP_MONTH)
         .parquet(self.silver_path(QUARANTINE_TABLE)))
        report.rows["silver_quarantine"] = int(obs_q.get["rows"])
        # The printed audit: at most 20 rows, one per reason combination.
        top = audit.top_combinations(self.quarantine(), 20).collect()
        report.top_failures = [(r[FAILURES], int(r["qtd"])) for r in top]

        self.append_metrics(obs_m.get, names, run_ts)
        return report

    def append_metrics(self, observed: dict, names: list[str], run_ts: dt.datetime) -> None:
        """Append one row per source and rule with this run's checked and failed counts."""
        rows = [
            (run_ts, spec.taxi_type, n, int(observed[f"s{i}_checked"]), int(observed[f"s{i}_r{j}"]))
            for i, spec in enumerate(self.specs)
            for j, n in enumerate(names)
        ]
        metrics = self.spark.createDataFrame(
            rows, "run_ts timestamp, taxi_type string, reason string, checked bigint, failed bigint"
        )
        metrics.write.mode("append").parquet(self.silver_path(METRICS_TABLE))

    def silver(self, table: str) -> DataFrame:
        return self.spark.read.schema(SILVER_COLUMNS[table]).parquet(self.silver_path(table))

    def silver_keys(self, table: str) -> DataFrame:
        """Keys and pickup month of a silver table; none if it was never written."""
        if storage.exists(self.spark, self.silver_path(table)):
            return self.silver(table).select(*BUSINESS_KEY, PICKUP_YEAR, PICKUP_MONTH)
        return curate.with_partitions(self.unified().where(F.lit(False)))

    def curated(self) -> DataFrame:
        return self.silver(CURATED_TABLE)

    def quarantine(self) -> DataFrame:
        """Quarantine rows without the storage partition columns."""
        return self.quarantine_partitioned().drop(PICKUP_YEAR, PICKUP_MONTH)

    def quarantine_partitioned(self) -> DataFrame:
        return self.silver(QUARANTINE_TABLE)

    def metrics(self) -> DataFrame:
        return self.spark.read.parquet(self.silver_path(METRICS_TABLE))

    def staged_labels(self) -> DataFrame:
        """The labelled rows of the last silver run, as staged (status is a column)."""
        return self.spark.read.parquet(self.silver_path(LABELLED_STAGING)).select(
            *BUSINESS_KEY, FAILURES, STATUS
        )

    # ---- view ----------------------------------------------------------

    def view_sql(self) -> str:
        yellow = self.spec("yellow")
        path = self.silver_path(CURATED_TABLE).replace("`", "``")
        return (
            f"SELECT VendorID, passenger_count, total_amount, "
            f"{PICKUP} AS {yellow.pickup_col}, {DROPOFF} AS {yellow.dropoff_col} "
            f"FROM parquet.`{path}` WHERE {SOURCE} = 'yellow'"
        )

    def yellow_view(self) -> DataFrame:
        """The rows that the yellow view shows."""
        return self.spark.sql(self.view_sql())

    def publish_view(self, name: str = YELLOW_VIEW) -> DataFrame:
        """Create or replace the yellow view; it is re-read from the table on every query."""
        self.spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {self.view_sql()}")
        return self.spark.table(name)

    def yellow_period(self, start: dt.datetime, end: dt.datetime) -> DataFrame:
        """Curated yellow trips with pickup in ``[start, end)``, reading only overlapping partitions."""
        yellow = self.spec("yellow")
        rows = curate.period_filter(self.curated(), PICKUP, start, end)
        return rows.where(F.col(SOURCE) == "yellow").select(
            "VendorID", "passenger_count", "total_amount",
            F.col(PICKUP).alias(yellow.pickup_col), F.col(DROPOFF).alias(yellow.dropoff_col),
        )

    # ---- whole run -----------------------------------------------------

    def run(self, stages: tuple[str, ...] = ("landing", "bronze", "silver")) -> StageReport:
        """Run the chosen stages in order landing, bronze, silver; stop at the first failure."""
        order = ("landing", "bronze", "silver")
        unknown = [s for s in stages if s not in order]
        if unknown:
            raise ValueError(f"unknown stage(s): {', '.join(unknown)}")
        self.create_namespaces()
        report = StageReport()
        if "landing" in stages:
            self.check_landing()
        if "bronze" in stages:
            self.validate()
            for spec in self.specs:
                report.rows[f"bronze_{spec.taxi_type}"] = self.write_bronze(spec)
                self.write_rejects(spec)
        if "silver" in stages:
            report.rows.update(self.write_silver().rows)
            report.rows["yellow_trips_view"] = self.yellow_view().count()
        return report


def status_text(labelled: DataFrame) -> DataFrame:
    """Labelled rows with failures as text, NULL for passed rows (merge/stream outputs)."""
    return labelled.select(
        *BUSINESS_KEY,
        STATUS,
        F.when(F.col(STATUS) == FAIL, F.array_join(FAILURES, ",")).alias(FAILURES),
    )
