"""The published tables of a finished curation run over one set of inputs.

Reports and audits read the tables a run has written, as users of the
curated layer do. ``published_run`` returns the run whose tables match the
current input files (path, size, modification time), building them first
when no finished build exists. A build writes into a fresh folder and only
then records that folder in a small marker file, so readers never see a
half-written build, and a build interrupted by a lost executor or driver is
simply redone.
"""

from __future__ import annotations

import hashlib
from functools import cache
from importlib.resources import files
from importlib.resources.abc import Traversable

from pyspark.sql import SparkSession

from tripweave.config import SourceSpec, Thresholds
from tripweave.plans import storage
from tripweave.plans.pipeline import CurationRun
from tripweave.sources.tables import TripInputs

_BUILDS: dict[tuple[int, str, str], CurationRun] = {}
# Sources as read from a configuration table; reading it takes a Spark job, looking at its file does not.
_SOURCES: dict[str, list[SourceSpec]] = {}

# The packages whose code decides what the tables hold.
BUILD_CODE = ("config.py", "functions", "operators", "plans", "sources")


def _sources(entry: Traversable) -> list[bytes]:
    if entry.is_file():
        return [entry.read_bytes()] if entry.name.endswith(".py") else []
    return [text for part in sorted(entry.iterdir(), key=lambda e: e.name) for text in _sources(part)]


@cache
def code_version() -> str:
    """A digest of the code that builds the tables, so that no build outlives a change to it."""
    digest = hashlib.sha1()
    for name in BUILD_CODE:
        for text in _sources(files("tripweave") / name):
            digest.update(text)
    return digest.hexdigest()


def build_key(spark: SparkSession, inputs: TripInputs) -> str:
    config = inputs.fingerprint(spark, [])
    if config not in _SOURCES:
        _SOURCES[config] = inputs.sources(spark)
    specs = _SOURCES[config]
    text = f"{code_version()}|{Thresholds()}|{specs}|{inputs.fingerprint(spark, specs)}"
    return hashlib.sha1(text.encode("utf-8")).hexdigest()[:16]


def published_run(spark: SparkSession, root: str, warehouse: str | None = None) -> CurationRun:
    """The finished curation run (bronze and silver) over the tables in ``root``.

    The inputs are looked at on every call, so a changed table, rule or version
    of the code is answered from a new build.
    """
    inputs = TripInputs(root)
    key = build_key(spark, inputs)
    cache_key = (id(spark), root, key)
    if cache_key in _BUILDS:
        run = _BUILDS[cache_key]
        run.publish_view()
        return run
    base = f"{warehouse or storage.shared_root(spark)}/tripweave/build-{key}"
    marker = f"{base}/CURRENT"
    current = storage.read_text(spark, marker)
    if current and storage.exists(spark, f"{current.strip()}/silver"):
        run = CurationRun(spark, inputs, current.strip(), current.strip())
        run.publish_view()
    else:
        target = storage.fresh_dir(base, "run")
        run = CurationRun(spark, inputs, target, target)
        run.run(("bronze", "silver"))
        storage.write_text(spark, marker, target)
        run.publish_view()
    _BUILDS[cache_key] = run
    return run


def scratch_run(spark: SparkSession, root: str, purpose: str,
                warehouse: str | None = None) -> CurationRun:
    """A run reading the published bronze layer but writing silver to a new folder.

    For jobs that rewrite silver tables (reruns, reprocessing, merges) without
    touching the published ones.
    """
    base = published_run(spark, root, warehouse)
    target = storage.fresh_dir(f"{base.silver_root}/scratch", purpose)
    return base.with_silver_at(target)


def fresh_run(spark: SparkSession, root: str, purpose: str,
              warehouse: str | None = None) -> CurationRun:
    """A run over ``root`` whose bronze and silver both go to a new folder."""
    base = f"{warehouse or storage.shared_root(spark)}/tripweave/runs"
    target = storage.fresh_dir(base, purpose)
    return CurationRun(spark, TripInputs(root), target, target)
