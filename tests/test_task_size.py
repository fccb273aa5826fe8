"""Tasks that hold what they read in memory get small parts of the files, whatever the session allows."""

import os

import pytest

from tripweave import jobs
from tripweave.plans import refresh, storage
from tripweave.plans.published import fresh_run
from tripweave.streaming import ingest

SETTING = "spark.sql.files.maxPartitionBytes"


@pytest.fixture
def writes(spark, monkeypatch):
    """The most bytes of files that a task may read, by the table written meanwhile."""
    writer, found = type(spark.range(1).write), {}
    write = writer.parquet

    def noted(self, path, *args, **kwargs):
        size = int(spark.conf.get(SETTING).removesuffix("b"))
        found[os.path.basename(path)] = max(size, found.get(os.path.basename(path), 0))
        write(self, path, *args, **kwargs)

    monkeypatch.setattr(writer, "parquet", noted)
    before = spark.conf.get(SETTING)
    yield found
    assert spark.conf.get(SETTING) == before


@pytest.fixture
def open_files(spark, monkeypatch):
    """How many files a task may write to at once, by the table written meanwhile; 0 makes it sort its rows."""
    setting, writer, found = "spark.sql.maxConcurrentOutputFileWriters", type(spark.range(1).write), {}
    write, before = writer.parquet, spark.conf.get(setting)

    def noted(self, path, *args, **kwargs):
        found.setdefault(os.path.basename(path), set()).add(int(spark.conf.get(setting)))
        write(self, path, *args, **kwargs)

    monkeypatch.setattr(writer, "parquet", noted)
    yield found
    assert spark.conf.get(setting) == before


def test_build_reads_small_parts(spark, sf_small, writes):
    fresh_run(spark, sf_small, "task-size").run(("bronze", "silver"))
    for table in ("yellow_taxi_trips", "green_taxi_trips", "_labelled", "taxi_trips", "taxi_trips_quarantine"):
        assert writes[table] <= storage.READ_BYTES


def test_a_smaller_size_of_the_session_stays(spark):
    before = spark.conf.get(SETTING)
    spark.conf.set(SETTING, "1m")
    try:
        with storage.small_reads(spark):
            assert int(spark.conf.get(SETTING)) == 1 << 20
        assert spark.conf.get(SETTING) == "1m"
    finally:
        spark.conf.set(SETTING, before)


def test_repair_reads_small_parts(spark, sf_small, writes):
    run = fresh_run(spark, sf_small, "task-size")
    run.run(("bronze", "silver"))
    writes.clear()
    assert refresh.repair_times(run)
    assert max(writes.values()) <= storage.READ_BYTES


def test_stream_reads_small_parts(spark, tmp_path, writes):
    ingest.write_idempotent(spark.range(3), 0, str(tmp_path / "streamed"))
    assert writes["streamed"] <= storage.READ_BYTES


def test_comparison_of_silver_reads_small_parts(spark, sf_small, writes):
    assert jobs.repair_rejected_times(spark, sf_small).count()
    assert writes["changes"] <= storage.READ_BYTES


def test_repaired_bronze_is_written_without_sorting_by_landed_file(spark, sf_small, open_files):
    run = fresh_run(spark, sf_small, "open-files")
    run.run(("bronze", "silver"))
    open_files.clear()
    assert refresh.repair_times(run)
    assert 0 not in open_files["rows"] | open_files["green_taxi_trips"]


def test_streamed_bronze_is_written_without_sorting(spark, tmp_path, open_files):
    ingest.write_idempotent(spark.range(3), 0, str(tmp_path / "streamed"))
    assert 0 not in open_files["streamed"]


def test_rows_for_more_files_than_may_be_open_are_all_written(spark, tmp_path):
    with storage.open_files(spark, 2):
        spark.range(0, 50, 1, 1).selectExpr("id", "id % 7 AS file").write.partitionBy("file").parquet(str(tmp_path / "rows"))
    rows = spark.read.parquet(str(tmp_path / "rows")).collect()
    assert sorted((r["id"], r["file"]) for r in rows) == [(n, n % 7) for n in range(50)]
