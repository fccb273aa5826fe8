"""Landing-zone planning on a made-up listing with awkward names."""

import datetime as dt

import pytest

from tripweave.config import SourceSpec
from tripweave.operators import curate
from tripweave.sources import landing

SPECS = [SourceSpec("yellow", "tpep_pickup_datetime", "tpep_dropoff_datetime",
                    "/landing/yellow", "yellow_tripdata_", 2023, (1, 2, 3))]
T = dt.datetime(2023, 4, 10, 12, 0)


@pytest.fixture()
def listing(spark):
    rows = [
        ("/landing/yellow/yellow_tripdata_2023-01.parquet", "yellow_tripdata_2023-01.parquet"),
        ("/landing/yellow/yellow_tripdata_2023-03.parquet", "yellow_tripdata_2023-03.parquet"),
        ("/landing/yellow/Yellow_extra.parquet", "Yellow_extra.parquet"),
        ("/landing/yellow/yellow_tripdata_2023-02.PARQUET", "yellow_tripdata_2023-02.PARQUET"),
        ("/landing/yellow/yellow_tripdata_2023-04.parquet.tmp", "yellow_tripdata_2023-04.parquet.tmp"),
        ("/landing/other/yellow_tripdata_2023-02.parquet", "yellow_tripdata_2023-02.parquet"),
    ]
    return spark.createDataFrame(
        [(p, p.rsplit("/", 1)[0], n, 10, T, None) for p, n in rows],
        "path string, source_dir string, file_name string, size_bytes bigint, "
        "modified_at timestamp_ntz, footer_schema string")


def test_discovery_is_case_sensitive_and_byte_ordered(spark, listing):
    files = landing.discovered_files(spark, listing, SPECS).orderBy("file_rank").collect()
    assert [r["file_name"] for r in files] == [
        "Yellow_extra.parquet", "yellow_tripdata_2023-01.parquet", "yellow_tripdata_2023-03.parquet"]
    assert [r["file_rank"] for r in files] == [1, 2, 3]


def test_gaps_and_failure_lists_every_missing_file(spark, listing):
    gaps = {r["file_name"]: (r["period"], r["status"])
            for r in landing.landing_gaps(spark, listing, SPECS).collect()}
    assert gaps == {
        "yellow_tripdata_2023-01.parquet": ("2023-01", "present"),
        "yellow_tripdata_2023-02.parquet": ("2023-02", "missing"),
        "yellow_tripdata_2023-03.parquet": ("2023-03", "present"),
        "Yellow_extra.parquet": (None, "unplanned"),
    }
    with pytest.raises(landing.LandingError, match="yellow_tripdata_2023-02.parquet"):
        landing.require_no_gaps(landing.landing_gaps(spark, listing, SPECS))


def test_ignored_entries_and_reasons(spark, listing):
    trips = spark.createDataFrame(
        [("/landing/yellow/yellow_tripdata_2023-04.parquet.tmp",)] * 3, "landing_path string")
    got = {r["file_name"]: (r["reason"], r["trip_rows"])
           for r in landing.ignored_entries(spark, listing, SPECS, trips).collect()}
    assert got == {
        "yellow_tripdata_2023-02.PARQUET": ("not_parquet_suffix", 0),
        "yellow_tripdata_2023-04.parquet.tmp": ("not_parquet_suffix", 3),
        "yellow_tripdata_2023-02.parquet": ("unknown_folder", 0),
    }


def test_no_discovered_file_names_the_folder(spark, listing):
    empty = listing.where("source_dir = '/nowhere'")
    with pytest.raises(landing.LandingError, match="/landing/yellow"):
        landing.require_discovered(landing.discovered_files(spark, empty, SPECS), SPECS)


def test_period_filter_keeps_partial_months(spark):
    rows = [(dt.datetime(2023, 3, 31, 23, 59), 2023, 3), (dt.datetime(2023, 4, 14, 23), 2023, 4),
            (dt.datetime(2023, 4, 15), 2023, 4), (dt.datetime(2023, 2, 28, 23), 2023, 2)]
    df = spark.createDataFrame(rows, "pickup_datetime timestamp, pickup_year int, pickup_month int")
    got = curate.period_filter(df, "pickup_datetime", dt.datetime(2023, 3, 10),
                               dt.datetime(2023, 4, 15)).collect()
    assert sorted(r["pickup_datetime"] for r in got) == [rows[0][0], rows[1][0]]
