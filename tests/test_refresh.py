"""Corrected files: silver equals a full build over the present files, also after a stop.

The corrections are made up for the test.
"""

import glob
import os
import shutil

import pytest
from pyspark.sql import functions as F
from tripweave.functions.columns import parse_known_forms
from tripweave.plans import refresh
from tripweave.plans.published import fresh_run

CORRECTED = "yellow_tripdata_2023-02.parquet"


def labels(run):
    return sorted(map(repr, run.staged_labels().collect()))


def rewrite(spark, root, table, change):
    rows = change(spark.read.parquet(f"{root}/{table}.parquet"))
    rows.write.parquet(f"{root}/{table}-new")
    path = f"{root}/{table}.parquet"
    os.rename(path, f"{root}/{table}-old-{len(os.listdir(root))}")
    os.rename(f"{root}/{table}-new", path)


@pytest.fixture
def built(spark, sf_small, tmp_path):
    """A finished run over a copy of the inputs, and the copy's folder."""
    root = str(tmp_path / "in")
    os.makedirs(root)
    for name in ("yellow_trips", "green_trips", "landing_files", "source_config"):
        shutil.copy(f"{sf_small}/{name}.parquet", root)
    run = fresh_run(spark, root, "refresh-test")
    run.run(("bronze", "silver"))
    return run, root


def correct(spark, root):
    """The file lands again: without its first vendor's rows, amounts a dollar higher."""
    own = F.col("landing_path").endswith(CORRECTED)
    rewrite(spark, root, "yellow_trips", lambda t: t.where(~own | (F.col("VendorID") != 1)).withColumn(
        "total_amount", F.when(own, F.col("total_amount") + 1).otherwise(F.col("total_amount"))))
    rewrite(spark, root, "landing_files", lambda t: t.withColumn(
        "size_bytes", F.when(F.col("file_name") == CORRECTED, 1).otherwise(F.col("size_bytes"))))


def full_build(spark, root):
    run = fresh_run(spark, root, "full-build")
    run.run(("bronze", "silver"))
    return run


def curated_files(run):
    return set(glob.glob(run.silver_path("taxi_trips").removeprefix("file://") + "/*/*/part-*"))


def test_known_time_forms(spark):
    texts = {
        " 03/05/2023 07:08:09 ": "2023-03-05 07:08:09", "2023-03-05T07:08:09 EST": "2023-03-05 07:08:09", "2023-03-05 07:08:09.5 EDT": "2023-03-05 07:08:09.5",
        "13/05/2023 07:08:09": None, "02/30/2023 07:08:09": None, "03/05/2023 07:08:09 EST": None, "2023-03-05 07:08:09 PST": None, "2023-03-05 07:08:09  EST": None,
        "": None, "NULL": None, "2023-03-05 07:08:09": "2023-03-05 07:08:09",
    }
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_known_forms(F.col("t")).cast("string")).collect()
    assert {r[0]: r[1] for r in rows} == texts
