"""Small stored profiles of landed files, from which figures of any set of files follow.

A profile holds a quantile sketch of the amounts, a distinct-count sketch of the trips and
exact counts. Sketches merge, so neither a report over a new set of files nor a new file
makes anyone read the trips of the others again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripweave.config import AMOUNT, BUSINESS_KEY, SOURCE, SOURCE_FILE
from tripweave.plans import storage
from tripweave.plans.pipeline import FILE_VERSION, CurationRun

# Ranks from this sketch are off by well under 1 %; it holds some ten thousand amounts at most.
QUANTILE_SKETCH = 4000
# 2**14 registers: the count of distinct trips is off by about 0.8 %.
DISTINCT_SKETCH = 14
QUARTILES = (0.25, 0.5, 0.75)
PROFILES = "file_profiles"


def _profiled(rows: DataFrame) -> DataFrame:
    amount = F.when(~F.isnan(AMOUNT), F.col(AMOUNT))
    # The hash passes over NULLs, so flags tell in which columns they are.
    trip = F.xxhash64(*[c for key in BUSINESS_KEY for c in (F.col(key), F.col(key).isNull())])
    return rows.groupBy(SOURCE, F.col(SOURCE_FILE).alias("file_name")).agg(
        F.count(amount).alias("amounts"), F.kll_sketch_agg_double(amount, QUANTILE_SKETCH).alias("amount_sketch"),
        F.hll_sketch_agg(trip, DISTINCT_SKETCH).alias("trip_sketch"))


def refresh_profiles(run: CurationRun) -> list[str]:
    """Profile the discovered files that have no stored profile of their present version; return their names."""
    spark, path = run.spark, run.silver_path(PROFILES)
    files = run.discovered().select(SOURCE, "file_name", *FILE_VERSION)
    missing = files
    if storage.exists(spark, path):
        missing = files.exceptAll(spark.read.parquet(path).select(*files.columns))
    missing = missing.collect()  # names and versions of files
    if missing:
        todo = spark.createDataFrame(missing, files.schema)
        names = [r["file_name"] for r in missing]
        found = _profiled(run.unified(SOURCE_FILE).where(F.col(SOURCE_FILE).isin(names)))
        # A file without rows has an empty profile.
        (todo.join(found, [SOURCE, "file_name"], "left").withColumn("amounts", F.coalesce("amounts", F.lit(0)))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(SOURCE, "file_name").parquet(path))
    return sorted(r["file_name"] for r in missing)


def _figures(over: Callable[[Column], Column] = lambda c: c) -> list[Column]:
    amounts = over(F.sum("amounts"))
    sketch = over(F.kll_merge_agg_double(F.when(F.col("amounts") > 0, F.col("amount_sketch"))))
    quartile = lambda q: F.when(amounts > 0, F.kll_sketch_get_quantile_double(sketch, F.lit(q)))
    return [
        over(F.count(F.lit(1))).alias("files"), amounts.alias("amounts"), *[quartile(q).alias(f"p{round(100 * q)}") for q in QUARTILES],
        F.coalesce(F.hll_sketch_estimate(over(F.hll_union_agg("trip_sketch"))), F.lit(0)).alias("distinct_trips"),
    ]


def summarised(profiles: DataFrame, *group: str) -> DataFrame:
    """Figures of each group of profiles: ``files``, ``amounts``, quartiles p25 to p75, ``distinct_trips``."""
    return profiles.groupBy(*group).agg(*_figures())


def stored(run: CurationRun) -> DataFrame:
    """The stored profiles of the files that are discovered now, with their ``file_rank``."""
    ranks = run.discovered().select(SOURCE, "file_name", "file_rank")
    return run.spark.read.parquet(run.silver_path(PROFILES)).drop(*FILE_VERSION).join(ranks, [SOURCE, "file_name"])


def up_to_each_file(run: CurationRun) -> DataFrame:
    """Figures of each discovered file together with all files of its source before it."""
    before = Window.partitionBy(SOURCE).orderBy("file_rank").rowsBetween(Window.unboundedPreceding, 0)
    return stored(run).select(SOURCE, "file_name", *_figures(lambda c: c.over(before)))
