"""Intermediate tables of the corpus operators in the cluster's shared folder.

A staged table cuts the lineage: work behind it is not repeated when an executor
is lost, and later reads know its true size, so Spark picks join plans from it.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tripweave.plans.storage import fresh_dir, remove, shared_root

# The folders made for the job that is running; a job inside another has its own.
_made: ContextVar[list[str]] = ContextVar("made")


def staged(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` to a new folder below ``spark.checkpoint.dir`` and read it back."""
    spark = frame.sparkSession
    path = fresh_dir(shared_root(spark), f"corpus-{name}")
    _made.get([]).append(path)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


@contextmanager
def temporary(spark: SparkSession) -> Iterator[None]:
    """Remove the tables staged inside once it ends; results that read them must be written by then."""
    made: list[str] = []
    token = _made.set(made)
    try:
        yield
    finally:
        _made.reset(token)
        for path in made:
            remove(spark, path)
