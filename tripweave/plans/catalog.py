"""Name the tables of a run in the session's catalog, so that other sessions can query them.

The catalog entries point to the run's folders; dropping or replacing one never touches
data. The view reads the curated table's folder anew on every query, so it also shows
what later jobs write there.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripweave.plans.pipeline import (
    BRONZE, CURATED_TABLE, GOLD, QUARANTINE_TABLE, SILVER, YELLOW_VIEW, CurationRun, bronze_table,
)


def _quoted(path: str) -> str:
    return "'" + path.replace("\\", "\\\\").replace("'", "\\'") + "'"


def publish(run: CurationRun) -> dict[str, list[str]]:
    """Create or replace the schemas, tables and view of a run; return the columns of each object.

    The columns are the ones that readers should use; tables may also show the columns by
    which their folders are split.
    """
    spark = run.spark
    for schema, root in ((BRONZE, run.bronze_root), (SILVER, run.silver_root), (GOLD, run.silver_root)):
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION {_quoted(f'{root}/{schema}')}")
    tables = {f"{BRONZE}.{bronze_table(s)}": (run.bronze_path(s), run.bronze(s)) for s in run.specs}
    tables[f"{SILVER}.{CURATED_TABLE}"] = (run.silver_path(CURATED_TABLE), run.curated())
    tables[f"{SILVER}.{QUARANTINE_TABLE}"] = (run.silver_path(QUARANTINE_TABLE), run.quarantine())
    for name, (path, rows) in tables.items():
        columns = ", ".join(f"`{c}` {t}" for c, t in rows.dtypes)
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet LOCATION {_quoted(path)}")
    view = f"{SILVER}.{YELLOW_VIEW}"
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS {run.view_sql()}")
    return {name: rows.columns for name, (_, rows) in tables.items()} | {view: run.yellow_view().columns}


def data_dictionary(spark: SparkSession, objects: dict[str, list[str]]) -> DataFrame:
    """One row per object and column, read by name: its place, type, the object's rows, and those with NULL there.

    Each object is scanned once. Columns: schema_name, object_name, object_type, position,
    column_name, data_type, row_count, null_count.
    """
    frames = []
    for name, columns in objects.items():
        schema, table = name.split(".")
        rows = spark.table(name)
        types = dict(rows.dtypes)
        kind = "view" if spark.catalog.getTable(name).tableType == "VIEW" else "table"
        counts = rows.agg(F.count(F.lit(1)).alias("n"), *[F.count_if(F.col(c).isNull()).alias(f"c{i}") for i, c in enumerate(columns)])
        listed = F.inline(F.array(*[
            F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("column_name"), F.lit(types[c]).alias("data_type"),
                     F.col("n").alias("row_count"), F.col(f"c{i}").alias("null_count"))
            for i, c in enumerate(columns)]))
        frames.append(counts.select(F.lit(schema).alias("schema_name"), F.lit(table).alias("object_name"),
                                    F.lit(kind).alias("object_type"), listed))
    return reduce(DataFrame.union, frames)
