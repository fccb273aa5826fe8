"""The details of curated trips: zones, distance, payment and charges from the raw files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripweave.config import BUSINESS_KEY, LANDING_PATH, PASS, SourceSpec
from tripweave.functions.columns import basename
from tripweave.operators import curate, rules
from tripweave.operators.standardize import standardize

# Details in their published order, with their types. Sources that lack one have NULL there.
DETAILS = {
    "PULocationID": "bigint", "DOLocationID": "bigint", "trip_distance": "double", "RatecodeID": "int",
    "store_and_fwd_flag": "string", "payment_type": "int", "fare_amount": "double", "extra": "double",
    "mta_tax": "double", "tip_amount": "double", "tolls_amount": "double", "improvement_surcharge": "double",
    "congestion_surcharge": "double", "airport_fee": "double",
}


def with_details(raw: DataFrame, spec: SourceSpec) -> DataFrame:
    """A source's raw rows under canonical names, each with its ``details`` and ``landing_path``."""
    present = {c.lower(): c for c in raw.columns}

    def detail(name: str, kind: str) -> Column:
        column = F.col(present[name.lower()]) if name.lower() in present else F.lit(None)
        return column.try_cast(kind).alias(name)

    kept = raw.withColumn("details", F.struct(*[detail(n, k) for n, k in DETAILS.items()]))
    return curate.canonical(standardize(kept, spec, "details", LANDING_PATH), spec, "details", LANDING_PATH)


def trip_details(rows: DataFrame, files: DataFrame, rule_set: list[rules.Rule]) -> DataFrame:
    """One row per trip that passes the rules, with the details of one of its raw rows.

    The file that landed last decides, then the greatest path, then the greatest details, so
    a correction wins over what it corrects and the result does not depend on the order of
    rows. The greatest row of a trip is kept in each part of the rows before trips are shuffled.
    ``rows`` come from ``with_details``; ``files`` has path and modified_at.
    """
    # Rows are sorted by trip to find the greatest, so they are first dealt out in parts of bounded size.
    passed = rules.label(rows.hint("rebalance", "details"), rule_set).where(F.col(rules.STATUS) == PASS)
    landed = files.select(F.col("path").alias(LANDING_PATH), "modified_at")
    last = passed.join(F.broadcast(landed), LANDING_PATH).groupBy(*BUSINESS_KEY).agg(
        F.max(F.struct("modified_at", LANDING_PATH, "details")).alias("last"))
    return last.select(*BUSINESS_KEY, "last.details.*", basename(F.col(f"last.{LANDING_PATH}")).alias("_source_file"))
