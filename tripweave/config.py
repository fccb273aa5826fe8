"""Static description of the curation job: sources, target schema and thresholds.

Nothing here touches data. Sources are read from a small configuration table
(one row per source); everything downstream takes the resulting
``SourceSpec`` objects, so the same code curates any trip-like source whose
pickup and dropoff columns are named in that table.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

# Canonical business columns after unification, in their published order.
VENDOR = "VendorID"
PICKUP = "pickup_datetime"
DROPOFF = "dropoff_datetime"
PASSENGERS = "passenger_count"
AMOUNT = "total_amount"
SOURCE = "taxi_type"
BUSINESS_KEY = (VENDOR, PICKUP, DROPOFF, PASSENGERS, AMOUNT, SOURCE)

# Lineage columns carried by the bronze tables.
SOURCE_FILE = "_source_file"
INGESTION_TS = "_ingestion_ts"
LANDING_PATH = "landing_path"

# Control columns added by labelling.
FAILURES = "dq_failures"
STATUS = "dq_status"
QUARANTINED_AT = "_quarantined_at"
PASS = "PASS"
FAIL = "FAIL"

# Partition columns of the curated table.
PICKUP_YEAR = "pickup_year"
PICKUP_MONTH = "pickup_month"


@dataclass(frozen=True)
class SourceSpec:
    """One landed source: its name, its own time-column names and landing plan."""

    taxi_type: str
    pickup_col: str
    dropoff_col: str
    landing_dir: str
    file_prefix: str
    period_year: int
    period_months: tuple[int, ...] = field(default_factory=tuple)

    @property
    def trip_table(self) -> str:
        """Name of the raw trip table that holds this source's landed rows."""
        return f"{self.taxi_type}_trips"

    @property
    def required_columns(self) -> tuple[str, ...]:
        """Raw columns the target schema is built from, as the source names them."""
        return (VENDOR, PASSENGERS, AMOUNT, self.pickup_col, self.dropoff_col)

    @property
    def renames(self) -> dict[str, str]:
        """Source time-column names mapped to canonical names."""
        return {self.pickup_col: PICKUP, self.dropoff_col: DROPOFF}


@dataclass(frozen=True)
class Thresholds:
    """Parameters of the quality rules.

    The pickup period is ``[start, end)`` in wall-clock time; trips may last at
    most ``max_hours`` measured in whole seconds.
    """

    start: dt.datetime = dt.datetime(2023, 1, 1)
    end: dt.datetime = dt.datetime(2023, 6, 1)
    max_hours: int = 24
    check_nan_amount: bool = False


def load_sources(config: DataFrame) -> list[SourceSpec]:
    """Read source specifications from the per-source configuration table.

    The table holds one row per source (a handful of rows, independent of data
    volume), so bringing it to the driver is bounded.
    """
    rows = config.select(
        "taxi_type", "pickup_col", "dropoff_col", "landing_dir",
        "file_prefix", "period_year", "period_months",
    ).orderBy("taxi_type").collect()
    specs = [
        SourceSpec(
            taxi_type=r["taxi_type"],
            pickup_col=r["pickup_col"],
            dropoff_col=r["dropoff_col"],
            landing_dir=r["landing_dir"],
            file_prefix=r["file_prefix"],
            period_year=int(r["period_year"]),
            period_months=tuple(sorted(int(m) for m in (r["period_months"] or []))),
        )
        for r in rows
    ]
    # Fixed processing order: yellow first, as sources are published, then others by name.
    return sorted(specs, key=lambda s: (s.taxi_type != "yellow", s.taxi_type))
