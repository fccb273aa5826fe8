"""Casting raw trip rows to the one target schema, and accounting for what the cast loses.

Landed files of one source drift in physical type from month to month (integer
versus floating passenger counts, 32- or 64-bit vendor ids, text timestamps).
``standardize`` brings any of these to the target schema with one ``select`` of
built-in casts; ``try_cast`` is used throughout so a corrupt value becomes NULL
instead of failing the job, and ``cast_losses`` / ``cast_loss_rows`` make every
such NULL visible so it cannot pass the quality rules unnoticed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    StringType,
    StructType,
    TimestampType,
)

from tripweave.config import AMOUNT, DROPOFF, PASSENGERS, PICKUP, VENDOR, SourceSpec
from tripweave.functions.columns import basename, parse_wallclock, to_wallclock


class MissingColumnsError(ValueError):
    """A source table lacks columns the target schema is built from."""


def _field(schema: StructType, name: str):
    """Schema field matching ``name`` without regard to case, or None."""
    lowered = name.lower()
    for f in schema.fields:
        if f.name.lower() == lowered:
            return f
    return None


def required_columns_report(spec: SourceSpec, schema: StructType) -> list[tuple]:
    """(taxi_type, required_column, present, source_type) for one source's table schema."""
    rows = []
    for name in spec.required_columns:
        f = _field(schema, name)
        rows.append((spec.taxi_type, name, f is not None,
                     f.dataType.simpleString() if f is not None else None))
    return rows


def require_columns(spec: SourceSpec, schema: StructType) -> None:
    """Raise naming every required column the source table does not carry."""
    absent = [name for _, name, ok, _ in required_columns_report(spec, schema) if not ok]
    if absent:
        raise MissingColumnsError(
            f"source '{spec.taxi_type}' ({spec.trip_table}) lacks required column(s): "
            + ", ".join(absent)
        )


def _to_int(c: Column, source_type: DataType) -> Column:
    """Integer value truncated toward zero; NULL for NaN, infinity or out of range."""
    if isinstance(source_type, StringType):
        return F.trim(c).try_cast(DoubleType()).try_cast(IntegerType())
    return c.try_cast(IntegerType())


def _to_double(c: Column, source_type: DataType) -> Column:
    if isinstance(source_type, (DoubleType,)):
        return c
    if isinstance(source_type, StringType):
        return F.trim(c).try_cast(DoubleType())
    return c.try_cast(DoubleType())


TimeParser = Callable[[Column], Column]


def _to_timestamp(c: Column, source_type: DataType, parse: TimeParser) -> Column:
    """Wall-clock time as a session-zone timestamp (the session zone is expected to be UTC)."""
    return to_wallclock(c, source_type, parse).cast(TimestampType())


def target_columns(df: DataFrame, spec: SourceSpec, parse: TimeParser = parse_wallclock) -> dict[str, Column]:
    """The five target-schema expressions for ``df``, keyed by output name.

    Output names keep the source's own time-column names, as the bronze table does.
    ``parse`` reads times that arrive as text.
    """
    require_columns(spec, df.schema)
    t = {name: _field(df.schema, name) for name in spec.required_columns}
    return {
        VENDOR: _to_int(F.col(t[VENDOR].name), t[VENDOR].dataType),
        PASSENGERS: _to_int(F.col(t[PASSENGERS].name), t[PASSENGERS].dataType),
        AMOUNT: _to_double(F.col(t[AMOUNT].name), t[AMOUNT].dataType),
        spec.pickup_col: _to_timestamp(F.col(t[spec.pickup_col].name), t[spec.pickup_col].dataType, parse),
        spec.dropoff_col: _to_timestamp(
            F.col(t[spec.dropoff_col].name), t[spec.dropoff_col].dataType, parse
        ),
    }


def standardize(df: DataFrame, spec: SourceSpec, *keep: str, parse: TimeParser = parse_wallclock) -> DataFrame:
    """Cast to the target schema and keep only the five business columns (plus ``keep``).

    Output: VendorID int, passenger_count int, total_amount double, and the
    source's pickup and dropoff columns as timestamps. Never raises on a value:
    what cannot be cast becomes NULL. Idempotent on its own output.
    """
    exprs = target_columns(df, spec, parse)
    return df.select(*[e.alias(n) for n, e in exprs.items()], *keep)


# Target columns under their canonical names, in the order losses are reported.
LOSS_COLUMNS = (VENDOR, PASSENGERS, AMOUNT, PICKUP, DROPOFF)


def _raw_and_cast(df: DataFrame, spec: SourceSpec, parse: TimeParser = parse_wallclock) -> list[tuple[str, Column, Column]]:
    exprs = target_columns(df, spec, parse)
    raw = {name: F.col(_field(df.schema, name).name) for name in spec.required_columns}
    canonical = {spec.pickup_col: PICKUP, spec.dropoff_col: DROPOFF}
    out = []
    for name in spec.required_columns:
        out.append((canonical.get(name, name), raw[name], exprs[name]))
    order = {c: i for i, c in enumerate(LOSS_COLUMNS)}
    return sorted(out, key=lambda x: order[x[0]])


def cast_losses(df: DataFrame, spec: SourceSpec) -> DataFrame:
    """Per target column, rows whose raw value was lost by the cast, and raw NULLs.

    One pass over ``df``: all counts are conditional sums of a single aggregate.
    Columns: taxi_type, column_name, lost_rows, raw_nulls.
    """
    aggs = []
    for name, raw, cast in _raw_and_cast(df, spec):
        aggs.append(F.count_if(raw.isNotNull() & cast.isNull()).alias(f"lost__{name}"))
        aggs.append(F.count_if(raw.isNull()).alias(f"null__{name}"))
    wide = df.agg(*aggs)
    long = wide.select(
        F.explode(
            F.array(*[
                F.struct(
                    F.lit(name).alias("column_name"),
                    F.col(f"lost__{name}").alias("lost_rows"),
                    F.col(f"null__{name}").alias("raw_nulls"),
                )
                for name in LOSS_COLUMNS
            ])
        ).alias("s")
    )
    return long.select(
        F.lit(spec.taxi_type).alias("taxi_type"),
        "s.column_name",
        F.col("s.lost_rows").cast("long").alias("lost_rows"),
        F.col("s.raw_nulls").cast("long").alias("raw_nulls"),
    )


def cast_loss_rows(df: DataFrame, spec: SourceSpec, path_col: str, parse: TimeParser = parse_wallclock) -> DataFrame:
    """One row per raw row and column whose non-NULL raw value became NULL.

    Columns: taxi_type, landing_path, column_name, raw_value (the raw value as text).
    Rows are produced by a per-row generator, so no shuffle is involved.
    """
    entries = F.array(*[
        F.when(
            raw.isNotNull() & cast.isNull(),
            F.struct(F.lit(name).alias("column_name"), raw.cast("string").alias("raw_value")),
        )
        for name, raw, cast in _raw_and_cast(df, spec, parse)
    ])
    lost = df.select(F.col(path_col).alias("landing_path"),
                     F.explode(F.array_compact(entries)).alias("e"))
    return lost.select(
        F.lit(spec.taxi_type).alias("taxi_type"),
        "landing_path",
        "e.column_name",
        "e.raw_value",
    )


def fractional_passengers(df: DataFrame, spec: SourceSpec, path_col: str) -> DataFrame:
    """Per file, raw passenger counts that are finite but not whole, and those cast to 0.

    Columns: taxi_type, file_name, fractional_rows, to_zero. Files without any
    fractional count are not listed.
    """
    f = _field(df.schema, PASSENGERS)
    raw = F.col(f.name)
    if isinstance(f.dataType, StringType):
        raw = F.trim(raw).try_cast(DoubleType())
    elif not isinstance(f.dataType, (DoubleType, FloatType)):
        raw = raw.try_cast(DoubleType())
    finite = ~F.isnan(raw) & (F.abs(raw) != F.lit(float("inf")))
    fractional = finite & (raw % F.lit(1.0) != 0)
    return (
        df.where(fractional)
        .groupBy(basename(F.col(path_col)).alias("file_name"))
        .agg(
            F.count(F.lit(1)).alias("fractional_rows"),
            F.count_if((raw > -1) & (raw < 1)).alias("to_zero"),
        )
        .select(F.lit(spec.taxi_type).alias("taxi_type"), "file_name",
                "fractional_rows", F.col("to_zero").cast("long").alias("to_zero"))
    )
