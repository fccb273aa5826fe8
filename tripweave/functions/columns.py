"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and need no Python at execution time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

# Accepted wall-clock text: date, space or 'T', time, optional 1-6 fraction digits.
WALLCLOCK_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"


def strip_spaces(c: Column) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def parse_wallclock(text: Column) -> Column:
    """Parse a timestamp text into a zone-free wall-clock time, NULL when malformed.

    Only ``yyyy-MM-dd HH:mm:ss`` (or ``T`` as separator) with an optional
    fraction of 1 to 6 digits is accepted, and it must be a real calendar time.
    Anything else (other orders, zone words, empty text, junk) yields NULL and
    never raises.
    """
    trimmed = strip_spaces(text)
    return F.when(trimmed.rlike(WALLCLOCK_TEXT), trimmed.try_cast(TimestampNTZType()))


def parse_known_forms(text: Column) -> Column:
    """``parse_wallclock``, which also takes two other forms in which sources are known to write times.

    These are ``MM/dd/yyyy HH:mm:ss``, and an accepted form followed by ``EST`` or ``EDT``.
    The zone word is ignored, since all times are local wall-clock times.
    """
    stripped = strip_spaces(text)
    month_first = r"^([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}:[0-9]{2}:[0-9]{2})$"
    return parse_wallclock(
        F.when(stripped.rlike(month_first), F.regexp_replace(stripped, month_first, "$3-$1-$2 $4"))
        .otherwise(F.regexp_replace(stripped, r"(?<=[0-9]) E[SD]T$", ""))
    )


def to_wallclock(c: Column, source_type: DataType, parse: Callable[[Column], Column] = parse_wallclock) -> Column:
    """Bring a time column of any supported physical type to ``timestamp_ntz``; ``parse`` reads texts."""
    if isinstance(source_type, StringType):
        return parse(c)
    if isinstance(source_type, TimestampNTZType):
        return c
    if isinstance(source_type, TimestampType):
        # A zoned instant is shown in the session zone, then kept as wall-clock.
        return c.cast(TimestampNTZType())
    return c.try_cast(TimestampNTZType())


def month_start(period: Column) -> Column:
    """First day of a 'yyyy-MM' text; NULL for what is no month, such as '2023-13'."""
    return F.concat(period, F.lit("-01")).try_cast("date")


def basename(path: Column) -> Column:
    """Text after the last '/' of a path."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def month_text(ts: Column) -> Column:
    """'yyyy-MM' of a wall-clock time, NULL for NULL."""
    return F.date_format(ts, "yyyy-MM")


def is_nan(c: Column) -> Column:
    """True only for a NaN value (NULL stays NULL)."""
    return F.isnan(c)


# Amounts below this are summed exactly, in cents; larger ones as doubles, which hold no cents there.
EXACT_AMOUNT = 1e26


def cents(amount: Column) -> Column:
    """An amount in whole cents as an exact decimal; NULL for NULL, NaN and amounts from ``EXACT_AMOUNT``."""
    exact = F.when(F.abs(amount) < EXACT_AMOUNT, amount).cast("decimal(28,2)")
    return (exact * F.lit(100)).cast("decimal(38,0)")


def beyond_exact(amount: Column) -> Column:
    """Aggregate: whether the group holds an amount too large to be summed in cents."""
    return F.coalesce(F.max(F.abs(amount) >= EXACT_AMOUNT), F.lit(False))


def non_finite_flag(amount: Column) -> Column:
    """Aggregate: 1 when the group holds a NaN or infinite value, else 0."""
    return F.coalesce(
        F.max((F.isnan(amount) | (F.abs(amount) == F.lit(float("inf")))).cast("int")),
        F.lit(0),
    )


def in_dollars(cent_sum: Column) -> Column:
    """An exact sum of cents as a double of dollars; 0 for NULL."""
    return (F.coalesce(cent_sum, F.lit(0)).cast("decimal(38,0)") / F.lit(100)).cast("double")


def amount_total(amount: Column) -> Column:
    """Aggregate: the exact sum of a group's amounts; 0 without any, NaN with a NaN or infinite one."""
    return (
        F.when(non_finite_flag(amount) == 1, F.lit(float("nan")))
        .when(beyond_exact(amount), F.sum(amount))
        .otherwise(in_dollars(F.sum(cents(amount))))
    )


def half_up_ratio(total: str, n: str, per_unit: int = 1) -> Column:
    """``round(total / n / per_unit, 2)`` with ties away from zero, exactly.

    ``total`` and ``n`` name integral (or scale-0 decimal) columns; the result is
    a double equal to the decimal value rounded to two places. ``per_unit`` is
    the number of input units per whole value (100 for cents, 1 for counts).
    NULL when ``n`` is 0 or NULL.
    """
    scale = 100 // per_unit
    doubled = f"(abs(CAST({total} AS DECIMAL(38,0))) * {2 * scale} + {n})"
    # The remainder is taken off first: a whole quotient is exact, and `div` would only hold a bigint.
    whole = f"({doubled} - {doubled} % (2 * {n})) / (2 * {n})"
    return F.expr(f"CASE WHEN {n} > 0 THEN CAST(signum({total}) * CAST({whole} AS DECIMAL(38,0)) AS DOUBLE) / 100 END")
