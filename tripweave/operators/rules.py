"""Declarative row-level quality rules: label every trip with the rules it fails.

A rule is a name and a failure condition over canonical columns. Labelling
adds ``dq_failures`` (the names of the rules whose condition is true, in rule
order) and ``dq_status`` ('PASS' when that list is empty, else 'FAIL'). A
condition that evaluates to NULL (a NULL input) does not fail, so a trip with
no passenger count passes the passenger rule. Everything is one projection of
built-in expressions, so labelling never shuffles and stays in generated code.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripweave.config import (
    AMOUNT,
    DROPOFF,
    FAIL,
    FAILURES,
    PASS,
    PASSENGERS,
    PICKUP,
    STATUS,
    Thresholds,
)


@dataclass(frozen=True)
class Rule:
    """A named failure condition; the row fails when ``condition`` is true."""

    name: str
    condition: Column


def wallclock_literal(value) -> Column:
    """A wall-clock instant as a timestamp literal in the session zone."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp")


def whole_seconds(ts: Column) -> Column:
    """Seconds since the epoch with the fraction of a second dropped."""
    return F.unix_seconds(ts)


# Names of the default rules, in the order their reasons are listed.
DEFAULT_RULE_NAMES = (
    "null_total_amount",
    "non_positive_total_amount",
    "non_positive_passenger_count",
    "null_pickup_datetime",
    "null_dropoff_datetime",
    "non_positive_trip_duration",
    "trip_duration_too_long",
    "pickup_before_range",
    "pickup_after_range",
)
NAN_RULE = "nan_total_amount"


def default_rules(th: Thresholds = Thresholds()) -> list[Rule]:
    """The nine default rules, plus the opt-in NaN-amount rule when switched on.

    Pickup must lie in ``[th.start, th.end)``; a trip may last at most
    ``th.max_hours`` counted in whole seconds, so exactly that long passes.
    ``dropoff <= pickup`` is compared at full (microsecond) precision.
    """
    amount, passengers = F.col(AMOUNT), F.col(PASSENGERS)
    pickup, dropoff = F.col(PICKUP), F.col(DROPOFF)
    duration = whole_seconds(dropoff) - whole_seconds(pickup)
    conditions = [
        amount.isNull(),
        amount <= F.lit(0.0),
        passengers <= F.lit(0),
        pickup.isNull(),
        dropoff.isNull(),
        dropoff <= pickup,
        duration > F.lit(th.max_hours * 3600),
        pickup < wallclock_literal(th.start),
        pickup >= wallclock_literal(th.end),
    ]
    rules = [Rule(n, c) for n, c in zip(DEFAULT_RULE_NAMES, conditions)]
    if th.check_nan_amount:
        rules.append(Rule(NAN_RULE, F.isnan(amount)))
    return rules


def rule_names(rules: list[Rule]) -> list[str]:
    return [r.name for r in rules]


def failures(rules: list[Rule]) -> Column:
    """Array of the names of the rules whose condition is true, in rule order."""
    return F.array_compact(
        F.array(*[F.when(r.condition, F.lit(r.name)) for r in rules])
    )


def status(failures_col: Column) -> Column:
    return F.when(F.size(failures_col) == 0, F.lit(PASS)).otherwise(F.lit(FAIL))


def label(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """``df`` plus ``dq_failures array<string>`` and ``dq_status``."""
    return df.withColumn(FAILURES, failures(rules)).withColumn(STATUS, status(F.col(FAILURES)))


def split(labelled: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(passed rows without control columns, failed rows with them)."""
    passed = labelled.where(F.col(STATUS) == PASS).drop(FAILURES, STATUS)
    failed = labelled.where(F.col(STATUS) == FAIL)
    return passed, failed


def matching(df: DataFrame, rule: Rule) -> DataFrame:
    """Rows for which one rule's condition is true (NULL conditions excluded)."""
    return df.where(F.coalesce(rule.condition, F.lit(False)))


def rule_by_name(rules: list[Rule], name: str) -> Rule:
    for r in rules:
        if r.name == name:
            return r
    raise KeyError(f"no rule named {name!r}; known: {', '.join(rule_names(rules))}")


def failure_counts(df: DataFrame, rules: list[Rule], *group: str | Column) -> DataFrame:
    """Per group, rows checked and rows failing each rule, long form.

    Evaluates the conditions directly (no label array), all rules in one
    aggregate pass; groups stay small because counting is partial before the
    shuffle. Columns: *group, reason, checked, failed.
    """
    aggs = [F.count(F.lit(1)).alias("checked")] + [
        F.count_if(F.coalesce(r.condition, F.lit(False))).alias(f"f{i}")
        for i, r in enumerate(rules)
    ]
    wide = df.groupBy(*group).agg(*aggs) if group else df.agg(*aggs)
    counters = {"checked"} | {f"f{i}" for i in range(len(rules))}
    keep = [c for c in wide.columns if c not in counters]
    pairs = F.explode(F.array(*[
        F.struct(F.lit(r.name).alias("reason"), F.col(f"f{i}").cast("long").alias("failed"))
        for i, r in enumerate(rules)
    ])).alias("p")
    return wide.select(*keep, F.col("checked").cast("long").alias("checked"), pairs).select(
        *keep, "p.reason", "checked", "p.failed"
    )
