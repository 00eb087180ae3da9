"""Column expressions shared by the jobs (all JVM-side, no Python UDFs)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_away(c: Column | str, digits: int) -> Column:
    """Round the double half away from zero, as SQL ``ROUND`` does on doubles.

    The scaled value is rounded, not its decimal text, so 1.005 gives 1.0
    (1.005 * 100 is just below 100.5 in binary).
    """
    scale = 10.0 ** digits
    return (F.round(col_of(c) * F.lit(scale)) / F.lit(scale)).cast("double")


def round_half_even(c: Column | str, digits: int) -> Column:
    """Round the double with halves to even, as NumPy and pandas ``round`` do."""
    scale = 10.0 ** digits
    return (F.bround(col_of(c) * F.lit(scale)) / F.lit(scale)).cast("double")


def utc_date(c: Column | str) -> Column:
    """Calendar date of a timestamp (the session time zone is pinned to UTC)."""
    return F.to_date(col_of(c))


def day_diff(start: Column | str, end: Column | str) -> Column:
    """Calendar days from ``start`` to ``end``: midnights crossed, as BIGINT."""
    return F.datediff(F.to_date(col_of(end)), F.to_date(col_of(start))).cast("long")


def dow_sunday0(c: Column | str) -> Column:
    """Day of week with Sunday = 0 .. Saturday = 6."""
    return (F.dayofweek(col_of(c)) - 1).cast("int")


def is_weekend(c: Column | str) -> Column:
    return F.dayofweek(col_of(c)).isin(1, 7)


def ln1p(c: Column | str) -> Column:
    return F.log1p(col_of(c).cast("double"))


def tier_below(value: Column | str, cuts: Sequence[float], labels: Sequence[str]) -> Column:
    """Left-closed tiers: first label whose cut the value is below, else the last.

    A null value compares false everywhere and lands in the last label.
    """
    if len(labels) != len(cuts) + 1:
        raise ValueError("need one more label than cut points")
    v = col_of(value)
    expr = F.lit(labels[-1])
    for cut, label in reversed(list(zip(cuts, labels[:-1]))):
        expr = F.when(v < F.lit(cut), F.lit(label)).otherwise(expr)
    return expr


def tier_right_closed(value: Column | str, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Right-closed bins (e0, e1], (e1, e2], ...; values outside or null give null."""
    if len(labels) != len(edges) - 1:
        raise ValueError("need one label per bin")
    v = col_of(value)
    expr = F.lit(None).cast("string")
    for lo, hi, label in reversed(list(zip(edges[:-1], edges[1:], labels))):
        expr = F.when((v > F.lit(lo)) & (v <= F.lit(hi)), F.lit(label)).otherwise(expr)
    return expr


# Spend tiers of total delivered spend (cut points in the shop's currency).
SPEND_TIER_CUTS = (80.0, 130.0, 150.0)
SPEND_TIER_LABELS = ("low", "mid-low", "mid", "high")


def spend_tier(monetary: Column | str, cuts: Sequence[float] = SPEND_TIER_CUTS) -> Column:
    return tier_below(monetary, cuts, SPEND_TIER_LABELS)


# Churn risk tiers over risk = 1 - return probability, right-closed bins.
RISK_TIER_EDGES = (0.0, 0.2, 0.4, 0.6, 1.0)
RISK_TIER_LABELS = ("Low", "Medium", "High", "Critical")


def churn_risk_tier(return_probability: Column | str) -> Column:
    return tier_right_closed(F.lit(1.0) - col_of(return_probability), RISK_TIER_EDGES,
                             RISK_TIER_LABELS)


def mode_smallest(c: Column | str) -> Column:
    """Most frequent non-null value, ties to the smallest (binary order)."""
    return F.mode(col_of(c), True)
