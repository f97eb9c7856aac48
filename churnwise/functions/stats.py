"""Aggregate and arithmetic expressions with exact, order-independent results."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Money is summed as a decimal so results never depend on summation order
# (and therefore on partitioning); the result is returned as a double.
MONEY = "decimal(30,8)"


def money_sum(c: Column) -> Column:
    return F.sum(c.cast(MONEY)).cast("double")


def money_avg(c: Column) -> Column:
    """Mean of the non-null values: the exact decimal sum over the count."""
    n = F.count(c)
    return F.when(n > 0, F.sum(c.cast(MONEY)).cast("double") / n)


def safe_div(num: Column, den: Column) -> Column:
    """``num / den`` as a double, null when the denominator is zero or null."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def zero_div(num: Column, den: Column) -> Column:
    """``num / den`` as a double, 0 when the denominator is zero."""
    return F.coalesce(safe_div(num, den), F.lit(0.0))


def mode_or_unknown(c: Column, unknown: str = "unknown") -> Column:
    """Most frequent non-null value, ties to the smallest, else ``unknown``."""
    return F.coalesce(F.mode(c, True), F.lit(unknown))
