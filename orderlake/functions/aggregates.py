"""Aggregate expressions with the store's NULL rules.

* ``money_sum`` skips NULLs and is NULL only when every value is NULL.
* ``strict_money_sum`` is the rollup's rule: one NULL total poisons the sum.
* ``mean_as_double`` is the mean of non-NULL values as a double, computed
  from the exact decimal sum so it does not depend on summation order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlake.schemas import MONEY_SUM


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def row_count() -> Column:
    """COUNT(*): rows, whatever their NULLs."""
    return F.count(F.lit(1))


def money_sum(c: str | Column) -> Column:
    """Sum of non-NULL money values as decimal(20,2); NULL when all are NULL."""
    return F.sum(_col(c)).cast(MONEY_SUM)


def strict_money_sum(c: str | Column) -> Column:
    """Sum that is NULL as soon as any value is NULL (the rollup's ``+``)."""
    c = _col(c)
    return F.when(F.count(c) == row_count(), F.sum(c)).cast(MONEY_SUM)


def mean_as_double(c: str | Column) -> Column:
    """Mean of non-NULL values as double; NULL when there are none."""
    c = _col(c)
    return F.try_divide(F.sum(c).cast("double"), F.count(c))


def zero_if_null_money(c: Column) -> Column:
    return F.coalesce(c.cast(MONEY_SUM), F.lit(0).cast(MONEY_SUM))


def percent(numerator: Column, denominator: Column) -> Column:
    """100 × a / b, rounded half away from zero to 2 places, as double; NULL when
    either side is NULL or b is 0.

    Whole-number division of twice the scaled value plus the divisor by twice the
    divisor rounds exactly once.
    """
    a, b = [(side.cast("decimal(22,2)") * 100).cast("decimal(24,0)") for side in (numerator, denominator)]
    size = F.nullif(F.abs(b), F.lit(0).cast("decimal(24,0)"))
    hundredths = F.call_function("div", F.abs(a) * 20_000 + size, size * 2)
    return F.when((a < 0) == (b < 0), hundredths).otherwise(-hundredths).cast("double") / 100
