"""Scalar column expressions used by the reports.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(22,2)"


def col_of(c: str | Column) -> Column:
    """A column from a name or an existing column."""
    return F.col(c) if isinstance(c, str) else c


def full_name(first: str | Column, last: str | Column) -> Column:
    """First name, one space, last name; null when either part is null.

    ``concat`` (unlike ``concat_ws``) propagates nulls, and nothing is trimmed.
    """
    return F.concat(col_of(first), F.lit(" "), col_of(last))


def month_label(d: str | Column) -> Column:
    """Four-digit year, hyphen, two-digit month of a date; null stays null."""
    return F.date_format(col_of(d), "yyyy-MM")


def exact_sum(c: str | Column) -> Column:
    """Exact decimal sum of the non-null values as ``decimal(22,2)``."""
    return F.sum(col_of(c)).cast(MONEY)


def rounded_ratio(numerator: Column, denominator: Column, places: int = 2) -> Column:
    """``numerator / denominator`` rounded half away from zero.

    Decimal division keeps enough digits that the single rounding step is
    exact; ``round`` (not ``bround``) rounds halves away from zero. A zero or
    null denominator gives null.
    """
    return F.round(F.try_divide(numerator, denominator), places).cast(MONEY)


def exact_mean_rounded(c: str | Column, places: int = 2) -> Column:
    """Mean of the non-null decimal values, rounded once to ``places``.

    ``avg`` of a decimal is already rounded to a few places, which could round
    a second time; dividing the exact sum by the count avoids that.
    """
    x = col_of(c)
    return rounded_ratio(F.sum(x), F.count(x).cast("decimal(20,0)"), places)
