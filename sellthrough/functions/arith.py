"""Guarded arithmetic that stays inside whole-stage codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def zero_filled(col: Column | str) -> Column:
    """Null and NaN become 0.0."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.nanvl(c, F.lit(None).cast("double")), F.lit(0.0))


def exact_sum(col: str) -> Column:
    """Sum of a measure as it is written in decimals: 0.1 + 0.2 - 0.3 gives exactly 0.

    Amounts in whole hundredths, nearly all of them, are added up as whole numbers, which doubles hold
    exactly up to 9e15.  Others below 1e10 are added up as decimals with 18 places.  The rest, very
    large or very small, is added up in double precision, so there is no limit to the range.
    """
    x = F.col(col)
    hundredths = F.rint(x * 100)
    whole = (hundredths / 100 == x) & (F.abs(x) < 1e13)
    fine = ~whole & (F.abs(x) < 1e10) & (F.abs(x) >= 1e-9)
    parts = (F.sum(F.when(whole, hundredths)) / 100, F.sum(F.when(fine, x.cast("decimal(38,18)"))).cast("double"),
             F.sum(F.when(~whole & ~fine, x)))
    return sum((F.coalesce(part, F.lit(0.0)) for part in parts[1:]), F.coalesce(parts[0], F.lit(0.0)))


def safe_share(weight: Column, total: Column, amount: Column) -> Column:
    """``(weight / total if total != 0 else 0) * amount``: divide first, then multiply.

    Adding 0.0 turns a negative zero into 0.0.
    """
    share = F.when(total != 0, weight / total).otherwise(F.lit(0.0))
    return share * amount + F.lit(0.0)


def ratio_or_null(num: Column, den: Column) -> Column:
    """``num / den``, null when ``den`` is 0 (ANSI mode would raise)."""
    return F.when(den != 0, num / den)
