"""Exact money arithmetic.

Amounts are decimals, never floating point, so a sum or a rounded mean is the
same on any partitioning and any engine.  Rounding is to 2 places with halves
away from zero (``F.round``, not ``bround``).  Quotients that must be rounded
are computed on scaled integers with :func:`round_div`, because a decimal
division already rounds once and a second rounding can move a half cent.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(20, 2)          # stored amounts of one row
TOTAL = T.DecimalType(24, 2)          # report totals over many rows
WIDE_INT = T.DecimalType(38, 0)       # scaled integers inside round_div


def round_money(col: Column, dtype: T.DecimalType = MONEY) -> Column:
    """Round to 2 places, halves away from zero, as ``dtype``."""
    return F.round(col, 2).cast(dtype)


def round_div(numerator: Column, denominator: Column) -> Column:
    """Integer quotient rounded half away from zero; NULL when dividing by 0.

    Both arguments must hold whole numbers.  Works on ``decimal(38,0)`` with an
    exact remainder, so it is exact for any value below 10**32.
    """
    a = numerator.cast(WIDE_INT)
    b = F.nullif(denominator.cast(WIDE_INT), F.lit(0).cast(WIDE_INT))
    abs_a, abs_b = F.abs(a), F.abs(b)
    rem = abs_a % abs_b
    quot = ((abs_a - rem) / abs_b).cast(WIDE_INT)
    quot = quot + F.when(rem * 2 >= abs_b, 1).otherwise(0)
    negative = (a < 0) != (b < 0)
    return F.when(negative, -quot).otherwise(quot).cast(WIDE_INT)


def to_cents(col: Column) -> Column:
    """A 2-place amount as a whole number of cents."""
    return (col * 100).cast(WIDE_INT)


def from_cents(col: Column, dtype: T.DecimalType = MONEY) -> Column:
    """Whole cents back to a 2-place amount."""
    return (col.cast(WIDE_INT) / 100).cast(dtype)


def exact_mean(total: Column, count: Column, dtype: T.DecimalType = MONEY) -> Column:
    """Mean of 2-place amounts from their exact sum and count, rounded to cents."""
    return from_cents(round_div(to_cents(total), count), dtype)


def exact_mean_agg(col: Column, dtype: T.DecimalType = MONEY) -> Column:
    """Aggregate: exact mean of the non-NULL 2-place values, rounded to cents."""
    return exact_mean(F.sum(col), F.count(col), dtype)
