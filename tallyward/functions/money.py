"""Exact arithmetic on amounts.

Amounts stay decimal from the scan to the report. Only unrounded rates are doubles.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyward.functions.frames import column

MONEY_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(28,2)"


def cast_to_total_type(amount: Column | str) -> Column:
    """The amount in the type that reports use for sums and differences."""
    return column(amount).cast(TOTAL_TYPE)


def or_zero(number: Column | str) -> Column:
    """The number, or 0 where it is null."""
    return F.coalesce(number, F.lit(0))


def total(amount: Column | str, where: Column | None = None) -> Column:
    """Sum of the amounts in the rows that satisfy `where`; null if there is no such amount."""
    return cast_to_total_type(
        F.sum(amount if where is None else F.when(where, column(amount)))
    )


def total_or_zero(amount: Column | str, where: Column | None = None) -> Column:
    """Like `total`, but 0 if there is nothing to add up."""
    return or_zero(total(amount, where))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Unrounded quotient as a double; null if the denominator is 0."""
    return F.try_divide(
        column(numerator).cast("double"), column(denominator).cast("double")
    )


def rounded_quotient(
    numerator: Column | str, denominator: Column | str, places: int
) -> Column:
    """Quotient rounded half away from zero; null if the denominator is 0.

    Dividing two wide decimals rounds to six places, and rounding that again can tip a value just under a
    half over it. Counting whole steps with a remainder rounds once.
    """
    top = cast_to_total_type(numerator)
    bottom = cast_to_total_type(denominator)
    shifted = F.abs(top) * (2 * 10**places) + F.abs(bottom)
    divisor = F.abs(bottom) * 2
    steps = F.try_divide(shifted - F.try_mod(shifted, divisor), divisor)
    sign = F.when((top < 0) != (bottom < 0), -1).otherwise(1)
    return steps * sign * F.lit(Decimal(1).scaleb(-places))


def percent(part: Column | str, whole: Column | str) -> Column:
    """`part` as a percentage of `whole`, to one place; null if `whole` is 0."""
    return (rounded_quotient(part, whole, places=3) * 100).cast("decimal(28,1)")
