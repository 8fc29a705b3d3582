"""Number parsing and exact, half-away-from-zero rounding of ratios.

Shares and rates are rounded in integer arithmetic, ``(2*n*10^k + d) div (2*d)``,
so the result never depends on floating point or on how Spark sizes a decimal
quotient.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WHOLE = r"\A[+-]?[0-9]+\z"
_DIGITS = r"\A[0-9]+\z"


def parse_whole_number(text: Column) -> Column:
    """The bigint value of an optionally signed whole number with surrounding spaces, else NULL."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(_WHOLE), trimmed.try_cast("bigint"))


def is_whole_number(text: Column) -> Column:
    """Space-trimmed text is an optionally signed whole number that fits a bigint."""
    return parse_whole_number(text).isNotNull()


def is_digits(text: Column, trim: bool = True) -> Column:
    """Text (space-trimmed by default) is one or more ASCII digits."""
    return (F.trim(text) if trim else text).rlike(_DIGITS)


def exact_round(numerator: Column, denominator: Column, places: int, shift: int = 0) -> Column:
    """round(numerator * 10^shift / denominator, places), half away from zero, as a double.

    Both inputs are integers. NULL when the denominator is NULL or not positive.
    """
    exponent = shift + places
    num = F.abs(numerator).cast("decimal(38,0)")
    den = denominator.cast("decimal(38,0)")
    if exponent >= 0:
        num = num * F.lit(10**exponent).cast("decimal(38,0)")
    else:
        den = den * F.lit(10 ** (-exponent)).cast("decimal(38,0)")
    two = F.lit(2).cast("decimal(38,0)")
    quotient = F.call_function("div", num * two + den, den * two)
    signed = F.when(numerator < 0, -quotient).otherwise(quotient)
    return F.when(denominator > 0, signed.cast("double") / F.lit(float(10**places)))


def share_pct(part: Column, total: Column, places: int = 4) -> Column:
    """part / total * 100, rounded to `places`; NULL unless total > 0."""
    return exact_round(part, total, places, shift=2)


def per_million(value: Column, population: Column, places: int = 2) -> Column:
    """value / population * 1e6, rounded to `places`."""
    return exact_round(value, population, places, shift=6)
