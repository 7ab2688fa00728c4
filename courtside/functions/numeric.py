"""Numeric helpers that behave the same on every engine the results are checked with."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
"""Plain decimal numbers, optionally signed (a leading '+' is allowed) or in e-notation."""


def ratio(num: Column, den: Column) -> Column:
    """num / den as a double, null when den is zero or either side is null."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def parse_number(text: Column) -> Column:
    """Parse printed numbers such as '+12.34'; empty or non-numeric text gives null."""
    t = F.trim(text)
    return F.when(t.rlike(NUMBER_PATTERN), t.cast("double"))


def round_half_even(x: Column, digits: int) -> Column:
    """Round a double to ``digits`` decimals with ties to even, on its decimal value."""
    return F.bround(x.cast("decimal(38,12)"), digits).cast("double")


def clip(x: Column, lo: float, hi: float) -> Column:
    return F.least(F.greatest(x, F.lit(lo)), F.lit(hi))
