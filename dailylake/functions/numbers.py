"""Numeric column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def ceil_div(dividend: Column, divisor: int) -> Column:
    """Divide a non-negative ``dividend`` by ``divisor`` and round up, using exact integer math."""
    return F.call_function("div", dividend + (divisor - 1), F.lit(divisor))


def is_finite(number: Column) -> Column:
    """Check whether a double is neither infinite nor NaN."""
    return F.abs(number) < float("inf")
