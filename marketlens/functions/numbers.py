"""Numeric helpers shared by the marts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round2(x: Column) -> Column:
    """Round to two decimals, half-to-even on the value scaled by 100.

    ``rint`` rounds the scaled double to the nearest whole number with ties to
    even, so 3.125 gives 3.12 and 1.015 gives 1.01 (its double is just below
    1.015). Neither ``round`` (half-up) nor ``bround`` (decimal half-even)
    gives these results. NULL stays NULL.
    """
    return F.rint(x * F.lit(100.0)) / F.lit(100.0)


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double, NULL when the denominator is 0 or NULL."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
