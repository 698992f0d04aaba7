"""Positions of regular-expression matches as column expressions, without copying an array for each match."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_RUN = 200


def before_each(values: Column, zero: Column, add: Callable[[Column, Column], Column]) -> Column:
    """For each element of a long array, ``zero`` and all elements before it, combined by the associative ``add``.

    Works in runs: appending copies what is there, so only short arrays are appended to.
    """
    runs = F.ceil(F.size(values) / _RUN).cast("int")
    run = lambda i: F.slice(values, i * _RUN + 1, F.lit(_RUN))
    numbers = F.when(runs > 0, F.sequence(F.lit(0), runs - 1)).otherwise(F.array().cast("array<int>"))
    totals = lambda items, first: F.aggregate(items, F.array(first), lambda out, x: F.concat(out, F.array(add(F.element_at(out, -1), x))))
    sums = F.transform(numbers, lambda i: F.aggregate(run(i), zero, add))
    inner = lambda first, i: F.slice(totals(run(i), first), F.lit(1), F.size(run(i)))
    return F.flatten(F.transform(F.slice(totals(sums, zero), F.lit(1), F.greatest(runs, F.lit(0))), inner))


def totals_before(values: Column) -> Column:
    """For each element of a long array, the sum of those before it."""
    return before_each(values, F.lit(0).cast("long"), lambda total, x: total + x)
