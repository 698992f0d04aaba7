"""Strict parsing of export text into typed values, and calendar arithmetic.

Each ``is_valid_*`` predicate states a typing rule; the matching ``parse_*``
function gives the typed value for text that passes it (NULL otherwise). The
core typing operator pairs them with ``raise_error`` so a rejected value fails
the table, and the value audit uses the predicates alone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted timestamp text: 'yyyy-MM-dd', 'yyyy-MM-dd HH:mm:ss', or
# 'yyyy-MM-ddTHH:mm:ss' optionally followed by 'Z' or a +HH:mm / -HH:mm offset.
TIMESTAMP_PATTERN = (
    r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"( [0-9]{2}:[0-9]{2}:[0-9]{2}|T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}:[0-9]{2})?)?\z"
)
# A decimal number: optional sign, digits with an optional fraction, optional exponent.
DOUBLE_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Plain digits: leading zeros and at most ten more, which every supported width fits in.
UINT_PATTERN = r"\A0*[0-9]{1,10}\z"


def parse_timestamp(c: Column) -> Column:
    """UTC wall time, whole seconds, as TIMESTAMP_NTZ; NULL when the text is not an accepted form.

    One pattern match validates the shape; the fixed positions then give the
    date, time and offset by slicing. Independent of the session time zone:
    the wall time is parsed as NTZ and an offset is subtracted as an interval.
    """
    time_part = F.when(F.length(c) >= 19, F.substring(c, 12, 8)).otherwise(F.lit("00:00:00"))
    wall = F.concat(F.substring(c, 1, 10), F.lit(" "), time_part).try_cast("timestamp_ntz")
    has_offset = F.length(c) == 25
    sign = F.when(F.substring(c, 20, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    hours = F.substring(c, 21, 2).cast("int")
    minutes = F.substring(c, 24, 2).cast("int")
    offset_ok = ~has_offset | ((hours <= 23) & (minutes <= 59))
    shift = F.make_dt_interval(F.lit(0), hours * sign, minutes * sign, F.lit(0))
    value = F.when(has_offset, wall - shift).otherwise(wall)
    return F.when(c.rlike(TIMESTAMP_PATTERN) & offset_ok, value)


def is_valid_timestamp(c: Column) -> Column:
    """True when ``c`` is one of the accepted forms and names a real calendar time."""
    return F.coalesce(parse_timestamp(c).isNotNull(), F.lit(False))


def parse_double(c: Column) -> Column:
    """The nearest double of a decimal number; NULL when the text is not one or lies beyond all finite doubles."""
    value = F.when(c.rlike(DOUBLE_PATTERN), c.try_cast("double"))
    return F.when(F.abs(value) < float("inf"), value)


def is_valid_double(c: Column) -> Column:
    return F.coalesce(parse_double(c).isNotNull(), F.lit(False))


def parse_uint(c: Column, max_value: int) -> Column:
    """Plain digits (no sign, point or space) with value at most ``max_value``; NULL otherwise.

    Any number of leading zeros is allowed ('007' is 7).
    """
    value = F.when(c.rlike(UINT_PATTERN), c.try_cast("long"))
    return F.when(value <= F.lit(max_value), value)


def is_valid_uint(c: Column, max_value: int) -> Column:
    return F.coalesce(parse_uint(c, max_value).isNotNull(), F.lit(False))


def calendar_days(end: Column, start: Column) -> Column:
    """Signed number of calendar-day boundaries from ``start`` to ``end`` (23:59 to 00:01 is 1)."""
    return F.datediff(F.to_date(end), F.to_date(start)).cast("long")


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end``, whatever the session's time zone."""
    return (end.cast("timestamp_ntz") - start.cast("timestamp_ntz")).cast("interval second").cast("long")


def year_month(ts: Column) -> Column:
    """'yyyy-MM' of a timestamp."""
    return F.date_format(ts, "yyyy-MM")
