"""Time expressions for wall-clock timestamps without time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH_DAY = "1970-01-01"


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds since 1970-01-01 00:00:00 of a ``timestamp_ntz`` value.

    Computed from the calendar fields, so the result never depends on the
    session time zone (a cast to ``timestamp`` would apply it).
    """
    days = F.date_diff(F.to_date(ts), F.lit(_EPOCH_DAY).cast("date")).cast("bigint")
    of_day = F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)
    return days * F.lit(86400) + of_day.cast("bigint")


def seconds_between(start: Column, end: Column) -> Column:
    """Fractional seconds from ``start`` to ``end``, both without time zone."""
    day_gap = F.date_diff(F.to_date(end), F.to_date(start)).cast("double") * F.lit(86400.0)
    return day_gap + (_micros_of_day(end) - _micros_of_day(start)).cast("double") / F.lit(1_000_000.0)


def _micros_of_day(ts: Column) -> Column:
    whole = (F.hour(ts) * 3600 + F.minute(ts) * 60).cast("bigint") * F.lit(1_000_000)
    # ``second`` drops the fraction; the fraction comes from the formatted micros.
    seconds_micros = F.date_format(ts, "ssSSSSSS").cast("bigint")
    return whole + seconds_micros


def hour_start(ts: Column) -> Column:
    """The wall-clock hour of a ``timestamp_ntz``, built from its calendar fields.

    ``date_trunc`` would pass the value through the session time zone, which
    shifts wall-clock times that fall in a daylight-saving gap.
    """
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))
