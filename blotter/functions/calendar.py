"""Calendar keys of a TIMESTAMP_NTZ column.

All keys are computed on zone-less timestamps, so they never depend on the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def weekday_monday0(ts: Column | str) -> Column:
    """Weekday with Monday 0 and Sunday 6."""
    return F.weekday(_col(ts))


def iso_week(ts: Column | str) -> Column:
    """ISO 8601 week number, 1 to 53."""
    return F.weekofyear(_col(ts))


def iso_year(ts: Column | str) -> Column:
    """ISO 8601 week-numbering year: 2014-12-30 belongs to 2015, 2005-01-01 to 2004."""
    return F.extract(F.lit("YEAROFWEEK"), _col(ts))


def week_start(ts: Column | str) -> Column:
    """Monday (a DATE) of the ISO week holding ``ts``."""
    return F.date_sub(F.to_date(_col(ts)), weekday_monday0(ts))


def hour_start(ts: Column | str) -> Column:
    """The clock hour holding ``ts``, without a zone like ``ts`` itself."""
    ts = _col(ts)
    zero = F.lit(0)
    return F.try_make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), zero, zero)


def calendar_parts(ts: Column | str) -> list[Column]:
    """year, month, day, hour, weekday, iso_year, iso_week and compat_week_year.

    ``compat_week_year`` is the calendar year paired with the ISO week, the
    key an earlier version of the weekly analysis used; it merges the first
    days of January with the last ISO week of the previous year.
    """
    ts = _col(ts)
    return [
        F.year(ts).alias("year"),
        F.month(ts).alias("month"),
        F.dayofmonth(ts).alias("day"),
        F.hour(ts).alias("hour"),
        weekday_monday0(ts).alias("weekday"),
        iso_year(ts).alias("iso_year"),
        iso_week(ts).alias("iso_week"),
        F.year(ts).alias("compat_week_year"),
    ]


def epoch_seconds(ts: Column | str) -> Column:
    """Whole seconds since 1970-01-01 00:00 of a zone-less timestamp.

    Built from the date and clock parts, so no session time zone or
    daylight-saving rule can shift it.
    """
    ts = _col(ts)
    days = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("bigint")
    return days * 86400 + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts).cast("bigint")
