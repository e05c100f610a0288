"""Typed readings of the raw text columns of an incident export.

Every reader is a plain Spark column expression, so it runs inside
whole-stage code generation and never fails a job: text that does not read
becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Occurrence and update times are exported as month/day/year with a 12-hour
# clock, e.g. "03/18/2015 07:44:00 PM". Month, day and hour may lack their
# leading zero; minutes and seconds always have two digits.
INCIDENT_TIME_PATTERN = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (0?[1-9]|1[0-2])(:[0-5]\d:[0-5]\d) [AP]M\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def incident_time(c: Column | str) -> Column:
    """Read export time text as a TIMESTAMP_NTZ, NULL if it does not read.

    One regular expression validates the layout and the clock. The text is then
    put in ISO order and cast without a time zone, so no session time zone or
    daylight-saving gap can move it, and impossible dates (month 13, 30
    February) give NULL instead of an error. ``c`` is named few times, which
    keeps the generated code small enough for the JVM to compile it.
    """
    c = _col(c)
    on_clock = F.regexp_replace(c, INCIDENT_TIME_PATTERN, "$3-$1-$2 $4$5").try_cast("timestamp_ntz")
    noon = F.when(c.like("% 12:%"), F.when(c.endswith("AM"), -12).otherwise(0)).otherwise(F.when(c.endswith("PM"), 12).otherwise(0))
    return F.when(c.rlike(INCIDENT_TIME_PATTERN), on_clock + F.make_dt_interval(hours=noon))


def year_number(c: Column | str) -> Column:
    """The year column as an integer; NULL unless it is exactly four digits."""
    c = _col(c)
    return F.when(c.rlike(r"^[0-9]{4}\z"), c.try_cast("int"))


def int_if_digits(c: Column | str) -> Column:
    """Code text as an integer (``'012'`` and ``'12'`` agree); NULL unless all digits."""
    c = _col(c)
    return F.when(c.rlike(r"^[0-9]+\z"), c.try_cast("int"))


def exact_flag(c: Column | str) -> Column:
    """True only for the exact text ``'true'``; ``'TRUE'``, ``'False'`` and NULL are false."""
    c = _col(c)
    return F.coalesce(c == F.lit("true"), F.lit(False))


def blank_to_null(c: Column | str) -> Column:
    """Empty text becomes NULL; every other value is kept unchanged."""
    c = _col(c)
    return F.when(c != F.lit(""), c)
