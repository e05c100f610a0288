"""Column expressions over raw incident text."""

from blotter.functions.parsing import (
    exact_flag,
    incident_time,
    int_if_digits,
    blank_to_null,
    year_number,
)
from blotter.functions.calendar import (
    calendar_parts,
    epoch_seconds,
    iso_week,
    iso_year,
    week_start,
    weekday_monday0,
)

__all__ = [
    "exact_flag",
    "incident_time",
    "int_if_digits",
    "blank_to_null",
    "year_number",
    "calendar_parts",
    "epoch_seconds",
    "iso_week",
    "iso_year",
    "week_start",
    "weekday_monday0",
]
