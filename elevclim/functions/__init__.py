"""Column expressions used across the jobs."""

from elevclim.functions.bands import band_label, elevation_band
from elevclim.functions.calendar import (
    day_start_micros,
    days_in_month,
    parse_day,
    period_of,
)
from elevclim.functions.text import decimal_or_null, fixed_field

__all__ = [
    "band_label",
    "day_start_micros",
    "days_in_month",
    "decimal_or_null",
    "elevation_band",
    "fixed_field",
    "parse_day",
    "period_of",
]
