"""Column expressions: blanks and strict casts, calendar parts, exact ratios, distances."""

from starmart.functions.dates import (
    calendar_date,
    date_key,
    day_name,
    day_of_week_sunday0,
    month_name,
    month_start,
    months_between_starts,
    utc_instant,
    wall_clock,
    wall_clock_lenient,
    wall_clock_of,
)
from starmart.functions.geo import great_circle_km
from starmart.functions.numeric import growth_pct, money, pct, round_ratio
from starmart.functions.text import (
    blank_to_null,
    fits_integer,
    fits_length,
    fits_money,
    is_blank,
    is_present,
    lenient_cast,
    normalize_city,
    normalize_zip_prefix,
    pad_char,
    parses_timestamp,
    strict_cast,
    strip_accents,
)

__all__ = [
    "blank_to_null",
    "calendar_date",
    "date_key",
    "day_name",
    "day_of_week_sunday0",
    "fits_integer",
    "fits_length",
    "fits_money",
    "great_circle_km",
    "growth_pct",
    "is_blank",
    "is_present",
    "lenient_cast",
    "money",
    "month_name",
    "month_start",
    "months_between_starts",
    "normalize_city",
    "normalize_zip_prefix",
    "pad_char",
    "parses_timestamp",
    "pct",
    "round_ratio",
    "strict_cast",
    "strip_accents",
    "utc_instant",
    "wall_clock",
    "wall_clock_lenient",
    "wall_clock_of",
]
