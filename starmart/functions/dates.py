"""Calendar expressions.  Times are wall-clock ``timestamp_ntz`` values, so no session time zone
can move a purchase to another day."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.functions.text import ColumnOrName, _c, blank_to_null


def wall_clock(c: ColumnOrName) -> Column:
    """Raw timestamp text as ``timestamp_ntz``; blank gives NULL, malformed text fails under ANSI."""
    return blank_to_null(c).cast("timestamp_ntz")


def wall_clock_lenient(c: ColumnOrName) -> Column:
    """Raw timestamp text as ``timestamp_ntz``; blank or malformed text gives NULL."""
    return blank_to_null(c).try_cast("timestamp_ntz")


def calendar_date(c: ColumnOrName) -> Column:
    """The calendar day of raw timestamp text (times ignored); NULL when blank or malformed."""
    return F.to_date(wall_clock_lenient(c))


def date_key(c: ColumnOrName) -> Column:
    """``yyyymmdd`` integer key of a date or timestamp."""
    c = _c(c)
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def day_of_week_sunday0(c: ColumnOrName) -> Column:
    """Day of week with Sunday 0 to Saturday 6 (Spark's ``dayofweek`` starts at Sunday 1)."""
    return (F.dayofweek(_c(c)) - 1).cast("smallint")


def month_name(c: ColumnOrName) -> Column:
    """Full English month name, e.g. ``'March'``."""
    return F.date_format(_c(c), "MMMM")


def day_name(c: ColumnOrName) -> Column:
    """Full English day name, e.g. ``'Sunday'``."""
    return F.date_format(_c(c), "EEEE")


def month_start(c: ColumnOrName) -> Column:
    """First day of the month of a date."""
    return F.trunc(_c(c), "month")


def months_between_starts(later: ColumnOrName, earlier: ColumnOrName) -> Column:
    """Whole calendar months between two month-start dates."""
    a, b = _c(later), _c(earlier)
    return ((F.year(a) - F.year(b)) * 12 + F.month(a) - F.month(b)).cast("int")


def utc_instant(c: ColumnOrName) -> Column:
    """A wall-clock ``timestamp_ntz`` as the instant with the same reading in UTC, to the second,
    independent of the session time zone (watermarks need an instant)."""
    ntz = _c(c)
    seconds = (
        F.unix_date(F.to_date(ntz)).cast("bigint") * 86400
        + F.hour(ntz) * 3600
        + F.minute(ntz) * 60
        + F.second(ntz)
    )
    return F.timestamp_seconds(seconds)


def wall_clock_of(instant: ColumnOrName) -> Column:
    """Inverse of ``utc_instant``."""
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + F.make_dt_interval(
        F.lit(0), F.lit(0), F.lit(0), F.unix_seconds(_c(instant)).cast("decimal(18,6)")
    )
