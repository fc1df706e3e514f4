"""Date parts and labels, all independent of the session time zone and locale."""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    date_add,
    date_from_unix_date,
    date_sub,
    datediff,
    floor,
    get,
    lit,
    quarter,
    substring,
    unix_seconds,
    weekday,
    year,
)

from tillwise.domains import MONTHS, WEEKDAYS
from tillwise.functions import ColumnOrName, to_column
from tillwise.functions.literals import array_literal

_SECONDS_PER_HOUR = 3600
_SECONDS_PER_DAY = 86_400


def year_of(date: ColumnOrName) -> Column:
    """Return the calendar year."""
    return year(date)


def month_of(date: ColumnOrName) -> Column:
    """Return the month number, 1 to 12."""
    return F.month(date)


def quarter_of(date: ColumnOrName) -> Column:
    """Return the calendar quarter, 1 to 4."""
    return quarter(date)


def month_label(month: ColumnOrName) -> Column:
    """Map a month number to ``Jan`` through ``Dec``, or to null if it is out of range."""
    return get(array_literal(MONTHS, "string"), to_column(month).cast("int") - 1)


def month_abbrev(date: ColumnOrName) -> Column:
    """Return the abbreviated month name of a date, ``Jan`` to ``Dec``."""
    return month_label(F.month(date))


def day_name(date: ColumnOrName) -> Column:
    """Return the weekday name, ``Monday`` to ``Sunday``."""
    return get(array_literal(WEEKDAYS, "string"), weekday(date))


def day_abbrev(date: ColumnOrName) -> Column:
    """Return the abbreviated weekday name, ``Mon`` to ``Sun``."""
    return substring(day_name(date), 1, 3)


def is_weekend(date: ColumnOrName) -> Column:
    """Return true for Saturday and Sunday. A null date yields false rather than null."""
    return coalesce(weekday(date) >= WEEKDAYS.index("Saturday"), lit(False))


def week_start(date: ColumnOrName) -> Column:
    """Return the Monday on or before the date."""
    return date_sub(date, weekday(date))


def month_index(date: ColumnOrName) -> Column:
    """Return a sequential month number that keeps increasing across year boundaries."""
    return year(date) * 12 + F.month(date)


def offset_date(start: dt.date | ColumnOrName, days: ColumnOrName | int) -> Column:
    """Add ``days``, which may be negative, to ``start``."""
    return date_add(lit(start) if isinstance(start, dt.date) else start, days)


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of days from ``start`` to ``end``."""
    return datediff(end, start)


def iso_date(date: ColumnOrName) -> Column:
    """Format a date as a ``yyyy-MM-dd`` string."""
    return to_column(date).cast("string")


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )
