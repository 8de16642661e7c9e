"""Helpers for payment dates and message timestamps, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

_MONTH_DAY_YEAR = r"\A[0-9]{2}/[0-9]{2}/(?!0000)[0-9]{4}\z"


def parse_date(text: Column) -> Column:
    """Parse a date in exactly MM/dd/yyyy format. Returns null for other formats and invalid dates."""
    iso_date = F.concat_ws("-", text.substr(7, 4), text.substr(1, 2), text.substr(4, 2))
    return F.when(text.rlike(_MONTH_DAY_YEAR), iso_date.try_cast("date"))


def month_index(date: Column) -> Column:
    """Return a sequential index for the date's month, so that consecutive months differ by one."""
    return F.year(date) * 12 + F.month(date) - 1


def format_month(index: Column) -> Column:
    """Format a ``month_index`` as yyyy-MM, preserving nulls."""
    year = F.floor(index / 12).cast("string")
    month = (index % 12 + 1).cast("string")
    return F.concat(F.lpad(year, 4, "0"), F.lit("-"), F.lpad(month, 2, "0"))


def to_microseconds(duration: timedelta) -> int:
    """Convert a duration to microseconds, the unit of Spark timestamps."""
    return duration // timedelta(microseconds=1)


def utc_day(timestamp: Column) -> Column:
    """Return the timestamp's calendar date in UTC."""
    micros = F.unix_micros(timestamp)
    micros_per_day = F.lit(to_microseconds(timedelta(days=1)))
    return F.date_from_unix_date(
        F.call_function(
            "div", micros - F.pmod(micros, micros_per_day), micros_per_day
        ).cast("int")
    )
