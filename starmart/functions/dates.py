"""Date expressions for the raw text dates of the exports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# month/day/four-digit year, one or two digits for month and day.
_MDY_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
# MM/DD/YYYY with zero padding.
_PADDED_MDY_SHAPE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_mdy(text: Column | str) -> Column:
    """Parse month/day/year with or without leading zeros; NULL when invalid.

    The shape check rejects empty text, ISO order, letters and short years
    before the calendar check, which rejects dates such as 06/31 or 02/29 of
    a common year, and year 0000 (there is no year 0).  NULL input stays NULL.
    """
    text = _col(text)
    parsed = F.try_to_date(text, "M/d/yyyy")
    return F.when(text.rlike(_MDY_SHAPE) & (F.year(parsed) >= 1), parsed)


def parse_padded_mdy(text: Column | str) -> Column:
    """Parse MM/DD/YYYY with zero padding; NULL when invalid."""
    text = _col(text)
    parsed = F.try_to_date(text, "MM/dd/yyyy")
    return F.when(text.rlike(_PADDED_MDY_SHAPE) & (F.year(parsed) >= 1), parsed)


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / micros_per_day).cast("int"))


def utc_month_start(ts: Column | str) -> Column:
    """First instant (UTC) of the calendar month holding the timestamp."""
    month = F.trunc(utc_date(ts), "month")
    return F.timestamp_seconds(F.unix_date(month).cast("long") * 86_400)


def decade(year: Column | str) -> Column:
    """Round a year down to its decade: 2017 -> 2010."""
    year = _col(year)
    return year - F.pmod(year, F.lit(10))
