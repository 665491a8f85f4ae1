"""Calendar helpers that keep date filters pushable into the Parquet scan."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(c) -> Column:
    """First day of the month of a date."""
    return F.trunc(F.col(c) if isinstance(c, str) else c, "month")


def in_years(c: str, *years: int) -> Column:
    """Date falls in one of the given calendar years, as half-open date ranges.

    Ranges, unlike ``year(d) IN (...)``, reach the scan as pushed filters.
    """
    cond = None
    for y in sorted(set(years)):
        part = (F.col(c) >= F.lit(dt.date(y, 1, 1))) & (F.col(c) < F.lit(dt.date(y + 1, 1, 1)))
        cond = part if cond is None else (cond | part)
    return cond


def between_dates(c: str, first: dt.date, last: dt.date) -> Column:
    """first ≤ date ≤ last, both inclusive."""
    return (F.col(c) >= F.lit(first)) & (F.col(c) <= F.lit(last))


def as_date(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def utc_day(c: str) -> Column:
    """The UTC date of an instant, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))
