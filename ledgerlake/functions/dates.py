"""Business-date helpers: feed date parsing, months and reporting periods."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date layouts the balance feed uses: day.month.year and ISO.
DOTTED_PATTERN = r"^[0-9]{2}\.[0-9]{2}\.[0-9]{4}$"
ISO_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def parse_feed_date(text: Column) -> Column:
    """Parse ``dd.MM.yyyy`` or ``yyyy-MM-dd``; anything else (or an impossible day) is NULL."""
    return (F.when(text.rlike(DOTTED_PATTERN), F.try_to_date(text, "dd.MM.yyyy"))
            .when(text.rlike(ISO_PATTERN), F.try_to_date(text, "yyyy-MM-dd")))


def month_bounds(day: dt.date) -> tuple[dt.date, dt.date]:
    """First and last calendar day of the month holding ``day``."""
    first = day.replace(day=1)
    following = (first + dt.timedelta(days=32)).replace(day=1)
    return first, following - dt.timedelta(days=1)


def reporting_period(report_date: dt.date) -> tuple[dt.date, dt.date]:
    """The calendar month before the report date."""
    last = report_date.replace(day=1) - dt.timedelta(days=1)
    return last.replace(day=1), last


def months_between(lo: dt.date, hi: dt.date) -> list[tuple[dt.date, dt.date]]:
    """Calendar months overlapping [lo, hi], as (first, last) pairs."""
    out = []
    first, last = month_bounds(lo)
    while first <= hi:
        out.append((first, last))
        first, last = month_bounds(last + dt.timedelta(days=1))
    return out


def as_date(value) -> dt.date:
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))
