"""Expressions over nested values, release years, hours and report labels."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

WEB_URL_KEY = "web"

# Decades that get their own label; every other year (or none) is "Other".
FIRST_DECADE_YEAR = 1950
LAST_DECADE_YEAR = 2049
OTHER_DECADE = "Other"

MS_PER_HOUR = 3_600_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def web_url(urls) -> Column:
    """The URL of an ``external_urls`` map, null when the key is absent."""
    return F.try_element_at(_col(urls), F.lit(WEB_URL_KEY))


def first_field(array, *path: str) -> Column:
    """The first element of an array, then a nested field path; null if absent."""
    value = F.get(_col(array), 0)
    for name in path:
        value = value.getField(name)
    return value


def join_genres(genres) -> Column:
    """Genres joined with ', ' in their order; an empty list gives ''."""
    return F.array_join(_col(genres), ", ")


def release_year(release_date) -> Column:
    """The text before the first '-' as an integer; null unless it is all digits."""
    head = F.substring_index(_col(release_date), "-", 1)
    return F.when(head.rlike(r"^[0-9]+$"), head.try_cast("int"))


def decade_label(year) -> Column:
    """'1950''s' to '2040''s' for years 1950-2049; 'Other' for anything else."""
    y = _col(year)
    return (F.when(y.between(FIRST_DECADE_YEAR, LAST_DECADE_YEAR),
                   F.concat((y - y % 10).cast("string"), F.lit("'s")))
            .otherwise(F.lit(OTHER_DECADE)))


def ms_to_hours(total_ms) -> Column:
    """Milliseconds as hours, rounded half-up to 2 places, as decimal(38,2).

    Counts whole hundredths of an hour, so the value is rounded exactly once and
    never through a binary double.
    """
    ms = _col(total_ms).cast("decimal(38,0)")
    half, unit = MS_PER_HOUR // 200, MS_PER_HOUR // 100
    hundredths = F.floor((F.abs(ms) + F.lit(half)) / F.lit(unit))
    signed = F.when(ms < 0, -hundredths).otherwise(hundredths)
    return (signed / F.lit(100)).cast("decimal(38,2)")


def report_period(as_of) -> Column:
    """The printed report range: as_of minus 6 days and as_of, as yyyy-MM-dd."""
    day = _col(as_of) if isinstance(as_of, Column) else F.lit(as_of).cast("date")
    return F.concat_ws(" - ", F.date_format(F.date_sub(day, 6), "yyyy-MM-dd"),
                       F.date_format(day, "yyyy-MM-dd"))


def as_date(value) -> dt.date:
    """A date from a date, datetime or yyyy-MM-dd text."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))
