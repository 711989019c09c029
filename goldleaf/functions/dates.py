"""Date rules: integer dates, future dates, months and ages."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column
from pyspark.sql import functions as F

from goldleaf.functions._cols import as_col

# Environment variable that fixes the reporting date (ISO text) of jobs that are given none.
REPORT_DATE = "GOLDLEAF_REPORT_DATE"


def parse_int_date(c) -> Column:
    """A ``yyyyMMdd`` integer as a date.

    Only values whose decimal text has exactly eight characters and names a
    real calendar day parse; everything else (0, 5489, 20230230, 2023011,
    negative numbers) is NULL.

    The date is built arithmetically (year, month, day from integer
    division) and checked against the month's length, which is several times
    faster than text parsing and never raises under ANSI mode: the date is
    only constructed in branches where it is known to be valid.
    """
    v = as_col(c).cast("long")
    year = F.floor(v / 10000).cast("int")
    month = (F.floor(v / 100) % 100).cast("int")
    day = (v % 100).cast("int")
    first = F.make_date(year, month, F.lit(1))
    eight_digits = (v >= 10000000) & (v <= 99999999) & (month >= 1) & (month <= 12)
    fits_month = (day >= 1) & (day <= F.dayofmonth(F.last_day(first)))
    return F.when(eight_digits, F.when(fits_month, F.date_add(first, day - 1)))


def is_invalid_int_date(c) -> Column:
    """True for a non-NULL integer date that :func:`parse_int_date` rejects."""
    col = as_col(c)
    return col.isNotNull() & parse_int_date(col).isNull()


def null_future_date(c, as_of) -> Column:
    """NULL for dates after the ``as_of`` day; no lower bound."""
    col = as_col(c)
    return F.when(col <= F.lit(_as_date(as_of)), col)


def month_start(c) -> Column:
    """First day of the date's month."""
    return F.trunc(as_col(c), "month")


def whole_years(birth, as_of) -> Column:
    """Completed years between ``birth`` and the ``as_of`` day."""
    b = as_col(birth)
    d = F.lit(_as_date(as_of))
    years = F.year(d) - F.year(b)
    before_birthday = (F.month(d) < F.month(b)) | ((F.month(d) == F.month(b)) & (F.dayofmonth(d) < F.dayofmonth(b)))
    return years - F.when(before_birthday, 1).otherwise(0)


def months_between_starts(later, earlier) -> Column:
    """Whole calendar months from the month of ``earlier`` to that of ``later``."""
    a, b = as_col(later), as_col(earlier)
    return (F.year(a) - F.year(b)) * 12 + (F.month(a) - F.month(b))


def _as_date(v) -> dt.date:
    return as_timestamp(v).date()


def as_timestamp(v) -> dt.datetime:
    """Normalise an ``as_of`` parameter (date, datetime or ISO text) to a datetime.

    None gives the reporting date: the environment variable in ``REPORT_DATE``
    where it is set, which makes reruns reproducible, else the current time.
    """
    if v is None:
        v = os.environ.get(REPORT_DATE) or dt.datetime.now().replace(microsecond=0)
    if isinstance(v, dt.datetime):
        return v
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    return dt.datetime.fromisoformat(v)
