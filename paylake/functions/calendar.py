"""Calendar functions over wall-clock timestamps and dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds(c: Column | str) -> Column:
    """Whole seconds since 1970-01-01 00:00:00 of a ``timestamp_ntz``.

    Used as the numeric order key of time-range windows.  No zone is involved.
    """
    return F.timestamp_diff(
        "SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), _col(c)
    )


def event_date(c: Column | str) -> Column:
    """The calendar day of a timestamp."""
    return F.to_date(_col(c))


def date_key(c: Column | str) -> Column:
    """The day as the integer ``yyyymmdd``; shared by the fact and calendar."""
    d = F.to_date(_col(c))
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def date_parts(c: Column | str) -> tuple[Column, Column, Column]:
    """Day, month and year numbers as longs."""
    d = F.to_date(_col(c))
    return (
        F.dayofmonth(d).cast("long"),
        F.month(d).cast("long"),
        F.year(d).cast("long"),
    )


def month_name(c: Column | str) -> Column:
    """Full English month name, such as ``February``."""
    return F.date_format(_col(c), "MMMM")


def quarter_label(c: Column | str) -> Column:
    """``Q`` followed by the quarter number, such as ``Q1``."""
    return F.concat(F.lit("Q"), F.quarter(_col(c)).cast("string"))


def year_month(c: Column | str) -> Column:
    """The month of a date or timestamp as ``yyyy-MM`` text."""
    return F.date_format(_col(c), "yyyy-MM")


def cohort_month(signup: Column | str) -> Column:
    """The signup cohort of a signup date as ``yyyy-MM``."""
    return year_month(signup)
