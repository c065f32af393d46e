"""Typed readings of the raw text fields.

Spark's own casts accept more than the payment feed's formats allow (a one-digit
month, a missing seconds field, leading blanks), so each parser first checks the
exact text form with a regular expression and only then casts.  Text that fails
either step becomes NULL instead of failing the job.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-dd, optionally followed by a space or 'T' and HH:mm:ss.
TIMESTAMP_TEXT = r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2})?\z"

# A decimal number: optional sign, digits with an optional point, optional
# exponent; outer white space is allowed.
NUMBER_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"

# Day/month/year with a one- or two-digit day and month and a four-digit year.
DAY_FIRST_DATE_TEXT = r"^\d{1,2}/\d{1,2}/\d{4}\z"

MONEY_TYPE = "decimal(15,2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(c: Column | str) -> Column:
    """Wall-clock event time as ``timestamp_ntz``; NULL for any other text.

    Impossible dates and times (day 30 of February, hour 24) are NULL too.  No
    time zone is applied, so the value does not depend on the session zone.
    """
    c = _col(c)
    return F.when(c.rlike(TIMESTAMP_TEXT), c.try_cast("timestamp_ntz"))


def parse_money(c: Column | str) -> Column:
    """Decimal text to ``decimal(15,2)``, rounding half up to cents.

    Unreadable text, or a value needing more than 13 integer digits, is NULL.
    """
    c = _col(c)
    # The cast itself ignores the outer white space the pattern allows.
    return F.when(c.rlike(NUMBER_TEXT), c.try_cast(MONEY_TYPE))


def money_or_zero(c: Column | str) -> Column:
    """A fee as a two-decimal amount, where a missing fee counts as 0.00."""
    c = _col(c)
    return F.coalesce(c.try_cast(MONEY_TYPE), F.lit(Decimal("0.00")).cast(MONEY_TYPE))


def parse_signup(c: Column | str) -> Column:
    """Day-first signup text (``5/1/2024`` or ``05/01/2024``) to a date.

    Other forms, including ISO dates and impossible days, give NULL.
    """
    c = _col(c)
    return F.when(c.rlike(DAY_FIRST_DATE_TEXT), F.try_to_date(c, "d/M/yyyy"))
