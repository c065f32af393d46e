"""Text cleaning and masking of customer attributes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_name(c: Column | str) -> Column:
    """Removes leading and trailing spaces; tabs and inner spaces stay."""
    return F.trim(_col(c))


def digits_only(c: Column | str) -> Column:
    """Keeps only the ASCII digits of the text."""
    return F.regexp_replace(_col(c), r"[^0-9]", "")


def mask_document(c: Column | str) -> Column:
    """Masks a tax id, showing only its 4th to 9th digits.

    ``123.456.789-01`` and ``12345678901`` both become ``***.456.789-**``.
    There is no length check, so missing digits leave gaps (``12345`` gives
    ``***.45.-**``).  NULL stays NULL.
    """
    d = digits_only(c)
    return F.concat(
        F.lit("***."),
        F.substring(d, 4, 3),
        F.lit("."),
        F.substring(d, 7, 3),
        F.lit("-**"),
    )
