"""Ratios shown by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def percentage(part: Column | str, total: Column | str) -> Column:
    """100 x part / total as a double, or 0.0 when total is 0 or NULL."""
    part = F.col(part) if isinstance(part, str) else part
    total = F.col(total) if isinstance(total, str) else total
    return F.coalesce(
        F.try_divide(part.cast("double") * F.lit(100.0), total.cast("double")),
        F.lit(0.0),
    )
