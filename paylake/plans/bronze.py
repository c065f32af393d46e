"""Bronze: nested raw events flattened to rows of unchanged text values."""

from __future__ import annotations

from pyspark.sql import DataFrame

from paylake.operators.flatten import flatten
from paylake.schemas import BRONZE_COLUMNS


def bronze(raw: DataFrame) -> DataFrame:
    """One flat row per raw row; extra fields such as ``channel`` are dropped.

    Repeated rows stay.  Text keeps its exact characters.
    """
    return flatten(raw).select(*BRONZE_COLUMNS)
