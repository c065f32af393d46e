"""Moving between nested raw events and flat rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylake.schemas import FLATTEN_FIELDS


def flatten(df: DataFrame, fields: Mapping[str, str] = FLATTEN_FIELDS,
            keep: tuple[str, ...] = ("batch_date",)) -> DataFrame:
    """Selects each field path under its flat name and drops everything else.

    A NULL struct gives NULL in every column lifted from it.  Values are not
    trimmed, cast or filtered.  Columns in ``keep`` that exist pass through.
    """
    cols = [F.col(path).alias(name) for path, name in fields.items()]
    cols += [F.col(c) for c in keep if c in df.columns]
    return df.select(*cols)


def nest(df: DataFrame, fields: Mapping[str, str] = FLATTEN_FIELDS) -> DataFrame:
    """The inverse of :func:`flatten`: rebuilds the nested objects.

    A nested object is NULL when all of its lifted columns are NULL.
    """
    top, groups = [], {}
    for path, name in fields.items():
        if "." in path:
            parent, child = path.split(".", 1)
            groups.setdefault(parent, []).append((child, name))
        else:
            top.append(F.col(name).alias(path))
    nested = []
    for parent, members in groups.items():
        struct = F.struct(*[F.col(name).alias(child) for child, name in members])
        all_null = None
        for _, name in members:
            cond = F.col(name).isNull()
            all_null = cond if all_null is None else all_null & cond
        nested.append(F.when(~all_null, struct).alias(parent))
    rest = [F.col(c) for c in df.columns if c not in fields.values()]
    return df.select(*top, *nested, *rest)
