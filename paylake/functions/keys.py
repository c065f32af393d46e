"""Keys, labels and indicators used by the star schema and the risk rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Display labels of the status codes, in Portuguese as the business shows them.
STATUS_LABELS: dict[str, str] = {
    "pending": "Pendente",
    "approved": "Aprovada",
    "denied": "Recusada",
}


def surrogate_key(c: Column | str) -> Column:
    """Lower-case hex MD5 of the UTF-8 text; NULL stays NULL.

    The fact and the dimension both compute it, so the fact needs no lookup.
    """
    return F.md5(_col(c))


def label_codes(c: Column | str, labels: dict[str, str] | None = None) -> Column:
    """Maps known codes to labels; other codes pass through, NULL stays NULL."""
    c = _col(c)
    labels = STATUS_LABELS if labels is None else labels
    out = None
    for code, label in labels.items():
        out = (F.when if out is None else out.when)(c == F.lit(code), F.lit(label))
    return c if out is None else out.otherwise(c)


def type_indicator(c: Column | str, value: str = "pix") -> Column:
    """1 on an exact, case-sensitive match, otherwise 0 (NULL included)."""
    return _col(c).eqNullSafe(F.lit(value)).cast("int")
