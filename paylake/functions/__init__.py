"""Column expressions: parsing, cleaning, masking, calendar and key functions.

Every function takes and returns a ``Column`` built from Spark's built-in
functions, so it runs inside whole-stage code generation with no Python on
the executors.
"""

from paylake.functions.calendar import (
    cohort_month,
    date_key,
    date_parts,
    epoch_seconds,
    event_date,
    month_name,
    quarter_label,
    year_month,
)
from paylake.functions.keys import label_codes, surrogate_key, type_indicator
from paylake.functions.parsing import (
    money_or_zero,
    parse_money,
    parse_signup,
    parse_timestamp,
)
from paylake.functions.text import clean_name, digits_only, mask_document
from paylake.functions.ratios import percentage

__all__ = [
    "clean_name",
    "cohort_month",
    "date_key",
    "date_parts",
    "digits_only",
    "epoch_seconds",
    "event_date",
    "label_codes",
    "mask_document",
    "money_or_zero",
    "month_name",
    "parse_money",
    "parse_signup",
    "parse_timestamp",
    "percentage",
    "quarter_label",
    "surrogate_key",
    "type_indicator",
    "year_month",
]
