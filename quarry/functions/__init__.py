"""Column expressions: quarter labels and numbers, rounding, labels, recoding."""

from quarry.functions.numeric import (
    clear_negative_zero,
    coerce_numeric,
    nan_to_null,
    percent_label,
    round_half_even,
    scale_and_round,
    sign_label,
)
from quarry.functions.periods import (
    is_quarter_label,
    label_to_period,
    normalize_quarter_label,
    period_of_quarter,
    period_to_label,
    period_to_quarter,
    quarter_to_label,
    year_of_quarter,
)
from quarry.functions.text import recode

__all__ = [
    "clear_negative_zero",
    "coerce_numeric",
    "nan_to_null",
    "percent_label",
    "round_half_even",
    "scale_and_round",
    "normalize_quarter_label",
    "sign_label",
    "is_quarter_label",
    "label_to_period",
    "period_of_quarter",
    "period_to_label",
    "period_to_quarter",
    "quarter_to_label",
    "year_of_quarter",
    "recode",
]
