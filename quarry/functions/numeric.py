"""Numeric expressions: rounding, NaN handling, percent labels and signs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.functions.util import as_col


def clear_negative_zero(c) -> Column:
    """Turn -0.0 into 0.0 (adding 0.0 does it under IEEE arithmetic)."""
    return as_col(c) + F.lit(0.0)


def round_half_even(c, digits: int) -> Column:
    """Scale by 10**digits, round half to even, unscale.

    This is NumPy's ``round``: the tie is judged on the scaled double, so
    0.125 -> 0.12 and 1.015 -> 1.01.  -0.0 is returned as 0.0.
    """
    scale = float(10 ** digits)
    return clear_negative_zero(F.rint(as_col(c) * F.lit(scale)) / F.lit(scale))


def scale_and_round(c, factor: float = 100.0, digits: int = 2) -> Column:
    """Scale (for instance a fraction to a percentage) and round half-even to ``digits``."""
    return round_half_even(as_col(c) * F.lit(float(factor)), digits)


def nan_to_null(c) -> Column:
    """NaN is a missing value; Spark would otherwise let it poison averages."""
    x = as_col(c)
    return F.when(F.isnan(x), F.lit(None).cast("double")).otherwise(x)


# A decimal number; Spark's cast alone would also take '5d', '0x1p3' and 'Infinity'.
DECIMAL_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def coerce_numeric(c, sentinels=("N.A.", "[x]")) -> Column:
    """Text to double: sentinels, empty and unparsable text become NULL."""
    x = F.trim(as_col(c).cast("string"))
    return F.when(x.rlike(DECIMAL_NUMBER) & ~x.isin(*sentinels), x.try_cast("double"))


def percent_label(c, digits: int = 1, is_fraction: bool = False) -> Column:
    """Fixed-point text with ``digits`` decimals and a '%' sign.

    ``is_fraction`` multiplies by 100 first.  Rounding is on the exact binary
    value, ties to even, as Python's format does (0.25 -> '0.2', -0.04 -> '-0.0').
    """
    pattern = "0." + "0" * digits if digits > 0 else "0"
    x = as_col(c) * F.lit(100.0) if is_fraction else as_col(c)
    text = F.call_function("format_number", x, F.lit(pattern))
    return F.when(as_col(c).isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(text, F.lit("%"))
    )


def sign_label(c, zero_is_positive: bool = True) -> Column:
    """'Positive' or 'Negative'; NULL counts as Positive."""
    x = as_col(c)
    negative = (x < 0) if zero_is_positive else (x <= 0)
    return F.when(negative, F.lit("Negative")).otherwise(F.lit("Positive"))
