"""Quarter labels, quarter numbers and integer periods.

Three encodings of one quarter are used throughout:

* the label ``'1997 Q3'`` (also read as ``'Q3 1997'`` and ``'1997-Q3'``);
* the quarter number ``1997.5`` = year + (q - 1) / 4, the stored panel column;
* the period ``7990`` = year * 4 + q - 1, an exact integer used for ordering,
  joins and arithmetic (``period / 4`` gives the quarter number back exactly).

All functions return Spark ``Column`` expressions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.functions.util import as_col

# Accepted label layouts, matched after trimming white space.  The quarter is an
# upper-case Q followed by 1-4; the year has four digits.
YEAR_FIRST = r"^(\d{4}) Q([1-4])$"
QUARTER_FIRST = r"^Q([1-4]) (\d{4})$"
YEAR_DASH = r"^(\d{4})-Q([1-4])$"

LAYOUTS = {
    "year_first": YEAR_FIRST,
    "quarter_first": QUARTER_FIRST,
    "year_dash": YEAR_DASH,
}


def trim_space(c) -> Column:
    """Strip leading and trailing white space of any kind (not only blanks)."""
    return F.regexp_replace(as_col(c), r"^\s+|\s+$", "")


def _normalised(text: Column, layouts) -> Column:
    """Rewrite the accepted layouts to 'YYYY Qn'; other text is left as it is."""
    norm = text
    if "quarter_first" in layouts:
        norm = F.regexp_replace(norm, QUARTER_FIRST, "$2 Q$1")
    if "year_dash" in layouts:
        norm = F.regexp_replace(norm, YEAR_DASH, "$1 Q$2")
    return norm


def _valid(text: Column, norm: Column, layouts) -> Column:
    valid = norm.rlike(YEAR_FIRST)
    if "year_first" not in layouts:
        valid = valid & ~text.rlike(YEAR_FIRST)
    return valid


def label_to_period(c, layouts=("year_first", "quarter_first", "year_dash")) -> Column:
    """Period number of a quarter label, or NULL when it is not a valid label.

    ``layouts`` restricts which of the three layouts are accepted.  Accepted
    labels are first rewritten to 'YYYY Qn', so the year and quarter are read
    by position.
    """
    text = trim_space(c)
    norm = _normalised(text, layouts)
    period = F.substring(norm, 1, 4).cast("int") * 4 + F.substring(norm, 7, 1).cast("int") - 1
    return F.when(_valid(text, norm, layouts), period).otherwise(F.lit(None).cast("int"))


def is_quarter_label(c, layouts=("year_first", "quarter_first", "year_dash")) -> Column:
    """True when the trimmed text is a valid quarter label in one of ``layouts``."""
    text = trim_space(c)
    return F.when(as_col(c).isNull(), F.lit(False)).otherwise(_valid(text, _normalised(text, layouts), layouts))


def period_of_quarter(c) -> Column:
    """Period number of a quarter number: 1997.5 -> 7990."""
    return F.round(as_col(c) * 4).cast("int")


def period_to_quarter(c) -> Column:
    """Quarter number of a period: 7990 -> 1997.5 (exact in binary)."""
    return as_col(c).cast("double") / 4.0


def period_to_label(c) -> Column:
    """'YYYY Qn' label of a period."""
    p = as_col(c)
    year = F.floor(p / 4).cast("int")
    q = F.pmod(p, F.lit(4)) + 1
    return F.concat(year.cast("string"), F.lit(" Q"), q.cast("string"))


def quarter_to_label(c) -> Column:
    """'YYYY Qn' label of a quarter number."""
    return period_to_label(period_of_quarter(c))


def year_of_quarter(c) -> Column:
    """Calendar year of a quarter number (its integer part)."""
    return F.floor(as_col(c)).cast("int")


def normalize_quarter_label(c) -> Column:
    """Rewrite 'Q3 1997', '1997-Q3' and padded labels to '1997 Q3'; other text is returned trimmed."""
    text = trim_space(c)
    return _normalised(text, ("quarter_first", "year_dash"))
