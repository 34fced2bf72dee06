"""Reading the feed's raw quantity cells.

A cell counts as a number only when, with surrounding blanks removed, it is a
plain decimal: an optional minus sign, digits, and an optional point followed
by digits.  ``NaN``, ``NA``, ``1,5``, blanks and any other text are not
numbers.  The check is a regular expression, so no cast can fail or silently
accept a locale format.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?$"
QUANTITY_TYPE = "decimal(20,9)"


def clean_cell(cell: Column) -> Column:
    """The cell with surrounding blanks removed."""
    return F.trim(cell)


def is_plain_decimal(cell: Column) -> Column:
    """True when the trimmed cell is a plain decimal number (NULL-safe: False)."""
    return F.coalesce(clean_cell(cell).rlike(PLAIN_DECIMAL), F.lit(False))


def cell_quantity(cell: Column) -> Column:
    """The cell as ``decimal(20,9)``, or NULL when it is not a plain decimal."""
    s = clean_cell(cell)
    return F.when(s.rlike(PLAIN_DECIMAL), s.try_cast(QUANTITY_TYPE))


def cell_reason(cell: Column) -> Column:
    """Why a cell yields no sale line: missing, not_numeric, zero, negative; NULL if positive."""
    s = clean_cell(cell)
    q = s.try_cast(QUANTITY_TYPE)
    return (
        F.when(s.isNull() | (s == ""), F.lit("missing"))
        .when(~s.rlike(PLAIN_DECIMAL), F.lit("not_numeric"))
        .when(q == 0, F.lit("zero"))
        .when(q < 0, F.lit("negative"))
    )
