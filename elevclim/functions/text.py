"""Text expressions for fixed-width records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number such as 37.1886, -999.9, 12 or .5; no exponent, no NaN.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def fixed_field(line: Column, start: int, length: int) -> Column:
    """Characters ``start`` .. ``start + length - 1`` (1-based) of ``line``, blanks trimmed.

    A short line yields what is there, possibly the empty string.
    """
    return F.trim(F.substring(line, start, length))


def decimal_or_null(text: Column) -> Column:
    """``text`` as a double when it is a plain decimal number, else NULL."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.cast("double"))
