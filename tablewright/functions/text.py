"""Cleaning codes and parsing host text fields, as JVM-side expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A convertible decimal text after trimming spaces: optional sign, 1 to 10
# digits before the point, optionally a point and one or more digits.
DECIMAL_TEXT_PATTERN = r"^[+-]?[0-9]{1,10}(\.[0-9]+)?$"


def clean_code(col: str | Column) -> Column:
    """Trim spaces and upper-case a code; NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.upper(F.trim(c))


def trim_spaces(col: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.trim(c)


def decimal_text_ok(col: str | Column) -> Column:
    """Whether a non-NULL text converts to decimal(12,2) under the host rule."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trim(c).rlike(DECIMAL_TEXT_PATTERN)


def parse_decimal_text(col: str | Column, precision: int = 12, scale: int = 2) -> Column:
    """The decimal value of a convertible text (extra fraction digits round half up), else NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(decimal_text_ok(c), F.trim(c).try_cast(f"decimal({precision},{scale})"))
